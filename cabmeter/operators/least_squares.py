"""Least squares from sums of products: rows are read once, and fits over any union of groups follow from their sums."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, Row
from pyspark.sql import functions as F

# Directions whose share of the largest one is below this count as undetermined; they get the smallest coefficients.
RANK_TOLERANCE = 1e-12


def product_sums(values: list[Column]) -> list[Column]:
    """Aggregates that sum the product of every two values, each pair once."""
    return [F.sum(a.cast("double") * b.cast("double")).alias(f"p{i}_{i + j}")
            for i, a in enumerate(values) for j, b in enumerate(values[i:])]


def product_matrix(row: Row, size: int) -> np.ndarray:
    """The symmetric matrix of a row of ``product_sums``; sums over no rows count as 0."""
    return np.array([[row[f"p{min(i, j)}_{max(i, j)}"] or 0.0 for j in range(size)] for i in range(size)])


def fitted(products: np.ndarray, inputs: list[int]) -> np.ndarray:
    """Coefficients, 0 outside ``inputs``, that best give the last value from the others."""
    scale = np.sqrt(np.where(np.diag(products) > 0, np.diag(products), 1.0))
    scaled = products / np.outer(scale, scale)
    out = np.zeros(len(products) - 1)
    out[inputs] = np.linalg.lstsq(scaled[np.ix_(inputs, inputs)], scaled[inputs, -1], rcond=RANK_TOLERANCE)[0]
    return out * scale[-1] / scale[:-1]


def root_mean_squared_error(products: np.ndarray, coefficients: np.ndarray) -> float | None:
    """Error of ``coefficients`` over the rows behind ``products``, whose first value is 1; None without rows."""
    if products[0, 0] == 0:
        return None
    residual = np.append(coefficients, -1.0)
    return float(np.sqrt(max(residual @ products @ residual, 0.0) / products[0, 0]))
