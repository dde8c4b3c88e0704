"""Which polynomial terms of a trip help to predict its total: a lasso path, cross-validated, from sums of products.

The training rows are read once. Every fold's sums of products of all terms are stored apart; what the other folds know is
the sum of all less that of the fold, so no fit reads rows again, and each fit works on one small matrix.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabmeter.operators.least_squares import product_matrix, product_sums, root_mean_squared_error

INPUTS = ("trip_distance", "trip_duration_minutes", "passenger_count", "pickup_hour")
FOLDS = 5
#: Penalties fall by this factor from the least one that leaves no term.
PENALTIES = 10 ** (-np.arange(13) / 4)
#: The strongest penalty wins whose error is within this factor of the least.
TOLERATED = 1.01


def polynomial_terms(inputs: tuple[str, ...] = INPUTS) -> dict[str, Column]:
    """The inputs and their products of two, squares included, by name."""
    value = {name: F.col(name).cast("double") for name in inputs}
    return value | {f"{a}*{b}": value[a] * value[b] for i, a in enumerate(inputs) for b in inputs[i:]}


def term_products(training: DataFrame) -> dict[int | None, np.ndarray]:
    """Sums of products of 1, all terms and the target: of each fold's training rows, and of the held-out rows under None."""
    values = [F.lit(1.0), *polynomial_terms().values(), F.col("target_total_amount")]
    fold = F.when(F.col("is_training"), F.pmod(F.unix_date("pickup_date"), F.lit(FOLDS))).alias("fold")
    out = {k: np.zeros((len(values), len(values))) for k in (None, *range(FOLDS))}
    for row in training.groupBy(fold).agg(*product_sums(values)).collect():
        out[row.fold] = product_matrix(row, len(values))
    return out


def scaling(products: np.ndarray) -> np.ndarray:
    """Turns values (1, terms, target) into (1, scaled terms, target); a constant term becomes 0."""
    n, size = products[0, 0], len(products) - 1
    mean = products[0, 1:size] / n
    square = np.diag(products)[1:size] / n
    variance = square - mean ** 2
    spread = np.sqrt(np.where(variance > 1e-12 * square, variance, np.inf))
    out = np.eye(size + 1)
    out[range(1, size), range(1, size)] = 1 / spread
    out[0, 1:size] = -mean / spread
    return out


def penalised_fit(products: np.ndarray, penalty: float, start: np.ndarray, tolerance: float = 1e-9) -> np.ndarray:
    """Coefficients of the terms that minimise half the mean squared error plus ``penalty`` times their absolute sum.

    Coordinate descent finds which terms count and with which sign; then these are solved at once, which ends the
    search as soon as no term would do better with another sign or share.
    """
    n = products[0, 0]
    centred = products[1:, 1:] / n - np.outer(products[0, 1:], products[0, 1:]) / n ** 2
    among, with_target = centred[:-1, :-1], centred[:-1, -1]
    weight, usable = start.copy(), np.flatnonzero(np.diag(among) > 1e-12)
    while True:
        before = weight.copy()
        for _ in range(20):
            for k in usable:
                pull = with_target[k] - among[k] @ weight + among[k, k] * weight[k]
                weight[k] = np.sign(pull) * max(abs(pull) - penalty, 0.0) / among[k, k]
        used = np.flatnonzero(weight)
        exact = np.zeros_like(weight)
        exact[used] = np.linalg.lstsq(among[np.ix_(used, used)], with_target[used] - penalty * np.sign(weight[used]), rcond=None)[0]
        slope = np.abs(with_target - among @ exact)[usable]
        if (np.sign(exact) == np.sign(weight)).all() and (slope <= penalty * (1 + 1e-9) + tolerance).all():
            return exact
        if np.abs(weight - before).max(initial=0.0) < tolerance:
            return weight


def with_intercept(products: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return np.concatenate([[(products[0, -1] - products[0, 1:-1] @ weight) / products[0, 0]], weight])


def chosen_fit(products: dict[int | None, np.ndarray]) -> tuple[np.ndarray, float, float | None]:
    """Coefficients of the scaled terms, the penalty chosen by cross-validation, and the held-out error."""
    whole = sum(products[k] for k in range(FOLDS))
    if not whole[0, 0]:
        return np.zeros(len(whole) - 2), 0.0, None
    scale = scaling(whole)
    scaled = {k: scale.T @ p @ scale for k, p in products.items()}
    whole = scale.T @ whole @ scale
    penalties = PENALTIES * np.abs(whole[1:-1, -1] / whole[0, 0] - whole[0, 1:-1] * whole[0, -1] / whole[0, 0] ** 2).max()
    squared = np.zeros(len(penalties))
    for fold in range(FOLDS):
        others, weight = whole - scaled[fold], np.zeros(len(whole) - 2)
        if not scaled[fold][0, 0] or not others[0, 0] > 0:
            continue
        for k, penalty in enumerate(penalties):
            weight = penalised_fit(others, penalty, weight)
            squared[k] += root_mean_squared_error(scaled[fold], with_intercept(others, weight)) ** 2 * scaled[fold][0, 0]
    errors = np.sqrt(squared)
    best = int(np.flatnonzero(errors <= TOLERATED * errors.min())[0])
    weight = np.zeros(len(whole) - 2)
    for penalty in penalties[:best + 1]:
        weight = penalised_fit(whole, penalty, weight)
    return weight, float(penalties[best]), root_mean_squared_error(scaled[None], with_intercept(whole, weight))
