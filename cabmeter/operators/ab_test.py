"""Which of two fare models is better on the same trips, with intervals from resampling whole groups of trips.

Trips of one date and pickup zone resemble each other, so drawing single trips would make the intervals too narrow. The
trips are read once and summed per group. Draws only need these sums: one row per date and zone, whatever the number of
trips. Each draw has a seed of its own and runs on its own, spread over the executors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GROUP = ["pickup_date", "PULocationID"]
METRICS = ("rmse", "mae", "r_squared")
RESULT = "metric string, value_a double, value_b double, difference double, lower double, upper double, better string"
#: Sums are exact in these digits, so that they don't depend on the order of the rows.
EXACT = "decimal(30,9)"
DRAWS = 2_000


def group_sums(test: DataFrame, score_a: Column, score_b: Column, target: str = "target_total_amount") -> np.ndarray:
    """One row per group, in the order of the groups: trips, the target's sum and squares, and both models' errors and squared errors."""
    actual = F.col(target)
    errors = [score - actual for score in (score_a, score_b)]
    values = [F.lit(1), actual, actual * actual, *[F.abs(e) for e in errors], *[e * e for e in errors]]
    sums = [F.sum(v.cast(EXACT)).cast("double").alias(f"s{k}") for k, v in enumerate(values)]
    table = test.groupBy(*GROUP).agg(*sums).orderBy(*GROUP).toArrow()
    return np.column_stack([table[f"s{k}"].to_numpy() for k in range(len(values))])


def metrics(sums: np.ndarray) -> np.ndarray:
    """RMSE, MAE and R squared of both models (model x metric) from the sums over all rows; NaN where there is none."""
    n, total, squares, *errors = sums
    spread = squares - total ** 2 / n
    spread = spread if spread > 1e-12 * squares else np.nan
    return np.array([[np.sqrt(errors[2 + k] / n), errors[k] / n, 1 - errors[2 + k] / spread] for k in (0, 1)])


def drawn_differences(spark, groups: np.ndarray, draws: int, seed: int) -> np.ndarray:
    """How much model B's metrics exceed model A's in each draw of as many groups as there are, with replacement."""
    held = spark.sparkContext.broadcast(groups)

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for k in batch.column("id").to_pylist():
                picked = np.random.default_rng((seed, k)).integers(0, len(held.value), len(held.value))
                a, b = metrics(np.bincount(picked, minlength=len(held.value)) @ held.value)
                found.append(b - a)
            yield pa.RecordBatch.from_arrays([batch.column("id"), *map(pa.array, np.array(found).reshape(-1, len(METRICS)).T)], ["id", *METRICS])

    table = spark.range(draws).mapInArrow(draw, "id long, " + ", ".join(f"{m} double" for m in METRICS)).toArrow().sort_by("id")
    return np.column_stack([table[m].to_numpy() for m in METRICS])


def compare_models(test: DataFrame, score_a: Column, score_b: Column, draws: int = DRAWS, seed: int = 1) -> DataFrame:
    """One row of ``RESULT`` per metric: both values, their difference and its 95% interval, and which model is better.

    ``better`` is NULL if the interval holds 0. Without trips there are no values; R squared has none either where all
    trips cost the same. The same seed gives the same rows for the same trips in any order.
    """
    spark, groups = test.sparkSession, group_sums(test, score_a, score_b)
    if not len(groups):
        return spark.createDataFrame([(metric, *[None] * 6) for metric in METRICS], RESULT)
    (a, b), differences = metrics(groups.sum(axis=0)), drawn_differences(spark, groups, draws, seed)
    rows = []
    for k, metric in enumerate(METRICS):
        known = differences[~np.isnan(differences[:, k]), k]
        lower, upper = np.quantile(known, [0.025, 0.975]).tolist() if len(known) else (None, None)
        better = None
        if lower is not None and (lower > 0 or upper < 0):
            better = "B" if (lower > 0) == (metric == "r_squared") else "A"
        values = [None if np.isnan(x) else float(x) for x in (a[k], b[k], b[k] - a[k])]
        rows.append((metric, *values, lower, upper, better))
    return spark.createDataFrame(rows, RESULT)
