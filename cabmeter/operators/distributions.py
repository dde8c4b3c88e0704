"""Distributions of features in small daily summaries, from which any two periods can be compared.

A date's summary of a feature is its number of values and ``CUTS`` evenly spaced quantiles. Each quantile stands for an
equal part of the date's values, so the quantiles of several dates, weighted by that part, describe all of them together.
For any x the share of values up to x comes out right within 1 / CUTS plus the error of one quantile, 1 / ACCURACY.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FEATURES = ("target_total_amount", "trip_distance", "trip_duration_minutes", "speed_mph", "passenger_count", "pickup_hour")
CUTS = 400
ACCURACY = 10_000
SUMMARY_SCHEMA = "feature string, n long, cuts array<double>, pickup_date date"


def daily_summaries(training: DataFrame, features: tuple[str, ...] = FEATURES) -> DataFrame:
    """(pickup_date, feature, n, cuts) of all dates, from one pass that combines rows before it shuffles."""
    shares = F.array(*[F.lit(k / CUTS) for k in range(1, CUTS + 1)])
    value = lambda name: F.col(name).cast("double")
    summaries = training.groupBy("pickup_date").agg(*[
        F.struct(F.lit(name).alias("feature"), F.count(name).alias("n"), F.percentile_approx(value(name), shares, ACCURACY).alias("cuts")).alias(name)
        for name in features])
    return summaries.select("pickup_date", F.explode(F.array(*features)).alias("s")).select("s.*", "pickup_date")


def compare_periods(summaries: DataFrame, base: tuple[dt.date, dt.date], current: tuple[dt.date, dt.date],
                    features: tuple[str, ...] = FEATURES) -> DataFrame:
    """Rows, median and greatest difference of distributions of each feature between two periods, ends included.

    Periods may overlap. One without values has 0 rows, and then its median and the distance are NULL.
    """
    names = ("base", "current")
    within = {name: F.col("pickup_date").between(*map(F.lit, period)) for name, period in zip(names, (base, current))}
    rows = summaries.where(within["base"] | within["current"]).where("n > 0")
    weights = {name: F.when(within[name], F.col("n") / F.size("cuts")).otherwise(0.0).alias(name) for name in names}
    at_value = rows.select("feature", *weights.values(), F.explode("cuts").alias("value")).groupBy("feature", "value").agg(
        *[F.sum(name).alias(name) for name in names])
    upto = Window.partitionBy("feature").orderBy("value")
    share = {name: F.try_divide(F.sum(name).over(upto), F.sum(name).over(Window.partitionBy("feature"))).alias(name) for name in names}
    shares = at_value.select("feature", "value", *share.values())
    distances = shares.groupBy("feature").agg(
        *[F.min(F.when(F.col(name) >= 0.5, F.col("value"))).alias(f"{name}_median") for name in names],
        F.max(F.abs(F.col("base") - F.col("current"))).alias("distance"))
    counts = rows.groupBy("feature").agg(*[F.sum(F.when(within[name], F.col("n")).otherwise(0)).alias(f"{name}_rows") for name in names])
    every = summaries.sparkSession.createDataFrame([(name,) for name in features], "feature string")
    found = every.join(counts.join(distances, "feature"), "feature", "left")
    return found.select("feature", *[F.coalesce(f"{name}_rows", F.lit(0)).alias(f"{name}_rows") for name in names], "base_median", "current_median", "distance")
