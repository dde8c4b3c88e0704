"""The fare model: training split, feature encodings, fixed-weight score, errors and metrics."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Share of (date, pickup zone) keys meant for training, in percent.
TRAIN_PERCENT = 80


def split_hash() -> Column:
    """Spark's 32-bit Murmur3 hash (seed 42) of the pickup date and the pickup zone as int."""
    return F.hash(F.col("pickup_date"), F.col("PULocationID").cast("int"))


def is_training(signed: bool = True, h: Column | None = None) -> Column:
    """Split flag that keeps each pickup date and zone on one side.

    The signed form keeps the sign of the hash in the remainder, so every negative
    hash trains (about 90% of keys); ``signed=False`` uses the non-negative
    remainder, which gives the intended 80/20.
    """
    h = split_hash() if h is None else h
    rem = h % 100 if signed else F.pmod(h, F.lit(100))
    return rem < TRAIN_PERCENT


# Fixed weights of the linear fare formula, in the order the terms are added.
SCORE_WEIGHTS = (
    ("intercept", 3.0),
    ("trip_distance", 2.5),
    ("trip_duration_minutes", 0.5),
    ("evening", 2.0),
    ("night", 3.0),
    ("airport_pickup", 5.0),
    ("airport_dropoff", 5.0),
    ("passenger_count", 0.5),
    ("peak_distance", 0.8),
    ("long_trip", 4.0),
)


def _indicator(cond: Column) -> Column:
    return F.when(cond, 1.0).otherwise(0.0)


def fare_terms() -> dict[str, Column]:
    """What the fare formula weighs, by name, in the order of its weights; the intercept is 1."""
    dist, tod = F.col("trip_distance"), F.col("time_of_day")
    return {
        "intercept": F.lit(1.0),
        "trip_distance": dist,
        "trip_duration_minutes": F.col("trip_duration_minutes"),
        "evening": _indicator(tod == "evening"),
        "night": _indicator(tod == "night"),
        "airport_pickup": _indicator(F.col("is_airport_pickup")),
        "airport_dropoff": _indicator(F.col("is_airport_dropoff")),
        "passenger_count": F.col("passenger_count"),
        "peak_distance": dist * F.col("peak_hour_flag"),
        "long_trip": _indicator(F.col("trip_category") == "long"),
    }


def fare_score() -> Column:
    """Fixed-weight fare prediction; terms added left to right in doubles."""
    terms = fare_terms()
    return reduce(Column.__add__, [F.lit(weight) * terms[name] for name, weight in SCORE_WEIGHTS])


# Scaling caps: distance in miles, duration in minutes, speed in mph.
NORM_CAPS = (("trip_distance", 50.0), ("trip_duration_minutes", 120.0), ("speed_mph", 60.0))
NORM_NAMES = {"trip_distance": "trip_distance_norm", "trip_duration_minutes": "trip_duration_norm",
              "speed_mph": "speed_norm"}
DAY_PART_LEVELS = ("morning", "afternoon", "evening", "night")
# Payment groups: card (1), cash (2), other (3, 4, 5); any other code encodes as all zeros.
PAYMENT_GROUPS = (("payment_credit", (1,)), ("payment_cash", (2,)), ("payment_other", (3, 4, 5)))


def encodings() -> dict[str, Column]:
    """One-hot day part and payment group, numeric airport flags and capped scaled values."""
    cols: dict[str, Column] = {}
    for level in DAY_PART_LEVELS:
        cols[f"time_{level}"] = _indicator(F.col("time_of_day") == level)
    for name, codes in PAYMENT_GROUPS:
        cols[name] = _indicator(F.col("payment_type").isin(*codes))
    cols["airport_pickup_flag"] = F.col("is_airport_pickup").cast("double")
    cols["airport_dropoff_flag"] = F.col("is_airport_dropoff").cast("double")
    for src, cap in NORM_CAPS:
        cols[NORM_NAMES[src]] = F.least(F.col(src) / cap, F.lit(1.0))
    return cols


def error_columns(predicted: str = "predicted_total_amount", actual: str = "actual_total_amount") -> dict[str, Column]:
    """Signed, absolute and relative error, then the three 0/1 error flags."""
    err = F.col(predicted) - F.col(actual)
    return {
        "prediction_error": err,
        "absolute_error": F.abs(err),
        "error_percentage": F.try_divide(F.abs(err), F.col(actual)) * 100,
        "high_error_flag": F.when(F.abs(err) > 10, 1).otherwise(0),
        "under_prediction_flag": F.when(err < 0, 1).otherwise(0),
        "over_prediction_flag": F.when(err > 0, 1).otherwise(0),
    }


def pearson(x: Column, y: Column) -> Column:
    """Pearson correlation that is NULL (instead of failing) for a constant side or under 2 rows."""
    return F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))


def error_metrics(score: Column, target: Column) -> list[Column]:
    """rmse, mae and correlation of ``score`` against ``target``."""
    err = score - target
    return [
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        pearson(score, target).alias("correlation"),
    ]


def r_squared(score: Column, target: Column) -> Column:
    """1 - SSE / SST with SST around the group's mean target; NULL when SST is 0."""
    err = score - target
    sst = F.var_pop(target) * F.count(target)
    return 1 - F.try_divide(F.sum(err * err), F.when(sst > 0, sst))
