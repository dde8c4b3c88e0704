"""Features of zones: how popular a zone is in the network of trips, and how its demand swings by day and week."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLLOWS_TRIP = 0.85
SEASON_DAYS = 84
DAY_HOURS, WEEK_HOURS = (24, 12, 8), (168, 84, 56)


def long_run_shares(trips: np.ndarray) -> np.ndarray:
    """Share of steps that a traveller spends in each zone who mostly follows a random trip and else goes anywhere.

    ``trips`` counts trips from zone (row) to zone (column). From a zone where none starts the traveller goes anywhere.
    """
    n, starting = len(trips), trips.sum(axis=1)
    follows = np.where(starting > 0, FOLLOWS_TRIP, 0.0)
    steps = trips * (follows / np.maximum(starting, 1))[:, None] + ((1 - follows) / n)[:, None]
    # Shares that a step leaves as they are and that add up to 1.
    system = steps.T - np.eye(n)
    system[-1] = 1
    return np.linalg.solve(system, np.eye(n)[-1])


def zone_popularity(silver: DataFrame, days: int = 7) -> DataFrame:
    """(feature_date, zone, arrivals, popularity) over the ``days`` dates before each date, for every zone with a trip in them.

    Trips are summed per date and pair of zones first, so a date's network has at most one row per pair of zones.
    """
    daily = silver.dropna(subset=["PULocationID", "DOLocationID"]).groupBy("pickup_date", "PULocationID", "DOLocationID").agg(F.count(F.lit(1)).alias("n"))
    following = F.sequence(F.date_add("pickup_date", 1), F.date_add("pickup_date", days))
    routes = daily.withColumn("feature_date", F.explode(following)).groupBy("feature_date", "PULocationID", "DOLocationID").agg(F.sum("n").alias("n"))

    def ranked(table: pa.Table) -> pa.Table:
        pairs = np.column_stack([table["PULocationID"].to_numpy(), table["DOLocationID"].to_numpy()])
        zones, places = np.unique(pairs, return_inverse=True)
        start, end = places.reshape(pairs.shape).T
        trips = np.zeros((len(zones), len(zones)))
        trips[start, end] = table["n"].to_numpy()
        return pa.table({"feature_date": pa.array([table["feature_date"][0].as_py()] * len(zones), pa.date32()), "zone": pa.array(zones, pa.int32()),
                         "arrivals": trips.sum(axis=0).astype(np.int64), "popularity": long_run_shares(trips)})

    return routes.groupBy("feature_date").applyInArrow(ranked, "feature_date date, zone int, arrivals long, popularity double")


def season_values(hour: Column) -> list[Column]:
    """What a season fit weighs at an hour: 1, the hour, and sine and cosine of each daily and weekly period."""
    angles = [hour * (2 * math.pi / period) for period in (*DAY_HOURS, *WEEK_HOURS)]
    return [F.lit(1.0), hour.cast("double"), *[wave(angle) for angle in angles for wave in (F.sin, F.cos)]]


def season_solution(hours: int) -> np.ndarray:
    """The matrix that turns sums of trips times season values over all hours into least-squares weights."""
    at = np.arange(hours)
    waves = [wave(2 * np.pi * at / period) for period in (*DAY_HOURS, *WEEK_HOURS) for wave in (np.sin, np.cos)]
    design = np.column_stack([np.ones(hours), at, *waves])
    return np.linalg.inv(design.T @ design)


def zone_seasonality(hourly: DataFrame, as_of: dt.date) -> DataFrame:
    """Level, trend, daily and weekly swing and busiest hour of each zone's trips in the 84 dates before ``as_of``.

    All zones share one grid of hours, so their fits share one matrix, and each zone only adds up its own trips. Hours
    without a row had no trips.
    """
    hours, first = SEASON_DAYS * 24, as_of - dt.timedelta(days=SEASON_DAYS)
    hour = F.date_diff("date", F.lit(first)) * 24 + F.col("hour")
    trips = F.col("trip_count").cast("double")
    values = season_values(F.col("at"))
    recent = hourly.where((F.col("date") >= F.lit(first)) & (F.col("date") < F.lit(as_of)) & F.col("pickup_zone").isNotNull()).withColumn("at", hour)
    sums = recent.groupBy("pickup_zone").agg(
        F.array(*[F.sum(trips * v) for v in values]).alias("sums"), F.sum(trips * trips).alias("squares"))
    dot = lambda a, b: F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)
    numbers = lambda row: F.array(*[F.lit(float(x)) for x in row])
    fitted = sums.withColumn("weights", F.array(*[dot(F.col("sums"), numbers(row)) for row in season_solution(hours)]))
    n_day = 2 * len(DAY_HOURS)
    cycle = lambda start, length: F.transform(F.sequence(F.lit(0), F.lit(length - 1)), lambda h: dot(
        F.slice("weights", start, n_day), F.array(*season_values(h)[start - 1:start - 1 + n_day])))
    fitted = fitted.withColumns({"daily": cycle(3, 24), "weekly": cycle(3 + n_day, WEEK_HOURS[0])})
    swing = lambda name: F.array_max(name) - F.array_min(name)
    total = F.element_at("sums", 1)
    spread, unexplained = F.col("squares") - total * total / hours, F.col("squares") - dot(F.col("weights"), F.col("sums"))
    return fitted.select(
        "pickup_zone", (total / hours).alias("mean_trips"), (F.element_at("weights", 2) * WEEK_HOURS[0]).alias("trend_per_week"),
        swing("daily").alias("daily_swing"), swing("weekly").alias("weekly_swing"),
        (F.array_position("daily", F.array_max("daily")) - 1).cast("int").alias("busiest_hour"),
        (1 - F.try_divide(unexplained, F.when(spread > 1e-9 * F.col("squares"), spread))).alias("explained_share"))
