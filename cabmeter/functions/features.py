"""Derived trip features, one column expression each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Taxi zone ids of the three airports: Newark (1), JFK (132), LaGuardia (138).
AIRPORT_ZONES = (1, 132, 138)
# Peak hours, inclusive ranges: 07-09 and 16-19.
PEAK_HOURS = ((7, 9), (16, 19))
# Parts of the day by pickup hour: [start, end) ranges; any other hour is night.
DAY_PARTS = (("morning", 6, 12), ("afternoon", 12, 18), ("evening", 18, 22))
NIGHT = "night"
# Distance classes in miles: below 2 "court", below 10 "moyen", otherwise "long".
DISTANCE_CLASSES = (("court", 2.0), ("moyen", 10.0))
LONG = "long"


def duration_minutes(pickup: str = "tpep_pickup_datetime", dropoff: str = "tpep_dropoff_datetime") -> Column:
    """Minutes between whole epoch seconds of pickup and dropoff (wall-clock, no zone)."""
    return (F.unix_timestamp(F.col(dropoff)) - F.unix_timestamp(F.col(pickup))) / 60


def guarded_speed(distance: str = "trip_distance", minutes: str = "trip_duration_minutes") -> Column:
    """Miles per hour, or 0 when the trip has no positive duration."""
    m = F.col(minutes)
    return F.when(m > 0, F.col(distance) / m * 60).otherwise(F.lit(0.0))


def smoothed_speed(distance: str = "trip_distance", minutes: str = "trip_duration_minutes") -> Column:
    """Miles per hour with six minutes added to every trip, which avoids a zero divisor."""
    return F.col(distance) / (F.col(minutes) / 60 + 0.1)


def time_of_day(hour: Column) -> Column:
    expr = None
    for label, start, end in DAY_PARTS:
        cond = (hour >= start) & (hour < end)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(NIGHT)


def is_airport(zone: Column) -> Column:
    """True for an airport zone, NULL for a NULL zone."""
    return zone.isin(*AIRPORT_ZONES)


def trip_category(distance: Column) -> Column:
    expr = None
    for label, bound in DISTANCE_CLASSES:
        expr = F.when(distance < bound, label) if expr is None else expr.when(distance < bound, label)
    return expr.otherwise(LONG)


def peak_hour_flag(hour: Column) -> Column:
    cond = None
    for lo, hi in PEAK_HOURS:
        c = hour.between(lo, hi)
        cond = c if cond is None else cond | c
    return F.when(cond, 1).otherwise(0)


def multi_passenger_flag(passengers: Column) -> Column:
    return F.when(passengers > 1, 1).otherwise(0)


def with_trip_features(df: DataFrame) -> DataFrame:
    """Append the eleven silver features in one projection."""
    pickup = F.col("tpep_pickup_datetime")
    step1 = df.withColumns({
        "trip_duration_minutes": duration_minutes(),
        "pickup_hour": F.hour(pickup),
    })
    hour = F.col("pickup_hour")
    step2 = step1.withColumns({
        "speed_mph": guarded_speed(),
        "pickup_day_of_week": F.dayofweek(pickup),
        "pickup_date": F.to_date(pickup),
        "time_of_day": time_of_day(hour),
        "is_airport_pickup": is_airport(F.col("PULocationID")),
        "is_airport_dropoff": is_airport(F.col("DOLocationID")),
        "trip_category": trip_category(F.col("trip_distance")),
        "peak_hour_flag": peak_hour_flag(hour),
        "multi_passenger_flag": multi_passenger_flag(F.col("passenger_count")),
    })
    ordered = [c for c in df.columns] + [
        "trip_duration_minutes", "speed_mph", "pickup_hour", "pickup_day_of_week", "pickup_date",
        "time_of_day", "is_airport_pickup", "is_airport_dropoff", "trip_category",
        "peak_hour_flag", "multi_passenger_flag",
    ]
    return step2.select(*ordered)
