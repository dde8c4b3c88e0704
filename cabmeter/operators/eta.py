"""Trip durations predicted at pickup, from what earlier trips between the same zones and at the same hours took.

A route's mean says little where few trips took it, so it is drawn towards what its two zones suggest. Least squares
then weigh the route, its zones and the hour. While learning, a trip's own duration is left out of these means.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabmeter.operators.least_squares import fitted, product_matrix, product_sums

ROUTE, HOUR = ["PULocationID", "DOLocationID"], ["pickup_day_of_week", "pickup_hour"]
# Trips that a mean must rest on to count as much as what it is drawn towards.
ROUTE_TRIPS, ZONE_TRIPS, HOUR_TRIPS = 5.0, 10.0, 50.0
COEFFICIENT_SCHEMA = "term string, coefficient double"


def duration_sums(training: DataFrame, keys: list[str]) -> DataFrame:
    """Trips and minutes of the training side per ``keys``: at most one row for each pair of zones, or hour of the week."""
    return training.where("is_training").groupBy(*keys).agg(
        F.count("*").alias("trips"), F.sum(F.col("trip_duration_minutes").cast("double")).alias("minutes"))


def with_means(rows: DataFrame, routes: DataFrame, hours: DataFrame, learning: bool) -> DataFrame:
    """Adds ``route_minutes`` and the model's terms to trips; ``learning`` leaves each trip out of its own means."""
    trips, minutes = routes.agg(F.coalesce(F.sum("trips"), F.lit(0)), F.sum("minutes")).first()
    overall = F.lit(minutes / trips if trips else None).cast("double")
    sums = {"route": (routes, ROUTE), "hour": (hours, HOUR)}
    for name, key in (("pickup", "PULocationID"), ("dropoff", "DOLocationID")):
        sums[name] = routes.groupBy(key).agg(F.sum("trips").alias("trips"), F.sum("minutes").alias("minutes")), [key]
    for name, (table, keys) in sums.items():
        rows = rows.join(table.withColumnsRenamed({"trips": f"{name}_trips", "minutes": f"{name}_sum"}), keys, "left")

    def drawn(name: str, towards: Column, weight: float) -> Column:
        own = F.when(F.col(f"{name}_trips").isNotNull(), 1.0).otherwise(0.0) if learning else F.lit(0.0)
        total = F.coalesce(f"{name}_sum", F.lit(0.0)) - own * F.col("trip_duration_minutes")
        return (total + weight * towards) / (F.coalesce(f"{name}_trips", F.lit(0)) - own + weight)

    means = rows.withColumns({name: drawn(name, overall, weight) for name, weight in (
        ("pickup", ZONE_TRIPS), ("dropoff", ZONE_TRIPS), ("hour", HOUR_TRIPS))})
    return means.withColumns({
        "route": drawn("route", F.col("pickup") + F.col("dropoff") - overall, ROUTE_TRIPS),
        "route_minutes": F.coalesce(F.col("route_sum") / F.col("route_trips"), overall)})


def terms() -> dict[str, Column]:
    flag = lambda name: F.coalesce(F.col(name).cast("double"), F.lit(0.0))
    return {
        "intercept": F.lit(1.0), "route": F.col("route"), "pickup": F.col("pickup"), "dropoff": F.col("dropoff"), "hour": F.col("hour"),
        "route_at_hour": F.col("route") * F.col("hour"), "peak": flag("peak_hour_flag"),
        "airport_pickup": flag("is_airport_pickup"), "airport_dropoff": flag("is_airport_dropoff")}


def fit_durations(training: DataFrame, routes: DataFrame, hours: DataFrame) -> list[tuple[str, float]]:
    """Coefficient of each term, from sums over the training side; all 0 where it has no rows."""
    learned = with_means(training.where("is_training"), routes, hours, learning=True)
    sums = learned.agg(*product_sums([*terms().values(), F.col("trip_duration_minutes")])).first()
    weights = fitted(product_matrix(sums, len(terms()) + 1), list(range(len(terms()))))
    return [(term, float(weight)) for term, weight in zip(terms(), weights, strict=True)]


def predicted_durations(trips: DataFrame, routes: DataFrame, hours: DataFrame, coefficients: dict[str, float]) -> DataFrame:
    """(trip_id, actual_minutes, route_minutes, predicted_minutes) of each trip; its own duration plays no part.

    A route that nobody took in training, or without a zone, has the mean of all training trips as ``route_minutes``.
    Without any training trip that is NULL and the prediction 0.
    """
    model = sum((F.lit(coefficients[name]) * term for name, term in terms().items()), F.lit(0.0))
    return with_means(trips, routes, hours, learning=False).select(
        "trip_id", F.col("trip_duration_minutes").cast("double").alias("actual_minutes"), "route_minutes",
        F.greatest(F.coalesce(model, "route_minutes", F.lit(0.0)), F.lit(0.0)).alias("predicted_minutes"))
