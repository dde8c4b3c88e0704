"""Gold aggregates over the silver trips.

Every aggregate is a grouped hash aggregate whose partial phase runs before the
shuffle, so a hot pickup zone is combined map-side and the exchange carries at
most one partial row per group per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from cabmeter.functions.features import AIRPORT_ZONES

# Routes with fewer trips on a date are not reported.
MIN_ROUTE_TRIPS = 5


def _pct(count: str) -> F.Column:
    return F.col(count) / F.col("trip_count") * 100


def hourly_location_aggregates() -> list:
    return [
        F.count(F.lit(1)).alias("trip_count"),
        F.avg("trip_distance").alias("avg_trip_distance"),
        F.avg("trip_duration_minutes").alias("avg_trip_duration"),
        F.avg("fare_amount").alias("avg_fare_amount"),
        F.avg("total_amount").alias("avg_total_amount"),
        F.avg("speed_mph").alias("avg_speed_mph"),
        F.avg("passenger_count").alias("avg_passenger_count"),
        F.sum("total_amount").alias("total_revenue"),
        F.count_if(F.coalesce(F.col("is_airport_pickup"), F.lit(False))).alias("airport_pickup_count"),
        F.count_if(F.coalesce(F.col("is_airport_dropoff"), F.lit(False))).alias("airport_dropoff_count"),
    ]


def with_airport_shares(agg: DataFrame) -> DataFrame:
    return agg.withColumns({
        "airport_pickup_pct": _pct("airport_pickup_count"),
        "airport_dropoff_pct": _pct("airport_dropoff_count"),
    })


HOURLY_KEYS = ["pickup_date", "pickup_hour", "PULocationID"]


def hourly_location_metrics(silver: DataFrame) -> DataFrame:
    """Trips, means, revenue and airport shares per pickup date, hour and zone."""
    return with_airport_shares(silver.groupBy(*HOURLY_KEYS).agg(*hourly_location_aggregates()))


def daily_time_patterns(silver: DataFrame) -> DataFrame:
    """Trips, means, revenue, distinct zones and card/cash shares per date, weekday and day part.

    Zones are counted from sets: the city has a few hundred, and two distinct counts would copy every trip thrice.
    """
    agg = silver.groupBy("pickup_date", "pickup_day_of_week", "time_of_day").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.avg("trip_distance").alias("avg_trip_distance"),
        F.avg("trip_duration_minutes").alias("avg_trip_duration"),
        F.avg("fare_amount").alias("avg_fare_amount"),
        F.avg("tip_amount").alias("avg_tip_amount"),
        F.avg("speed_mph").alias("avg_speed_mph"),
        F.sum("total_amount").alias("total_revenue"),
        F.size(F.collect_set("PULocationID")).cast("bigint").alias("unique_pickup_locations"),
        F.size(F.collect_set("DOLocationID")).cast("bigint").alias("unique_dropoff_locations"),
        F.count_if(F.col("payment_type") == 1).alias("credit_card_count"),
        F.count_if(F.col("payment_type") == 2).alias("cash_count"),
    )
    return agg.withColumns({"credit_card_pct": _pct("credit_card_count"), "cash_pct": _pct("cash_count")})


def route_metrics(silver: DataFrame, min_trips: int = MIN_ROUTE_TRIPS) -> DataFrame:
    """Per date and directed zone pair with at least ``min_trips`` trips."""
    return (silver.groupBy("pickup_date", "PULocationID", "DOLocationID").agg(
        F.count(F.lit(1)).alias("route_trip_count"),
        F.avg("trip_distance").alias("avg_route_distance"),
        F.avg("trip_duration_minutes").alias("avg_route_duration"),
        F.avg("fare_amount").alias("avg_route_fare"),
        F.avg("speed_mph").alias("avg_route_speed"),
        F.min("trip_duration_minutes").alias("min_route_duration"),
        F.max("trip_duration_minutes").alias("max_route_duration"),
    ).where(F.col("route_trip_count") >= min_trips))


def hourly_revenue_by_payment_type(silver: DataFrame) -> DataFrame:
    return silver.groupBy("pickup_date", "pickup_hour", "payment_type").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.sum("total_amount").alias("total_revenue"),
        F.avg("tip_amount").alias("avg_tip"),
        F.avg("fare_amount").alias("avg_fare"),
    )


def daily_trip_kpis(silver: DataFrame) -> DataFrame:
    agg = silver.groupBy("pickup_date").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.sum("total_amount").alias("total_revenue"),
        F.avg("fare_amount").alias("avg_fare"),
        F.avg("tip_amount").alias("avg_tip"),
        F.avg("speed_mph").alias("avg_speed_mph"),
        F.count_if(F.col("payment_type") == 1).alias("_card"),
        F.count_if(F.coalesce(F.col("is_airport_pickup"), F.lit(False))).alias("_airport"),
        F.count_distinct("PULocationID").alias("active_pickup_zones"),
    )
    return agg.select(
        "pickup_date", "trip_count", "total_revenue", "avg_fare", "avg_tip", "avg_speed_mph",
        _pct("_card").alias("card_pct"), _pct("_airport").alias("airport_pickup_pct"), "active_pickup_zones")


def peak_hour_summary(silver: DataFrame) -> DataFrame:
    return silver.groupBy("pickup_date", "peak_hour_flag").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.avg("speed_mph").alias("avg_speed_mph"),
        F.avg("fare_amount").alias("avg_fare_amount"),
        F.avg("trip_duration_minutes").alias("avg_trip_duration"),
        F.sum("total_amount").alias("total_revenue"),
    )


def airport_trip_summary(silver: DataFrame) -> DataFrame:
    """Per date, airport zone and direction ('from' pickup, 'to' dropoff).

    Each trip emits at most two (zone, direction) tags with a fixed-size array,
    so a trip between two airports counts in both directions without a join.
    """
    zones = [F.lit(z) for z in AIRPORT_ZONES]
    pu, do = F.col("PULocationID"), F.col("DOLocationID")
    tags = F.array(
        F.when(pu.isin(*zones), F.struct(pu.alias("airport_zone"), F.lit("from").alias("direction"))),
        F.when(do.isin(*zones), F.struct(do.alias("airport_zone"), F.lit("to").alias("direction"))),
    )
    tagged = (silver.where(pu.isin(*zones) | do.isin(*zones))
              .select("pickup_date", "fare_amount", "total_amount", "trip_duration_minutes",
                      F.explode(F.filter(tags, lambda t: t.isNotNull())).alias("t")))
    return tagged.groupBy("pickup_date", F.col("t.airport_zone").alias("airport_zone"),
                          F.col("t.direction").alias("direction")).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.avg("fare_amount").alias("avg_fare"),
        F.avg("total_amount").alias("avg_total"),
        F.avg("trip_duration_minutes").alias("avg_minutes"),
        F.sum("total_amount").alias("revenue"),
    )


def daily_zone_reach_approx(silver: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """HyperLogLog estimates of distinct pickup zones, dropoff zones and routes per date.

    Uses the DataSketches HLL sketch (``hll_sketch_agg``): below a few thousand
    values it keeps exact coupon lists, so small daily counts come out exact; at
    ``lg_config_k`` 14 the relative error of large counts is under 1%. A sketch
    is a bounded buffer per date, merged map-side, so the shuffle carries one
    sketch per date per task whatever the input size. Routes are keyed by a
    64-bit hash of the zone pair.
    """
    pu, do = F.col("PULocationID"), F.col("DOLocationID")
    route = F.when(pu.isNotNull() & do.isNotNull(), F.xxhash64(pu, do))

    def estimate(c):
        return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_config_k))

    return silver.groupBy("pickup_date").agg(
        F.count(F.lit(1)).alias("trip_count"),
        estimate(pu).alias("approx_pickup_zones"),
        estimate(do).alias("approx_dropoff_zones"),
        estimate(route).alias("approx_routes"),
    )


def route_history_features(silver: DataFrame, days: int = 7) -> DataFrame:
    """Per trip: trips and mean fare of its route over the ``days`` dates before its date.

    Trips are first reduced to one row per route and date (a partial aggregate),
    a range window over the day number sums the prior ``days`` dates of each
    route, and the per-route-date result is joined back to the trips on
    (route, date). Window partitions hold one row per active date of a route, so
    a hot route never gathers its trips in one task.
    """
    keys = ["PULocationID", "DOLocationID", "pickup_date"]
    routed = silver.where(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull())
    daily = routed.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.sum("fare_amount").alias("fare_sum"),
        F.count("fare_amount").alias("fare_n"))
    day = F.unix_date(F.col("pickup_date"))
    w = (Window.partitionBy("PULocationID", "DOLocationID").orderBy(day).rangeBetween(-days, -1))
    prior = daily.select(
        *keys,
        F.coalesce(F.sum("n").over(w), F.lit(0)).cast("bigint").alias("route_trips_prior_7d"),
        F.try_divide(F.sum("fare_sum").over(w), F.sum("fare_n").over(w)).alias("route_avg_fare_prior_7d"),
    )
    trips = silver.select("trip_id", *keys)
    return (trips.join(prior, on=keys, how="left")
            .select("trip_id", "pickup_date", "PULocationID", "DOLocationID",
                    F.coalesce("route_trips_prior_7d", F.lit(0)).cast("bigint").alias("route_trips_prior_7d"),
                    "route_avg_fare_prior_7d"))


def prior_days(silver: DataFrame, keys: list[str], days: int = 7) -> DataFrame:
    """Per ``keys`` and feature_date: trips and mean fare of the ``days`` dates before, where there were any trips.

    Trips are first summed per date; each such sum then counts for the dates that follow it.
    """
    daily = silver.groupBy(*keys, "pickup_date").agg(
        F.count(F.lit(1)).alias("n"), F.sum("fare_amount").alias("fares"), F.count("fare_amount").alias("fare_rows"))
    following = F.sequence(F.date_add("pickup_date", 1), F.date_add("pickup_date", days))
    return daily.withColumn("feature_date", F.explode(following)).groupBy(*keys, "feature_date").agg(
        F.sum("n").alias("trips_prior"),
        F.try_divide(F.sum("fares"), F.sum("fare_rows")).alias("avg_fare_prior"))


# A card tip above this many dollars counts as a high tip.
HIGH_TIP = 5.0


def high_tip_trips(silver: DataFrame, high_tip: float = HIGH_TIP) -> DataFrame:
    """Per pickup zone and hour: card trips, those tipping more than ``high_tip`` dollars, and their share.

    Only card trips record tips, so cash trips are left out of both counts.
    """
    card = silver.where(F.col("payment_type") == 1)
    high = F.col("tip_amount") > high_tip
    agg = card.groupBy("PULocationID", "pickup_hour").agg(
        F.count(F.lit(1)).alias("card_trips"), F.count_if(high).alias("high_tip_trips"),
        F.avg("tip_amount").alias("avg_tip"))
    return agg.withColumn("high_tip_share", F.col("high_tip_trips") / F.col("card_trips"))


def freshness(silver: DataFrame) -> DataFrame:
    return silver.agg(F.max("pickup_date").alias("latest_date"),
                      F.count(F.lit(1)).alias("total_records"))
