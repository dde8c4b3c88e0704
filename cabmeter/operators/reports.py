"""Reports that set trips against zones, jobs against each other, and tables against their columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Longest trip in miles that the demand job leaves out as too short.
SHORT_TRIP = 0.1


def zone_rollup(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips, revenue and mean fare per pickup date for the city, each borough and each pickup zone.

    Trips are summed per date and zone before they meet the zone names, so only small rows are joined.
    Zones without a name or borough keep their trips, in a borough without name. A zone's number may be larger than any
    that a trip can have.
    """
    per_zone = silver.groupBy("pickup_date", F.col("PULocationID").alias("zone_id")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue"),
        F.sum("fare_amount").alias("fares"), F.count("fare_amount").alias("fare_rows"))
    names = zones.select("LocationID", F.col("Borough").alias("borough"), F.col("Zone").alias("zone_name"))

    def level(name: str, borough: Column, zone_id: Column, zone_name: Column) -> Column:
        return F.struct(F.lit(name).alias("level"), borough.cast("string").alias("borough"),
                        zone_id.cast("int").alias("zone_id"), zone_name.cast("string").alias("zone_name"))

    none = F.lit(None)
    levels = F.array(level("city", none, none, none), level("borough", F.col("borough"), none, none),
                     level("zone", F.col("borough"), F.col("zone_id"), F.col("zone_name")))
    return (per_zone.join(names, F.col("zone_id") == F.col("LocationID"), "left").withColumn("at", F.explode(levels))
            .groupBy("pickup_date", "at.level", "at.borough", "at.zone_id", "at.zone_name").agg(
                F.sum("trips").alias("trip_count"), F.sum("revenue").alias("total_revenue"),
                F.try_divide(F.sum("fares"), F.sum("fare_rows")).alias("avg_fare_amount")))


def trip_count_reconciliation(silver: DataFrame, demand_trips: DataFrame) -> DataFrame:
    """Per pickup date, why the silver trips and the demand job's trips differ in number.

    Each side is reduced to one row per trip first; rows with equal trip_id are copies of one record.
    """
    analytics = silver.groupBy("pickup_date", "trip_id").agg(
        F.count(F.lit(1)).alias("analytics_rows"), F.max("trip_distance").alias("distance"))
    demand = demand_trips.groupBy(F.to_date("tpep_pickup_datetime").alias("pickup_date"), "trip_id").agg(
        F.count(F.lit(1)).alias("demand_rows"))
    in_analytics, in_demand = F.col("analytics_rows").isNotNull(), F.col("demand_rows").isNotNull()
    short = F.col("distance") <= SHORT_TRIP
    return analytics.join(demand, ["pickup_date", "trip_id"], "full").groupBy("pickup_date").agg(
        F.coalesce(F.sum("analytics_rows"), F.lit(0)).alias("analytics_trips"),
        F.coalesce(F.sum("demand_rows"), F.lit(0)).alias("demand_trips"),
        F.coalesce(F.sum(F.col("analytics_rows") - 1), F.lit(0)).alias("resent_copies"),
        F.count_if(in_analytics & in_demand).alias("in_both"),
        F.count_if(~in_demand & short).alias("too_short"),
        F.count_if(~in_demand & ~short).alias("merged"),
        F.count_if(~in_analytics).alias("demand_only"))


def column_report(table: DataFrame, dataset: str, description: str) -> DataFrame:
    """One row per column of a table: its type, the table's rows and how many lack a value; one pass over the table."""
    counts = table.agg(F.count(F.lit(1)).alias("row_count"),
                       *[F.count_if(F.col(f.name).isNull()).alias(f"nulls_{i}") for i, f in enumerate(table.schema)])
    columns = F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f"nulls_{i}").alias("null_count"))
        for i, f in enumerate(table.schema)])
    return counts.select("row_count", F.explode(columns).alias("c")).select(
        F.lit(dataset).alias("dataset"), "c.column_name", "c.data_type", "row_count", "c.null_count",
        F.lit(description).alias("description"))
