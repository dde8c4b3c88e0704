"""Reports over both jobs: named zones, differing trip counts, and the columns of every stored table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from cabmeter.operators import cleaning, reports
from cabmeter.operators.demand import clean_demand_trips
from cabmeter.plans import analytics, demand
from cabmeter.plans.layout import TRIP_GROUPS, fresh_location, trip_feed
from cabmeter.plans.store import Location
from cabmeter.sources.trips import read_bronze

# Database in which the data dictionary registers the tables that it documents.
DICTIONARY = "cabmeter_dictionary"


def zone_rollup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    zones = spark.read.parquet(f"{data_dir}/taxi_zones.parquet")
    return reports.zone_rollup(analytics.silver_trips(spark, data_dir), zones)


def trip_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both jobs' trips from the files of the demand job's year, compared per pickup date."""
    feed = trip_feed(data_dir, TRIP_GROUPS).of_year(demand.DEMAND_YEAR)
    return reports.trip_count_reconciliation(
        cleaning.clean_trips(read_bronze(spark, feed)), clean_demand_trips(demand.load_raw(spark, feed)))


def document_tables(spark: SparkSession, tables: dict[str, DataFrame], prefix: str) -> DataFrame:
    """Every column of the given stored tables, with the descriptions that the catalog holds under ``prefix`` and their names."""
    return reduce(DataFrame.unionByName, [
        reports.column_report(table, name, spark.catalog.getTable(f"{prefix}{name}").description) for name, table in tables.items()])


def data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both jobs, registering their tables in a database of this report alone, then document what they stored."""
    feed, root, prefix = trip_feed(data_dir), fresh_location(spark, "data_dictionary"), f"{DICTIONARY}."
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {DICTIONARY}")
    analytics.run_analytics_update(spark, feed, f"{root}/analytics", table_prefix=prefix)
    demand.run_demand_update(spark, feed, f"{root}/demand", demand.DEFAULT_AS_OF, table_prefix=prefix)
    loc, demand_loc = analytics.current_location(spark, f"{root}/analytics"), Location(f"{root}/demand")
    tables = {name: analytics.read_public(spark, loc, name) for name in analytics.ANALYTICS_TABLES}
    tables |= {name: spark.read.parquet(demand_loc.table(name)) for name in demand.DEMAND_TABLES}
    return document_tables(spark, tables, prefix)
