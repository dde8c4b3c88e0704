"""The zone-demand job: 2024 files -> cleaned trips -> hourly demand -> published zone features."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmeter.operators import demand, zones
from cabmeter.operators.gold import prior_days
from cabmeter.plans.analytics import silver_trips
from cabmeter.plans.layout import fresh_location, trip_feed
from cabmeter.plans.store import Location, register_table, write_overwrite
from cabmeter.schema import TRIP_COLUMNS
from cabmeter.sources.trips import TripFeed, monthly_files, read_bronze

RAW = "bronze_yellow_trips"
CLEANED = "silver_yellow_trips"
CLEANED_RULE_COUNTS = "silver_yellow_trips_rule_counts"
HOURLY = "gold_hourly_demand"
FEATURES = "demand_features"
REJECTED = "demand_features_rejected"
DEMAND_TABLES = (RAW, CLEANED, HOURLY, FEATURES)
# Table descriptions registered with the catalog when the caller names a table prefix.
DESCRIPTIONS = {
    RAW: "Trip records of the 2024 monthly files, converted to the declared types",
    CLEANED: "Plausible 2024 trips, one per pickup second and zone",
    HOURLY: "Trips and means per pickup date, hour and zone",
    FEATURES: ("Per pickup zone: mean and sample standard deviation of hourly trips since 2024 "
               "and the peak and mean of the recent week, keyed by pickup_zone"),
}
FORECAST = "demand_forecast"
ROUTE_FEATURES = "route_demand_features"
ROUTE_DESCRIPTION = "Per directed route and date: trips and mean fare of the seven days before, keyed by route and date"
POPULARITY = "zone_popularity"
POPULARITY_DESCRIPTION = "Per date and zone: arrivals and long-run share of a traveller's steps over the seven days before, keyed by date and zone"
SEASONALITY = "zone_seasonality"
SEASONALITY_DESCRIPTION = "Per pickup zone: level, trend, daily and weekly swing and busiest hour of trips in the 84 dates before, keyed by pickup_zone"
# Year of the monthly files the demand job reads.
DEMAND_YEAR = 2024
# Reporting date of the queries over the delivered quarter; the job itself reports as of today.
DEFAULT_AS_OF = dt.date(2024, 1, 30)
# Reporting date of the seasonal features, which look back over twelve weeks.
SEASON_AS_OF = dt.date(2024, 3, 25)
# Backfill range used when a caller does not name one: the delivered quarter.
DEFAULT_BACKFILL = (dt.date(2024, 1, 1), dt.date(2024, 3, 31))


def load_raw(spark: SparkSession, feed: TripFeed) -> DataFrame:
    return monthly_files(read_bronze(spark, feed.of_year(DEMAND_YEAR)), DEMAND_YEAR)


def publish_features(spark: SparkSession, features: DataFrame, path: str, table_name: str | None = None,
                     rejected_path: str | None = None, keys: tuple[str, ...] = ("pickup_zone",),
                     description: str = DESCRIPTIONS[FEATURES]) -> DataFrame:
    """Validate the key, store rejected rows (NULL in the key) apart, and publish the rest.

    The features are computed once and stored unpublished beside ``path``.
    A repeated key stops the job with nothing published.
    """
    columns = features.columns
    write_overwrite(features, f"{path}_unpublished")
    features = spark.read.parquet(f"{path}_unpublished")
    check = demand.key_check(features, keys).first()
    if check["repeated_keys"]:
        raise demand.FeatureKeyError(f"{check['repeated_keys']} values of {', '.join(keys)} occur more than once")
    if rejected_path is not None:
        write_overwrite(features.where(" OR ".join(f"{k} IS NULL" for k in keys)), rejected_path)
    write_overwrite(features.dropna(subset=list(keys)), path)
    if table_name:
        register_table(spark, table_name, path, description)
    return spark.read.parquet(path).select(*columns)


def run_demand_update(spark: SparkSession, feed: TripFeed, location: str, as_of: dt.date | None = None,
                      run_time=None, table_prefix: str | None = "") -> DataFrame:
    """Overwrite the four demand tables in dependency order; return their row counts.

    ``as_of`` is today unless named. The tables are registered in the catalog as
    ``<prefix><dataset>`` with their descriptions, unless the prefix is None.
    """
    loc = Location(location)
    as_of = as_of or dt.date.today()
    write_overwrite(load_raw(spark, feed), loc.table(RAW))
    raw = spark.read.parquet(loc.table(RAW)).select(*TRIP_COLUMNS)
    write_overwrite(demand.clean_demand_trips(raw), loc.table(CLEANED))
    cleaned = spark.read.parquet(loc.table(CLEANED))
    write_overwrite(demand.demand_quality_report(cleaned), loc.table(CLEANED_RULE_COUNTS))
    write_overwrite(demand.hourly_demand(cleaned), loc.table(HOURLY))
    features = demand.zone_demand_features(spark.read.parquet(loc.table(HOURLY)), as_of, run_time)
    publish_features(spark, features, loc.table(FEATURES), rejected_path=loc.table(REJECTED))
    if table_prefix is not None:
        for name, description in DESCRIPTIONS.items():
            register_table(spark, f"{table_prefix}{name}", loc.table(name), description)
    frames = [spark.read.parquet(loc.table(n)).agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
              .select(F.lit(n).alias("dataset"), "row_count") for n in DEMAND_TABLES]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# ------------------------------------------------- (spark, data_dir) queries

def demand_trip_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw 2024 trips table and return it as stored."""
    loc = Location(fresh_location(spark, "demand_trip_load"))
    write_overwrite(load_raw(spark, trip_feed(data_dir)), loc.table(RAW))
    return spark.read.parquet(loc.table(RAW)).select(*TRIP_COLUMNS)


def demand_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.clean_demand_trips(load_raw(spark, trip_feed(data_dir)))


def demand_trip_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand_trips(spark, data_dir)


def demand_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.demand_quality_report(demand_trips(spark, data_dir))


def hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.hourly_demand(demand_trips(spark, data_dir))


def zone_demand_features(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, run_time=None) -> DataFrame:
    return demand.zone_demand_features(hourly_demand(spark, data_dir), as_of, run_time)


def demand_feature_backfill(spark: SparkSession, data_dir: str, first=DEFAULT_BACKFILL[0],
                            last=DEFAULT_BACKFILL[1]) -> DataFrame:
    return demand.demand_feature_backfill(hourly_demand(spark, data_dir), first, last)


def weekly_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.weekly_demand_profile(hourly_demand(spark, data_dir))


def pickup_collision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.pickup_collision_report(load_raw(spark, trip_feed(data_dir)))


def demand_feature_publish(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, run_time=None) -> DataFrame:
    loc = Location(fresh_location(spark, "demand_feature_publish"))
    features = zone_demand_features(spark, data_dir, as_of, run_time)
    return publish_features(spark, features, loc.table(FEATURES), FEATURES, loc.table(REJECTED))


def demand_update(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_demand_update(spark, trip_feed(data_dir), fresh_location(spark, "demand_update"), DEFAULT_AS_OF)


def zone_demand_forecast(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Forecast the week from ``as_of`` on, store the forecast and return it as stored."""
    path = Location(fresh_location(spark, "zone_demand_forecast")).table(FORECAST)
    write_overwrite(demand.zone_demand_forecast(hourly_demand(spark, data_dir), as_of), path)
    return spark.read.parquet(path)


def route_demand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish trips and mean fare of each directed route over the seven days before each date; return what was published."""
    loc = Location(fresh_location(spark, "route_demand_features"))
    features = prior_days(silver_trips(spark, data_dir), ["PULocationID", "DOLocationID"]).withColumnsRenamed(
        {"trips_prior": "route_trips_prior_7d", "avg_fare_prior": "route_avg_fare_prior_7d"})
    return publish_features(spark, features, loc.table(ROUTE_FEATURES), ROUTE_FEATURES, loc.table(f"{ROUTE_FEATURES}_rejected"),
                            ("PULocationID", "DOLocationID", "feature_date"), ROUTE_DESCRIPTION)


def zone_popularity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish how popular each zone was in the week before each date; return what was published."""
    loc = Location(fresh_location(spark, "zone_popularity_features"))
    return publish_features(spark, zones.zone_popularity(silver_trips(spark, data_dir)), loc.table(POPULARITY), POPULARITY,
                            keys=("feature_date", "zone"), description=POPULARITY_DESCRIPTION)


def zone_seasonality_features(spark: SparkSession, data_dir: str, as_of: dt.date = SEASON_AS_OF) -> DataFrame:
    """Publish each zone's demand cycles over the twelve weeks before ``as_of``; return what was published."""
    loc = Location(fresh_location(spark, "zone_seasonality_features"))
    features = zones.zone_seasonality(hourly_demand(spark, data_dir), as_of)
    return publish_features(spark, features, loc.table(SEASONALITY), SEASONALITY, description=SEASONALITY_DESCRIPTION)
