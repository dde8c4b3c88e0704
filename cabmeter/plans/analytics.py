"""The trip-analytics pipeline: bronze -> silver -> gold -> training set -> model tables.

Two ways to feed a table location, in any order:

* ``run_analytics_update`` streams every new delivered file into bronze and
  silver (exactly once, resumable), then rebuilds only the gold and training
  partitions of the pickup dates that received new silver rows;
* ``refresh_for_files`` loads named files and does the same partial rebuild, for
  callers that track deliveries by file name.

A file loaded by name replaces whatever the streams bring of it, before or later,
so that each file counts once. ``run_full_refresh`` builds all tables anew beside
the old ones and then lets every reader of the location see the new ones.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabmeter.operators import cleaning, evaluation, gold, training
from cabmeter.plans.layout import LATER_GROUP, TRIP_GROUPS, fresh_location, shared_root, trip_feed
from cabmeter.plans.store import Location, by_date, exists, read_table, register_table, write_dynamic, write_overwrite
from cabmeter.schema import TRIP_COLUMNS, TRIP_SCHEMA
from cabmeter.sources.trips import TripFeed, read_bronze, rows_of_files
from cabmeter.streaming.gold import latest_location_metrics, maintain_location_metrics
from cabmeter.streaming.ingest import ingest_trip_files
from cabmeter.streaming.silver import LOAD, clean_trip_stream, write_clean_load

BRONZE = "bronze_taxi_trips"
SILVER = "silver_taxi_features"
QUARANTINE = "silver_rejected_trips"
RULE_COUNTS = "silver_rule_counts"
PROPAGATED = "_propagated_loads"
# Files loaded by name: their names, and their bronze rows (the bronze stream owns its own folder).
NAMED_FILES = "_files_loaded_by_name"
NAMED_BRONZE = "bronze_files_loaded_by_name"
NAMED_LOAD = "file-"
# Names of the complete full refreshes of a location, with the time each took over.
REFRESHES = "_refreshes"
GOLD_HOURLY = "gold_hourly_location_metrics"
GOLD_DAILY = "gold_daily_time_patterns"
GOLD_ROUTES = "gold_location_pair_metrics"
TRAINING = "ml_training_data"
METRICS = "ml_model_training"
REGISTRY = "ml_model_registry"
REGISTRY_HISTORY = "ml_model_registry_history"
PREDICTIONS = "ml_predictions"
ANALYTICS_TABLES = (BRONZE, SILVER, GOLD_HOURLY, GOLD_DAILY, GOLD_ROUTES, TRAINING, METRICS, REGISTRY,
                    PREDICTIONS)
GOLD_TABLES = (GOLD_HOURLY, GOLD_DAILY, GOLD_ROUTES)
# Files per micro-batch of the update's streams: a backlog is processed in bounded batches.
MAX_FILES_PER_TRIGGER = 1000
DEFAULT_CATALOG = "main"
DEFAULT_SCHEMA = "taxi_analytics"

# Table descriptions registered with the catalog when the caller names a table prefix.
DESCRIPTIONS = {
    BRONZE: "Trip records as delivered, every file of every schema group, converted to the declared types",
    SILVER: "Trips with a vendor that pass the cleaning rules, with time, distance, location and flag features",
    GOLD_HOURLY: "Trips, means, revenue and airport shares per pickup date, hour and pickup zone",
    GOLD_DAILY: "Trips, means, revenue, distinct zones and card and cash shares per date, weekday and day part",
    GOLD_ROUTES: "Per pickup date and directed zone pair with at least five trips: counts, means, duration range",
    TRAINING: "Plausible silver rides with the fare target and a repeatable split by pickup date and zone",
    METRICS: "RMSE, MAE and correlation of the fixed-weight fare formula on the held-out trips",
    REGISTRY: "The current fare model: name, version, status, location and metrics",
    PREDICTIONS: "The 1,000 held-out trips with the smallest trip_id, scored, with errors and error flags",
}

SILVER_COLUMNS = TRIP_COLUMNS + [
    "trip_duration_minutes", "speed_mph", "pickup_hour", "pickup_day_of_week", "pickup_date",
    "time_of_day", "is_airport_pickup", "is_airport_dropoff", "trip_category", "peak_hour_flag",
    "multi_passenger_flag",
]
GOLD_BUILDERS = {
    GOLD_HOURLY: gold.hourly_location_metrics,
    GOLD_DAILY: gold.daily_time_patterns,
    GOLD_ROUTES: gold.route_metrics,
}
GOLD_COLUMNS = {
    GOLD_HOURLY: ["pickup_date", "pickup_hour", "PULocationID", "trip_count", "avg_trip_distance",
                  "avg_trip_duration", "avg_fare_amount", "avg_total_amount", "avg_speed_mph",
                  "avg_passenger_count", "total_revenue", "airport_pickup_count", "airport_dropoff_count",
                  "airport_pickup_pct", "airport_dropoff_pct"],
    GOLD_DAILY: ["pickup_date", "pickup_day_of_week", "time_of_day", "trip_count", "avg_trip_distance",
                 "avg_trip_duration", "avg_fare_amount", "avg_tip_amount", "avg_speed_mph", "total_revenue",
                 "unique_pickup_locations", "unique_dropoff_locations", "credit_card_count", "cash_count",
                 "credit_card_pct", "cash_pct"],
    GOLD_ROUTES: ["pickup_date", "PULocationID", "DOLocationID", "route_trip_count", "avg_route_distance",
                  "avg_route_duration", "avg_route_fare", "avg_route_speed", "min_route_duration",
                  "max_route_duration"],
}


# ---------------------------------------------------------------- batch views

def bronze_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_bronze(spark, trip_feed(data_dir))


def silver_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_trips(bronze_trips(spark, data_dir))


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.training_data(silver_trips(spark, data_dir))


# ------------------------------------------------------------ table read-back

def table_schema(spark: SparkSession, name: str):
    """Declared schema of a stored table, derived by analysing its builder on an empty input."""
    bronze = spark.createDataFrame([], TRIP_SCHEMA)
    silver = cleaning.clean_trips(bronze)
    train = training.training_data(silver)
    if name in (BRONZE, NAMED_BRONZE):
        return TRIP_SCHEMA
    if name == SILVER:
        return T.StructType(silver.select(*SILVER_COLUMNS).schema.fields + [T.StructField(LOAD, T.StringType())])
    if name in GOLD_BUILDERS:
        return GOLD_BUILDERS[name](silver).select(*GOLD_COLUMNS[name]).schema
    if name == TRAINING:
        return train.schema
    metrics = evaluation.model_evaluation(train, "1970-01-01 00:00:00")
    if name == METRICS:
        return metrics.schema
    if name == REGISTRY:
        return evaluation.model_registry(metrics, "", "", "1970-01-01 00:00:00").schema
    if name == PREDICTIONS:
        return evaluation.fare_predictions(train).schema
    raise KeyError(name)


_SCHEMAS: dict = {}


def stored_schema(spark: SparkSession, name: str):
    """``table_schema`` computed once per table name (the schemas are fixed)."""
    if name not in _SCHEMAS:
        _SCHEMAS[name] = table_schema(spark, name)
    return _SCHEMAS[name]


def read_stored(spark: SparkSession, loc: Location, name: str, further: tuple = ()) -> DataFrame:
    """A stored table with its declared schema and ``further`` fields; empty when nothing has been written yet."""
    schema = T.StructType(stored_schema(spark, name).fields + list(further))
    path = loc.table(name)
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def each_file_once(spark: SparkSession, loc: Location, streamed: DataFrame, named: DataFrame) -> DataFrame:
    """Streamed rows, but those of files loaded by name only from there."""
    if not exists(spark, loc.table(NAMED_FILES)):
        return streamed
    files = spark.read.schema("source_file string").parquet(loc.table(NAMED_FILES)).distinct()
    return (streamed.join(files, "source_file", "left_anti")
            .unionByName(named.join(files, "source_file", "left_semi")))


def read_bronze_table(spark: SparkSession, loc: Location) -> DataFrame:
    named = read_stored(spark, loc, NAMED_BRONZE).select(*TRIP_COLUMNS)
    return each_file_once(spark, loc, read_stored(spark, loc, BRONZE).select(*TRIP_COLUMNS), named)


def read_silver(spark: SparkSession, loc: Location, dates: list[dt.date] | None = None, further: tuple = ()) -> DataFrame:
    """Stored silver rows, of ``dates`` only where given, with ``further`` fields beside the declared columns.

    Silver is partitioned by pickup_date, so the folders of all other dates are never read.
    """
    rows = read_stored(spark, loc, SILVER, further)
    if dates is not None:
        rows = rows.where(F.col("pickup_date").isin(dates))
    by_name = F.col(LOAD).startswith(NAMED_LOAD)
    rows = each_file_once(spark, loc, rows.where(~by_name), rows.where(by_name))
    return rows.select(*SILVER_COLUMNS, *[f.name for f in further])


def read_gold(spark: SparkSession, loc: Location, name: str) -> DataFrame:
    return read_stored(spark, loc, name).select(*GOLD_COLUMNS[name])


def read_training(spark: SparkSession, loc: Location) -> DataFrame:
    return read_stored(spark, loc, TRAINING).select(*training.TRAINING_COLUMNS)


def read_public(spark: SparkSession, loc: Location, name: str) -> DataFrame:
    """A stored table as its users see it: each file once, without the columns that only the jobs need."""
    if name == BRONZE:
        return read_bronze_table(spark, loc)
    if name == SILVER:
        return read_silver(spark, loc)
    return read_stored(spark, loc, name)


# -------------------------------------------------------------- partial rebuild

def rebuild_dates(spark: SparkSession, loc: Location, dates: list[dt.date]) -> None:
    """Recompute gold and training partitions of ``dates`` from all silver rows of those dates.

    Each table reads only its own columns of the affected date folders and combines rows before its
    shuffle. Writes replace only those partitions, so reruns and retries give the same tables.
    """
    affected = read_silver(spark, loc, dates)
    for name, build in GOLD_BUILDERS.items():
        write_dynamic(by_date(build(affected).select(*GOLD_COLUMNS[name])), loc.table(name))
    # Silver files hold few dates each, and the training set keeps most of their rows, so these stay in their tasks.
    write_dynamic(training.training_data(affected), loc.table(TRAINING))


def dates_of_loads(spark: SparkSession, loc: Location, loads: list[str]) -> list[dt.date]:
    """Pickup dates with silver rows of ``loads``: calendar dates, so there are never many."""
    dates = read_stored(spark, loc, SILVER).where(F.col(LOAD).isin(loads)).select("pickup_date").distinct()
    return sorted(row.pickup_date for row in dates.collect())


def refresh_models(spark: SparkSession, loc: Location, run_time, catalog: str, schema: str) -> None:
    """Metrics, registry row and predictions from the stored training table (overwritten each run).

    Every registry row is also added to the history of models.
    """
    train = read_training(spark, loc)
    write_overwrite(evaluation.model_evaluation(train, run_time), loc.table(METRICS))
    metrics = read_stored(spark, loc, METRICS)
    write_overwrite(evaluation.model_registry(metrics, catalog, schema, run_time), loc.table(REGISTRY))
    read_stored(spark, loc, REGISTRY).write.mode("append").parquet(loc.table(REGISTRY_HISTORY))
    write_overwrite(evaluation.fare_predictions(train), loc.table(PREDICTIONS))


def dataset_counts(spark: SparkSession, loc: Location, names=ANALYTICS_TABLES) -> DataFrame:
    frames = [read_public(spark, loc, name).agg(F.count("*").alias("row_count")).select(F.lit(name).alias("dataset"), "row_count")
              for name in names]
    return reduce(DataFrame.unionByName, frames)


def current_location(spark: SparkSession, root: str) -> Location:
    """Where the tables of ``root`` lie: in its latest complete full refresh, or else in ``root`` itself."""
    path = f"{root.rstrip('/')}/{REFRESHES}"
    if not exists(spark, path):
        return Location(root)
    done = spark.read.schema("location string, finished timestamp").parquet(path)
    return Location(done.agg(F.max_by("location", "finished")).first()[0])


# --------------------------------------------------------------------- jobs

def pending_loads(spark: SparkSession, loc: Location) -> list[str]:
    """Silver loads whose gold, training and model outputs have not been completed yet.

    A load is marked done only after every downstream table was rewritten, so
    an update that stopped midway is finished by the next one. The list has one
    entry per micro-batch or named file, and so has the table of rule counts that it is read from.
    """
    if not exists(spark, loc.table(RULE_COUNTS)):
        return []
    loads = spark.read.schema(f"checked_rows long, {LOAD} string").parquet(loc.table(RULE_COUNTS)).select(LOAD).distinct()
    done_path = loc.table(PROPAGATED)
    if exists(spark, done_path):
        loads = loads.join(spark.read.schema("load string").parquet(done_path), LOAD, "left_anti")
    return sorted(r[0] for r in loads.collect())


def mark_propagated(spark: SparkSession, loc: Location, loads: list[str]) -> None:
    spark.createDataFrame([(x,) for x in loads], "load string").write.mode("append").parquet(
        loc.table(PROPAGATED))


def run_analytics_update(spark: SparkSession, feed: TripFeed, location: str,
                         run_time: dt.datetime | str | None = None, catalog: str = DEFAULT_CATALOG,
                         schema: str = DEFAULT_SCHEMA, max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER,
                         table_prefix: str | None = None) -> DataFrame:
    """One pipeline update over every file seen so far; returns each dataset's row count.

    With ``table_prefix`` the nine tables are also registered in the catalog as
    ``<prefix><dataset>`` with their descriptions.

    Streams resume from their checkpoints, so only new files are read. Gold and
    training partitions are rebuilt for the dates of every silver load not yet
    propagated (new ones, and any left by an update that stopped midway). With
    nothing pending and the model tables present, nothing downstream is
    rewritten, so an update without new files changes nothing.
    """
    loc = current_location(spark, location)
    update_tables(spark, feed, loc, run_time, catalog, schema, max_files_per_trigger)
    if table_prefix is not None:
        register_tables(spark, loc, table_prefix)
    return dataset_counts(spark, loc)


def load_new_files(spark: SparkSession, feed: TripFeed, loc: Location,
                   max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER) -> tuple:
    """Stream new files into bronze and silver; returns the fields that they have beyond the declared ones."""
    feed = feed.with_schemas(spark)
    bronze_schema = read_bronze(spark, feed).schema
    ingest_trip_files(spark, feed, loc.table(BRONZE), loc.checkpoint(BRONZE), max_files_per_trigger)
    clean_trip_stream(spark, loc.table(BRONZE), loc.table(SILVER), loc.table(QUARANTINE),
                      loc.table(RULE_COUNTS), loc.checkpoint(SILVER), uuid.uuid4().hex,
                      max_files_per_trigger=max_files_per_trigger, bronze_schema=bronze_schema)
    return tuple(f for f in bronze_schema.fields if f.name not in TRIP_COLUMNS)


def update_tables(spark: SparkSession, feed: TripFeed, loc: Location, run_time, catalog: str, schema: str,
                  max_files_per_trigger: int | None) -> None:
    """Load new files, then bring every table behind silver up to date."""
    load_new_files(spark, feed, loc, max_files_per_trigger)
    loads = pending_loads(spark, loc)
    if loads:
        rebuild_dates(spark, loc, dates_of_loads(spark, loc, loads))
    if loads or not exists(spark, loc.table(METRICS)):
        refresh_models(spark, loc, run_time, catalog, schema)
    if loads:
        mark_propagated(spark, loc, loads)


def register_tables(spark: SparkSession, loc: Location, prefix: str) -> None:
    """Register the stored tables with the session catalog, each with its description.

    The bronze and silver tables show rows as stored. Where files were also loaded by name, take
    ``read_bronze_table`` and ``read_silver``, which count each file once.
    """
    for name in ANALYTICS_TABLES:
        if exists(spark, loc.table(name)):
            register_table(spark, f"{prefix}{name}", loc.table(name), DESCRIPTIONS[name], stored_schema(spark, name))


def run_full_refresh(spark: SparkSession, feed: TripFeed, root: str,
                     run_time: dt.datetime | str | None = None, catalog: str = DEFAULT_CATALOG,
                     schema: str = DEFAULT_SCHEMA, table_prefix: str | None = None) -> tuple[str, DataFrame]:
    """Rebuild everything from all delivered files, then let ``root`` stand for the new tables.

    No earlier checkpoint or table is read, so the result equals a first update
    on empty state whatever was stored before, including after a rule change.
    Readers and later updates of ``root`` change over at once, when the refresh is complete;
    the old tables stay on disk, unread. Returns where the new tables lie and their row counts.
    """
    loc = Location(f"{root.rstrip('/')}/refresh-{uuid.uuid4().hex[:12]}")
    update_tables(spark, feed, loc, run_time, catalog, schema, MAX_FILES_PER_TRIGGER)
    (spark.range(1).select(F.lit(loc.root).alias("location"), F.current_timestamp().alias("finished"))
     .write.mode("append").parquet(f"{root.rstrip('/')}/{REFRESHES}"))
    if table_prefix is not None:
        register_tables(spark, loc, table_prefix)
    return loc.root, dataset_counts(spark, loc)


def refresh_for_files(spark: SparkSession, feed: TripFeed, location: str, files: list[str] | tuple[str, ...],
                      run_id: str | None = None) -> DataFrame:
    """Load the named files, clean them, and rebuild the gold dates they touch.

    Each file is a load of its own and replaces itself, so retries and overlapping
    sets of files give the same tables. Returns one row per gold dataset and affected
    pickup date with that date's row count after the refresh.
    """
    loc = current_location(spark, location)
    load = F.concat(F.lit(NAMED_LOAD), "source_file")
    loads = [f"{NAMED_LOAD}{name}" for name in files]
    write_dynamic(rows_of_files(read_bronze(spark, feed), files).withColumn(LOAD, load), loc.table(NAMED_BRONZE), LOAD)
    stored = spark.read.option("mergeSchema", True).parquet(loc.table(NAMED_BRONZE)).where(F.col(LOAD).isin(loads))
    write_clean_load(stored.drop(LOAD), load, loc.table(SILVER), loc.table(QUARANTINE), loc.table(RULE_COUNTS),
                     run_id or uuid.uuid4().hex)
    spark.createDataFrame([(name,) for name in files], "source_file string").write.mode("append").parquet(
        loc.table(NAMED_FILES))
    changed = dates_of_loads(spark, loc, loads)
    rebuild_dates(spark, loc, changed)
    mark_propagated(spark, loc, loads)
    return gold_date_counts(spark, loc, changed)


def gold_date_counts(spark: SparkSession, loc: Location, dates: list[dt.date]) -> DataFrame:
    """Rows of each gold table on each of ``dates`` (0 when a table has none that day)."""
    keys = spark.createDataFrame([(d,) for d in dates], "pickup_date date").select(F.explode(F.array(*[F.lit(n) for n in GOLD_TABLES])).alias("dataset"), "pickup_date")
    counts = None
    for n in GOLD_TABLES:
        c = (read_gold(spark, loc, n).where(F.col("pickup_date").isin(dates))
             .groupBy("pickup_date").count().select(F.lit(n).alias("dataset"), "pickup_date", "count"))
        counts = c if counts is None else counts.unionByName(c)
    return (keys.join(counts, ["dataset", "pickup_date"], "left")
            .select("dataset", "pickup_date", F.coalesce("count", F.lit(0)).cast("bigint").alias("row_count")))


# ------------------------------------------------- (spark, data_dir) queries

def trip_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream every delivered file into a fresh bronze table and return the stored rows."""
    loc = Location(fresh_location(spark, "trip_file_ingest"))
    ingest_trip_files(spark, trip_feed(data_dir), loc.table(BRONZE), loc.checkpoint(BRONZE),
                      MAX_FILES_PER_TRIGGER)
    return spark.read.parquet(loc.table(BRONZE)).select(*TRIP_COLUMNS)


def trip_feature_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream files to bronze, bronze to silver, and return the stored silver rows."""
    loc = Location(fresh_location(spark, "trip_feature_stream"))
    load_new_files(spark, trip_feed(data_dir), loc)
    return read_silver(spark, loc)


def new_column_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver trips of all file groups, the latest of which brings a column that the earlier ones lack.

    Such a column is kept under its own name and type, and is NULL in the rows of earlier files.
    """
    loc = Location(fresh_location(spark, "new_column_update"))
    further = load_new_files(spark, trip_feed(data_dir, (*TRIP_GROUPS, LATER_GROUP)), loc)
    return read_silver(spark, loc, further=further)


def stream_rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the silver stream and sum its stored per-batch rule counts per rule."""
    loc = Location(fresh_location(spark, "stream_rule_counts"))
    load_new_files(spark, trip_feed(data_dir), loc)
    return summed_rule_counts(spark, loc)


def summed_rule_counts(spark: SparkSession, loc: Location) -> DataFrame:
    from cabmeter.functions.rules import ANALYTICS_RULES

    counts = spark.read.parquet(loc.table(RULE_COUNTS))
    summed = counts.agg(F.sum("checked_rows").alias("checked_rows"),
                        *[F.sum(f"failed__{r.name}").alias(f"failed__{r.name}") for r in ANALYTICS_RULES],
                        F.sum("dropped_rows").alias("dropped_rows"))
    return cleaning.quality_report_from_counts(summed).select(
        "rule", F.col("checked_rows").cast("bigint"), F.col("failed_rows").cast("bigint"))


def quality_report_by_run(spark: SparkSession, loc: Location) -> DataFrame:
    """The per-rule quality report of every stored update (run), from its micro-batch counts."""
    from cabmeter.functions.rules import ANALYTICS_RULES

    counts = spark.read.parquet(loc.table(RULE_COUNTS))
    per_run = counts.groupBy("run_id").agg(
        F.sum("checked_rows").alias("checked_rows"),
        *[F.sum(f"failed__{r.name}").alias(f"failed__{r.name}") for r in ANALYTICS_RULES],
        F.sum("dropped_rows").alias("dropped_rows"))
    rows = F.array(*[
        F.struct(F.lit(r.name).alias("rule"), F.lit(r.action).alias("action"),
                 F.col(f"failed__{r.name}").alias("failed_rows"))
        for r in ANALYTICS_RULES
    ])
    return per_run.select("run_id", "checked_rows", "dropped_rows", F.explode(rows).alias("r")).select(
        "run_id", "r.rule", "r.action", F.col("checked_rows").cast("bigint"),
        F.col("r.failed_rows").cast("bigint").alias("failed_rows"),
        F.try_divide(F.col("checked_rows") - F.col("r.failed_rows"), F.col("checked_rows")).alias("pass_rate"),
        F.col("dropped_rows").cast("bigint"))


def streaming_location_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the trips into the stateful hourly aggregation; return the gold table it keeps current."""
    loc = Location(fresh_location(spark, "streaming_location_metrics"))
    ingest_trip_files(spark, trip_feed(data_dir), loc.table(BRONZE), loc.checkpoint(BRONZE),
                      MAX_FILES_PER_TRIGGER)
    maintain_location_metrics(spark, loc.table(BRONZE), loc.table(GOLD_HOURLY), loc.checkpoint(GOLD_HOURLY),
                              MAX_FILES_PER_TRIGGER)
    return latest_location_metrics(spark, loc.table(GOLD_HOURLY)).select(*GOLD_COLUMNS[GOLD_HOURLY])


def trip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.trip_features(bronze_trips(spark, data_dir))


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.quarantine_summary(bronze_trips(spark, data_dir))


def high_tip_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.high_tip_trips(silver_trips(spark, data_dir))


def hourly_location_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold hourly location metrics; ``run_analytics_update`` stores them partitioned by pickup_date."""
    return gold.hourly_location_metrics(silver_trips(spark, data_dir))


def daily_time_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold daily time patterns; ``run_analytics_update`` stores them partitioned by pickup_date."""
    return gold.daily_time_patterns(silver_trips(spark, data_dir))


def route_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold route metrics; ``run_analytics_update`` stores them partitioned by pickup_date."""
    return gold.route_metrics(silver_trips(spark, data_dir))


def hourly_revenue_by_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.hourly_revenue_by_payment_type(silver_trips(spark, data_dir))


def daily_trip_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.daily_trip_kpis(silver_trips(spark, data_dir))


def peak_hour_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.peak_hour_summary(silver_trips(spark, data_dir))


def airport_trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.airport_trip_summary(silver_trips(spark, data_dir))


def daily_zone_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.daily_zone_reach_approx(silver_trips(spark, data_dir))


def route_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.route_history_features(silver_trips(spark, data_dir))


def freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.freshness(silver_trips(spark, data_dir))


def analytics_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.quality_report(bronze_trips(spark, data_dir))


def quality_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.quality_by_date(bronze_trips(spark, data_dir))


def rejected_trip_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.quarantine(bronze_trips(spark, data_dir))


def vendor_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.vendor_quality_summary(bronze_trips(spark, data_dir))


def cleaning_retention_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.cleaning_retention_by_date(bronze_trips(spark, data_dir))


def file_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    from cabmeter.sources.trips import file_schema_report as report

    return report(spark, trip_feed(data_dir))


def file_ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    from cabmeter.operators.audit import file_ingest_audit as audit

    return audit(bronze_trips(spark, data_dir))


def changed_partition_dates(spark: SparkSession, data_dir: str, new_files=None) -> DataFrame:
    """Pickup dates whose gold partitions a set of new files changes (default: the latest file)."""
    from cabmeter.operators.audit import changed_dates, latest_file

    bronze = bronze_trips(spark, data_dir)
    files = latest_file(bronze) if new_files is None else new_files
    return changed_dates(rows_of_files(bronze, files))


def analytics_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """One update into a fresh location: every delivered file is new."""
    return run_analytics_update(spark, trip_feed(data_dir), fresh_location(spark, "analytics_update"))


def analytics_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    _, counts = run_full_refresh(spark, trip_feed(data_dir), f"{shared_root(spark)}/cabmeter/analytics")
    return counts


# ------------------------------------------------------------ modeling queries

def training_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training set; ``run_analytics_update`` stores it partitioned by pickup_date."""
    return training_rows(spark, data_dir)


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.split_summary(training_rows(spark, data_dir))


def encoded_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.encoded_features(training_rows(spark, data_dir))


def fare_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.fare_scores(training_rows(spark, data_dir))


def feature_drift_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.feature_drift_train_test(training_rows(spark, data_dir))


def model_evaluation(spark: SparkSession, data_dir: str, run_time=None) -> DataFrame:
    """Model metrics; ``run_analytics_update`` replaces the stored metrics table each run."""
    return evaluation.model_evaluation(training_rows(spark, data_dir), run_time)


def model_registry(spark: SparkSession, data_dir: str, run_time=None) -> DataFrame:
    """Registry entry; ``run_analytics_update`` overwrites the stored one-row registry table."""
    metrics = evaluation.model_evaluation(training_rows(spark, data_dir), run_time)
    return evaluation.model_registry(metrics, DEFAULT_CATALOG, DEFAULT_SCHEMA, run_time)


def fare_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions; ``run_analytics_update`` overwrites the stored predictions table."""
    return evaluation.fare_predictions(training_rows(spark, data_dir))


def test_set_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.test_set_errors(training_rows(spark, data_dir))


def error_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.error_distribution(fare_predictions(spark, data_dir))


def error_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.error_percentiles_approx(test_set_errors(spark, data_dir))


def error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.error_by_segment(test_set_errors(spark, data_dir))


def error_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.error_by_zone(training_rows(spark, data_dir))


def model_metrics_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.model_metrics_by_date(training_rows(spark, data_dir))


def current_model_metrics(spark: SparkSession, data_dir: str, run_time=None) -> DataFrame:
    """Write the metrics table as an update does, then read the stored row back."""
    loc = Location(fresh_location(spark, "current_model_metrics"))
    write_overwrite(evaluation.model_evaluation(training_rows(spark, data_dir), run_time), loc.table(METRICS))
    return read_table(spark, loc.table(METRICS),
                      ["model_type", "rmse", "mae", "correlation", "training_timestamp"])
