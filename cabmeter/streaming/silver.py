"""Silver cleaning as a stream, with rule failure counts stored per micro-batch.

The kept rows go to the silver table, the removed rows with their failed checks
to the quarantine table, and the rule counts to the counts table. Every row
belongs to a load, and a load written again replaces itself, so a batch replayed
after a failure is never stored twice. A load's counts are written last: a load
with counts is complete.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabmeter.functions.features import with_trip_features
from cabmeter.functions.rules import ANALYTICS_RULES, Rule, all_pass, drop_rules
from cabmeter.operators.cleaning import failed_checks, rule_count_columns
from cabmeter.plans.store import by_date, write_dynamic
from cabmeter.schema import TRIP_SCHEMA

LOAD = "load"


def stream_load_id(batch_id: int) -> str:
    return f"stream-{batch_id:010d}"


def write_clean_load(bronze: DataFrame, load: Column, silver_path: str, quarantine_path: str,
                     counts_path: str, run_id: str, rules: tuple[Rule, ...] = ANALYTICS_RULES) -> None:
    """Write bronze rows as the loads that ``load`` names: silver rows, quarantined rows, then rule counts.

    Silver rows are dealt by date without their features, which are derived again where the rows are written.
    """
    featured = with_trip_features(bronze).withColumn(LOAD, load)
    has_vendor = F.col("VendorID").isNotNull()
    kept = featured.where(has_vendor & all_pass(drop_rules(rules))).select(*dict.fromkeys([*bronze.columns, "pickup_date"]))
    write_dynamic(with_trip_features(by_date(kept).select(*bronze.columns)).withColumn(LOAD, load), silver_path, LOAD, "pickup_date")
    rejected = featured.withColumn("failed_rules", failed_checks(rules)).where(F.size("failed_rules") > 0)
    write_dynamic(rejected.select(*bronze.columns, "failed_rules", LOAD), quarantine_path, LOAD)
    counts = featured.where(has_vendor).groupBy(LOAD).agg(*rule_count_columns(rules))
    write_dynamic(counts.withColumn("run_id", F.lit(run_id)), counts_path, LOAD)


def clean_trip_stream(spark: SparkSession, bronze_path: str, silver_path: str, quarantine_path: str,
                      counts_path: str, checkpoint: str, run_id: str,
                      rules: tuple[Rule, ...] = ANALYTICS_RULES,
                      max_files_per_trigger: int | None = None,
                      bronze_schema: T.StructType = TRIP_SCHEMA) -> None:
    """Process every new bronze row into silver."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        # Deriving the features for each output is cheaper than keeping a copy of the batch.
        write_clean_load(batch, F.lit(stream_load_id(batch_id)), silver_path, quarantine_path, counts_path, run_id, rules)

    reader = spark.readStream.schema(bronze_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (reader.parquet(bronze_path).select(*bronze_schema.names)
             .writeStream.foreachBatch(per_batch)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
