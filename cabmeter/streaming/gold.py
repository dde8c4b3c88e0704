"""Hourly location metrics kept current from the trips read as a stream.

The stream reads bronze, whose commit log lists every row once, and cleans the
trips itself, so a silver batch written again is never counted twice. The
aggregation keeps one state row per (date, hour, zone) with no watermark: a late
trip for an old hour updates its group. Each micro-batch stores the groups it
changed, with their full values; a reader takes every group's latest values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabmeter.operators.cleaning import clean_trips
from cabmeter.operators.gold import HOURLY_KEYS, hourly_location_aggregates, with_airport_shares
from cabmeter.plans.store import by_date
from cabmeter.schema import TRIP_SCHEMA
from cabmeter.streaming.latest import LatestValues


def location_metrics(gold_path: str) -> LatestValues:
    return LatestValues(gold_path, tuple(HOURLY_KEYS))


def maintain_location_metrics(spark: SparkSession, bronze_path: str, gold_path: str, checkpoint: str,
                              max_files_per_trigger: int | None = None) -> None:
    """Add every new bronze trip to the stored hourly metrics, then stop."""
    reader = spark.readStream.schema(TRIP_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    groups = clean_trips(reader.parquet(bronze_path)).groupBy(*HOURLY_KEYS).agg(*hourly_location_aggregates())

    def publish(batch: DataFrame, batch_id: int) -> None:
        location_metrics(gold_path).publish(by_date(with_airport_shares(batch)), batch_id)

    query = (groups.writeStream.outputMode("update").foreachBatch(publish)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def latest_location_metrics(spark: SparkSession, gold_path: str) -> DataFrame:
    """The current value of every group that ``maintain_location_metrics`` stored."""
    return location_metrics(gold_path).read(spark)
