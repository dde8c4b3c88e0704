"""Delivery audits: per-file contents and the pickup dates a set of new files touches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmeter.operators.cleaning import clean_trips

# Month stamp inside a delivered file name, e.g. yellow_tripdata_2024-02.parquet.
FILE_MONTH_PATTERN = r"(\d{4}-\d{2})"


def file_month(name: F.Column) -> F.Column:
    return F.try_to_date(F.concat(F.regexp_extract(name, FILE_MONTH_PATTERN, 1), F.lit("-01")))


def file_ingest_audit(bronze: DataFrame) -> DataFrame:
    """Per delivered file: rows, distinct and repeated records, rows outside the file's month."""
    month = file_month(F.col("source_file"))
    pickup_month = F.trunc(F.to_date("tpep_pickup_datetime"), "month")
    agg = bronze.withColumn("file_month", month).groupBy("source_file", "file_month").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("trip_id").alias("distinct_trip_ids"),
        F.count_if(pickup_month < F.col("file_month")).alias("early_rows"),
        F.count_if(pickup_month > F.col("file_month")).alias("future_rows"),
        F.min("tpep_pickup_datetime").alias("min_pickup"),
        F.max("tpep_pickup_datetime").alias("max_pickup"),
    )
    return agg.select("source_file", "row_count", "distinct_trip_ids",
                      (F.col("row_count") - F.col("distinct_trip_ids")).alias("repeated_rows"),
                      "file_month", "early_rows", "future_rows", "min_pickup", "max_pickup")


def latest_file(bronze: DataFrame) -> DataFrame:
    """One-row frame naming the delivered file with the greatest name (the latest month)."""
    return bronze.agg(F.max("source_file").alias("source_file"))


def changed_dates(new_rows: DataFrame) -> DataFrame:
    """Pickup dates of new rows that survive silver cleaning, with how many there are."""
    return clean_trips(new_rows).groupBy("pickup_date").agg(F.count(F.lit(1)).alias("new_rows"))
