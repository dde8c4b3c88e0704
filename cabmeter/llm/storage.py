"""Intermediate tables in the cluster's shared folder, so that a lost executor costs no more than one step."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cabmeter.plans.layout import fresh_location


def stored(frame: DataFrame, job: str) -> DataFrame:
    """Writes a frame to a new table under the shared folder and reads it back."""
    spark = frame.sparkSession
    location = fresh_location(spark, job)
    frame.write.parquet(location)
    return spark.read.schema(frame.schema).parquet(location)
