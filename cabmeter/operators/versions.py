"""Fare-model versions over time: each is active from one day to the next version's, and scores the trips of these days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabmeter.functions.model import fare_terms


def model_versions(fits: DataFrame) -> DataFrame:
    """(model_file, valid_from, valid_to, status, coefficients) from fits by (source_file, term, coefficient).

    A version starts on the first day of the month after that of its file's name and ends the day before the next one
    starts; the last has no end and is active, all others are archived. Where two start on one day, the later name counts.
    Files without a month in their name bring no version.
    """
    month = F.try_to_timestamp(F.concat(F.regexp_extract("source_file", r"_(\d{4}-\d{2})\.", 1), F.lit("-01")), F.lit("yyyy-MM-dd"))
    versions = fits.groupBy(F.col("source_file").alias("model_file"), F.add_months(month.cast("date"), 1).alias("valid_from")).agg(
        F.map_from_entries(F.collect_list(F.struct("term", "coefficient"))).alias("coefficients"))
    latest = versions.where("valid_from IS NOT NULL").groupBy("valid_from").agg(F.max_by(F.struct("model_file", "coefficients"), "model_file").alias("v"))
    # One row per delivered file.
    following = F.lead("valid_from").over(Window.partitionBy(F.lit(0)).orderBy("valid_from"))
    return latest.withColumn("next_from", following).select(
        "v.model_file", "valid_from", F.date_sub("next_from", 1).alias("valid_to"),
        F.when(F.col("next_from").isNull(), "active").otherwise("archived").alias("status"), "v.coefficients")


def versioned_score() -> Column:
    """Prediction from the map ``coefficients``; NULL without one."""
    total: Column = F.lit(0.0)
    for name, term in fare_terms().items():
        total += F.col("coefficients")[name] * term
    return total


def score_as_of(training: DataFrame, versions: DataFrame) -> DataFrame:
    """Every training row with the version active on its pickup date and that version's prediction; NULL before the first.

    Versions are looked up once for each date, and trips then meet their date's version.
    """
    dates = training.select("pickup_date").distinct()
    is_active = (F.col("pickup_date") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("pickup_date") <= F.col("valid_to")))
    by_date = dates.join(F.broadcast(versions), is_active).select("pickup_date", "model_file", "valid_from", "coefficients")
    return training.join(by_date, "pickup_date", "left").select(
        "trip_id", "pickup_date", "target_total_amount", "model_file", "valid_from", versioned_score().alias("predicted_total_amount"))
