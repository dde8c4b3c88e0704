"""Scoring the held-out trips: metrics, registry row, predictions and error diagnostics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabmeter.functions.model import error_columns, error_metrics, fare_score, r_squared

MODEL_TYPE = "simple_linear_model"
MODEL_NAME = "taxi_fare_prediction_model"
MODEL_VERSION = "v1.0"
MODEL_STATUS = "active"
MODEL_DESCRIPTION = ("Fixed-weight linear fare formula over trip distance, duration, part of day, "
                     "airport flags, riders, peak-hour distance and long-trip class")
# Sample size of the predictions table.
PREDICTION_ROWS = 1000
# Absolute error above which a prediction is flagged.
HIGH_ERROR = 10.0


def run_timestamp(value: dt.datetime | str | None) -> Column:
    if value is None:
        return F.current_timestamp()
    return F.lit(value).cast("timestamp")


def held_out(training: DataFrame) -> DataFrame:
    return training.where(~F.col("is_training"))


def model_evaluation(training: DataFrame, run_time: dt.datetime | str | None = None) -> DataFrame:
    """One row: RMSE, MAE and correlation of the fixed formula over all held-out rows."""
    test = held_out(training)
    return test.agg(*error_metrics(fare_score(), F.col("target_total_amount"))).select(
        F.lit(MODEL_TYPE).alias("model_type"), "rmse", "mae", "correlation",
        run_timestamp(run_time).alias("training_timestamp"))


def model_registry(metrics: DataFrame, catalog: str, schema: str,
                   registered_at: dt.datetime | str | None = None) -> DataFrame:
    """The one-row registry entry for the current model."""
    return metrics.select(
        F.lit(MODEL_NAME).alias("model_name"), F.lit(MODEL_VERSION).alias("model_version"),
        "model_type", F.lit(MODEL_STATUS).alias("model_status"),
        F.lit(catalog).alias("catalog"), F.lit(schema).alias("schema"),
        "rmse", "mae", "correlation", F.lit(MODEL_DESCRIPTION).alias("description"),
        "training_timestamp", run_timestamp(registered_at).alias("registered_at"))


PREDICTION_FEATURES = [
    "trip_id", "trip_distance", "trip_duration_minutes", "trip_category", "peak_hour_flag",
    "multi_passenger_flag", "pickup_hour", "time_of_day", "is_airport_pickup", "is_airport_dropoff",
    "passenger_count",
]
ERROR_COLUMNS = ["prediction_error", "absolute_error", "error_percentage", "high_error_flag",
                 "under_prediction_flag", "over_prediction_flag"]


def score_rows(rows: DataFrame) -> DataFrame:
    scored = rows.select(*PREDICTION_FEATURES,
                         F.col("target_total_amount").alias("actual_total_amount"),
                         fare_score().alias("predicted_total_amount"))
    return scored.withColumns(error_columns()).select(
        *PREDICTION_FEATURES, "actual_total_amount", "predicted_total_amount", *ERROR_COLUMNS)


def test_set_errors(training: DataFrame) -> DataFrame:
    """Every held-out row scored, with errors and flags."""
    return score_rows(held_out(training))


def fare_predictions(training: DataFrame, n: int = PREDICTION_ROWS) -> DataFrame:
    """The ``n`` held-out rows with the smallest trip_id, scored.

    Ordering by trip_id makes the sample repeatable; Spark plans it as a per-task
    top-n followed by a single merge of at most n rows per task.
    """
    return score_rows(held_out(training).orderBy("trip_id").limit(n))


def error_distribution(predictions: DataFrame) -> DataFrame:
    """Mean, extremes, exact median and exact 95th percentile of the absolute error.

    All NULL when there are no rows. The input is the predictions sample, whose
    size the ordered limit bounds, so Spark's exact ``percentile`` (which merges
    the values of its one group in one task) stays within that bound; use
    ``error_percentiles_approx`` over the whole held-out set.
    """
    e = F.col("absolute_error")
    return predictions.agg(F.avg(e).alias("avg_error"), F.max(e).alias("max_error"),
                           F.min(e).alias("min_error"),
                           F.percentile(e, 0.5).alias("median_error"),
                           F.percentile(e, 0.95).alias("p95_error"))


def error_percentiles_approx(errors: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact mean and extremes plus quantile-sketch percentiles (rank error <= 1/accuracy)."""
    e = F.col("absolute_error")
    q = F.percentile_approx(e, [0.5, 0.9, 0.95, 0.99], accuracy)
    return errors.agg(F.avg(e).alias("avg_error"), F.max(e).alias("max_error"),
                      F.min(e).alias("min_error"), q.alias("q")).select(
        "avg_error", "max_error", "min_error",
        F.col("q")[0].alias("approx_median"), F.col("q")[1].alias("approx_p90"),
        F.col("q")[2].alias("approx_p95"), F.col("q")[3].alias("approx_p99"))


def error_by_segment(errors: DataFrame) -> DataFrame:
    return errors.groupBy("time_of_day", "trip_category").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("absolute_error").alias("mae"),
        F.sqrt(F.avg(F.col("prediction_error") * F.col("prediction_error"))).alias("rmse"),
        F.avg("prediction_error").alias("bias"),
        F.avg(F.col("high_error_flag").cast("double")).alias("high_error_share"),
        F.avg("error_percentage").alias("mean_error_percentage"),
    )


def error_by_zone(training: DataFrame) -> DataFrame:
    test = held_out(training)
    err = fare_score() - F.col("target_total_amount")
    return test.groupBy("PULocationID").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(err).alias("bias"),
        F.count_if(F.abs(err) > HIGH_ERROR).alias("high_error_rows"),
    )


def model_metrics_by_date(training: DataFrame) -> DataFrame:
    test = held_out(training)
    score, target = fare_score(), F.col("target_total_amount")
    return test.groupBy("pickup_date").agg(
        F.count(F.lit(1)).alias("rows"), *error_metrics(score, target),
        r_squared(score, target).alias("r_squared"))


def comparison_row(scored: DataFrame, model_type: str, score: str, target: str = "target_total_amount") -> DataFrame:
    s, t = F.col(score), F.col(target)
    err = s - t
    return scored.agg(
        F.lit(model_type).alias("model_type"),
        F.count(F.lit(1)).alias("test_rows"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        r_squared(s, t).alias("r_squared"),
        F.avg(err).alias("bias"),
    )


__all__ = [
    "model_evaluation", "model_registry", "test_set_errors", "fare_predictions", "error_distribution",
    "error_percentiles_approx", "error_by_segment", "error_by_zone", "model_metrics_by_date",
    "comparison_row",
]
