"""Fare-model training set, split diagnostics, encodings and the fixed-weight scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabmeter.functions.model import encodings, fare_score, is_training, split_hash

# Plausible-ride bounds of the training set (exclusive unless noted).
TRAINING_FILTER = (
    "trip_distance > 0 AND trip_distance < 100"
    " AND trip_duration_minutes > 0 AND trip_duration_minutes < 180"
    " AND total_amount > 0 AND total_amount < 500"
    " AND fare_amount > 0"
    " AND passenger_count > 0 AND passenger_count <= 6"
)

TRAINING_COLUMNS = [
    "trip_id", "target_total_amount", "trip_distance", "trip_duration_minutes", "speed_mph",
    "passenger_count", "pickup_hour", "pickup_day_of_week", "time_of_day", "PULocationID",
    "DOLocationID", "is_airport_pickup", "is_airport_dropoff", "payment_type", "RatecodeID",
    "pickup_date", "trip_category", "peak_hour_flag", "multi_passenger_flag", "is_training",
]


def training_data(silver: DataFrame, signed_split: bool = True, further: tuple[str, ...] = ()) -> DataFrame:
    """Plausible silver rides with the target renamed and the date-and-zone split flag, and ``further`` silver columns.

    The filter is a plain predicate, so it is pushed into the scan of a stored
    silver table; the split flag is a per-row hash, so no shuffle is needed.
    """
    return (silver.where(F.expr(TRAINING_FILTER))
            .withColumnRenamed("total_amount", "target_total_amount")
            .withColumn("is_training", is_training(signed_split))
            .select(*TRAINING_COLUMNS, *further))


def split_summary(training: DataFrame) -> DataFrame:
    """Rows, keys and row share per side, for the signed and the non-negative split forms.

    Rows are first reduced to one row per (date, zone) key, which also fixes the
    hash per key; both forms are evaluated on that small frame.
    """
    per_key = (training.groupBy("pickup_date", "PULocationID")
               .agg(F.count(F.lit(1)).alias("rows"))
               .withColumn("h", split_hash()))
    forms = F.array(
        F.struct(F.lit("signed").alias("split_form"), is_training(True, F.col("h")).alias("is_training")),
        F.struct(F.lit("pmod").alias("split_form"), is_training(False, F.col("h")).alias("is_training")),
    )
    sides = (per_key.select("rows", F.explode(forms).alias("f"))
             .groupBy(F.col("f.split_form").alias("split_form"), F.col("f.is_training").alias("is_training"))
             .agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("keys")))
    # Each form's two sides partition all rows, so the per-form sum is the total.
    total = F.sum("rows").over(Window.partitionBy("split_form"))
    return (sides.withColumn("_all", total)
            .select("split_form", "is_training", F.col("rows").cast("bigint").alias("rows"),
                    F.col("keys").cast("bigint").alias("keys"),
                    (F.col("rows") / F.col("_all")).alias("row_share")))


def encoded_features(training: DataFrame) -> DataFrame:
    enc = encodings()
    return training.select("trip_id", "is_training", *[c.alias(n) for n, c in enc.items()])


def fare_scores(training: DataFrame) -> DataFrame:
    return training.select("trip_id", "is_training", "target_total_amount",
                           fare_score().alias("predicted_total_amount"))


DRIFT_FEATURES = ("target_total_amount", "trip_distance", "trip_duration_minutes", "speed_mph",
                  "passenger_count", "pickup_hour")


def feature_drift_train_test(training: DataFrame) -> DataFrame:
    """Count, mean, sample stddev, min and max of each model feature per side.

    One aggregate grouped by side computes every statistic; the result is then
    unpivoted to one row per feature and side.
    """
    aggs = []
    for f in DRIFT_FEATURES:
        x = F.col(f).cast("double")
        aggs += [F.count(x).alias(f"{f}__rows"), F.avg(x).alias(f"{f}__mean"),
                 F.stddev_samp(x).alias(f"{f}__stddev"), F.min(x).alias(f"{f}__min"),
                 F.max(x).alias(f"{f}__max")]
    wide = training.groupBy("is_training").agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f"{f}__rows").alias("rows"),
                 F.col(f"{f}__mean").alias("mean"), F.col(f"{f}__stddev").alias("stddev"),
                 F.col(f"{f}__min").alias("min_value"), F.col(f"{f}__max").alias("max_value"))
        for f in DRIFT_FEATURES
    ])
    return wide.select("is_training", F.explode(rows).alias("r")).select(
        "r.feature", "is_training", "r.rows", "r.mean", "r.stddev", "r.min_value", "r.max_value")
