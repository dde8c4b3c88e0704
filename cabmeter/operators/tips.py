"""A classifier of trips that tip high. It sees what is known before the tip: payment, fare, distance, time and place."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmeter.operators.gold import HIGH_TIP
from cabmeter.operators.training import training_data

# Fares in dollars from which on the chance of a high tip may rise at another pace.
FARE_KNOTS = (10.0, 20.0, 30.0, 50.0)
TIP_FEATURES = ["card", "card_distance", "card_minutes", "card_airport", "card_fare", *[f"card_fare_{int(k)}" for k in FARE_KNOTS]]


def tip_rows(silver: DataFrame) -> DataFrame:
    """Training-set rows with their features and ``high_tip``, NULL where the tip is unknown."""
    card = F.when(F.col("payment_type") == 1, 1.0).otherwise(0.0)
    airport = F.coalesce(F.col("is_airport_pickup") | F.col("is_airport_dropoff"), F.lit(False)).cast("double")
    fare = F.col("fare_amount")
    features = {
        "card": card, "card_distance": card * F.col("trip_distance"), "card_minutes": card * F.col("trip_duration_minutes"),
        "card_airport": card * airport, "card_fare": card * fare,
        **{f"card_fare_{int(k)}": card * F.greatest(fare - k, F.lit(0.0)) for k in FARE_KNOTS},
    }
    return training_data(silver, further=("tip_amount", "fare_amount")).select(
        "trip_id", "is_training", (F.col("tip_amount") > HIGH_TIP).alias("high_tip"), *[c.alias(n) for n, c in features.items()])


def fit_tip_model(rows: DataFrame) -> PipelineModel:
    learned = rows.where("is_training AND high_tip IS NOT NULL").withColumn("label", F.col("high_tip").cast("double"))
    return Pipeline(stages=[
        VectorAssembler(inputCols=TIP_FEATURES, outputCol="features"),
        LogisticRegression(maxIter=50, regParam=1e-5)]).fit(learned)


def tip_likelihoods(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """(trip_id, high_tip, tip_likelihood) of the held-out rows."""
    return model.transform(rows.where("NOT is_training")).select(
        "trip_id", "high_tip", vector_to_array("probability")[1].alias("tip_likelihood"))
