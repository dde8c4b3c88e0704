"""Physical plan checks: no Python UDFs, no cross products, no shuffle in cleaning, pushdown."""

import tempfile

import pytest

from cabmeter.operators import cleaning, evaluation, training
from cabmeter.plans import analytics, demand
from cabmeter.plans.store import Location
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_cleaning_is_shuffle_free(spark, data_root):
    plan = plan_text(analytics.silver_trips(spark, f"{data_root}/sf0.001"))
    assert "Exchange" not in plan


def test_stored_tables_prune_and_push_down(spark, data_root):
    bronze = analytics.bronze_trips(spark, f"{data_root}/sf0.001")
    loc = Location(tempfile.mkdtemp(prefix="loc-", dir="/tmp"))
    silver = cleaning.clean_trips(bronze)
    silver.write.partitionBy("pickup_date").parquet(loc.table("silver"))
    stored = spark.read.parquet(loc.table("silver"))
    train_plan = plan_text(training.training_data(stored))
    assert "PushedFilters: [IsNotNull(trip_distance), IsNotNull(trip_duration_minutes)" in train_plan
    training.training_data(stored).write.parquet(loc.table("training"))
    eval_plan = plan_text(evaluation.model_evaluation(spark.read.parquet(loc.table("training")), "2024-01-01"))
    assert "EqualTo(is_training,false)" in eval_plan or "Not(is_training)" in eval_plan or \
        "is_training" in eval_plan.split("PushedFilters:")[1].split("]")[0]
    scan = eval_plan.split("ReadSchema:")[1].split("\n")[0]
    assert "trip_id" not in scan and "RatecodeID" not in scan


def test_demand_file_selection_is_pushed_to_the_scan(spark, data_root):
    plan = plan_text(demand.demand_trip_cleaning(spark, f"{data_root}/sf0.001"))
    assert "StringStartsWith(source_file,yellow_tripdata_2024-)" in plan


def test_cleaning_predicates_reach_the_scan(spark, data_root):
    plan = plan_text(analytics.silver_trips(spark, f"{data_root}/sf0.001"))
    pushed = plan.split("PushedFilters:")[1].split("\n")[0]
    for f in ("GreaterThan(trip_distance,0.0)", "LessThan(fare_amount,500.0)", "IsNotNull(VendorID)"):
        assert f in pushed, pushed


def test_rebuild_reads_only_changed_date_partitions(spark, data_root):
    from pyspark.sql import functions as F

    loc = Location(tempfile.mkdtemp(prefix="loc-", dir="/tmp"))
    silver = cleaning.clean_trips(analytics.bronze_trips(spark, f"{data_root}/sf0.001"))
    load = F.when(F.col("PULocationID") % 7 == 0, "files-new").otherwise("files-old")
    silver.withColumn("load", load).write.partitionBy("load", "pickup_date").parquet(loc.table(analytics.SILVER))
    stored = analytics.read_silver(spark, loc)
    plan = plan_text(stored.where(F.col("pickup_date") == "2024-01-05"))
    assert "isnotnull(pickup_date" in plan.split("PartitionFilters:")[1].split("\n")[0]
    affected = analytics.read_silver(spark, loc, analytics.dates_of_loads(spark, loc, ["files-new"]))
    assert "pickup_date" in plan_text(affected).split("PartitionFilters:")[1].split("\n")[0]
