"""Zone roll-up, job reconciliation, demand forecast and the fits from sums of products, against plain calculations."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from cabmeter.operators import cleaning, demand, reports
from cabmeter.operators.training import training_data
from cabmeter.plans import analytics, modeling
from cabmeter.plans.store import Location, write_overwrite
from tests.rows import four_rows, frame, trip


def test_zone_rollup_keeps_trips_without_a_named_zone(spark):
    silver = cleaning.clean_trips(frame(spark, [
        trip(trip_id=1, PULocationID=7), trip(trip_id=2, PULocationID=7, total_amount=15.0), trip(trip_id=3, PULocationID=8),
        trip(trip_id=4, PULocationID=999), trip(trip_id=5, PULocationID=None)]))
    zones = spark.createDataFrame([(7, "North", "Hill"), (8, None, "Dock")], "LocationID long, Borough string, Zone string")
    got = {(r.level, r.borough, r.zone_id, r.zone_name): (r.trip_count, r.total_revenue) for r in reports.zone_rollup(silver, zones).collect()}
    assert got == {
        ("city", None, None, None): (5, 155.0), ("borough", "North", None, None): (2, 50.0), ("borough", None, None, None): (3, 105.0),
        ("zone", "North", 7, "Hill"): (2, 50.0), ("zone", None, 8, "Dock"): (1, 35.0), ("zone", None, 999, None): (1, 35.0),
        ("zone", None, None, None): (1, 35.0)}


def test_zone_rollup_takes_zone_numbers_beyond_those_of_trips(spark):
    silver = cleaning.clean_trips(frame(spark, [trip(PULocationID=7)]))
    zones = spark.createDataFrame([(7, "North", "Hill"), (7 + 2 ** 32, "South", "Dock")], "LocationID long, Borough string, Zone string")
    named = {(r.level, r.borough, r.zone_id, r.zone_name, r.trip_count) for r in reports.zone_rollup(silver, zones).collect()}
    assert named == {("city", None, None, None, 1), ("borough", "North", None, None, 1), ("zone", "North", 7, "Hill", 1)}


def test_reconciliation_names_each_difference(spark):
    later = dt.datetime(2024, 1, 1, 9)
    raw = frame(spark, [
        trip(trip_id=1), trip(trip_id=1), trip(trip_id=2), trip(trip_id=3, tpep_pickup_datetime=later, trip_distance=0.05),
        trip(trip_id=4, tpep_pickup_datetime=later, VendorID=None)])
    row = reports.trip_count_reconciliation(cleaning.clean_trips(raw), demand.clean_demand_trips(raw)).first()
    assert row.asDict() == {
        "pickup_date": dt.date(2024, 1, 1), "analytics_trips": 4, "demand_trips": 2, "resent_copies": 1, "in_both": 1,
        "too_short": 1, "merged": 1, "demand_only": 1}


def test_forecast_ignores_what_comes_later(spark):
    as_of = dt.date(2024, 1, 30)
    rows = [(as_of + dt.timedelta(days=d), 8, zone, 3 + d % 2) for d in range(-28, 7) for zone in (1, None)]
    schema = "date date, hour int, pickup_zone int, trip_count bigint"
    hourly = spark.createDataFrame([*rows, (as_of, 8, 2, 50)], schema)
    got = {(r.date, r.hour): r for r in demand.zone_demand_forecast(hourly, as_of).collect()}
    assert len(got) == 7 * 24 and {r.pickup_zone for r in got.values()} == {1}
    first = got[as_of, 8]
    # Four weeks with 4, 3, 4 and 3 trips, and a mean of 3.5 over all days.
    assert (first.trip_count, first.baseline_trips, first.forecast_trips) == (3, 4, pytest.approx(3.5))
    assert (got[as_of, 9].trip_count, got[as_of, 9].forecast_trips) == (0, 0.0)
    before = demand.zone_demand_forecast(hourly.where(F.col("date") < as_of), as_of).collect()
    assert {(r.date, r.hour): r.forecast_trips for r in before} == {k: r.forecast_trips for k, r in got.items()}
    assert all(r.trip_count is None for r in before)


def test_every_update_adds_to_the_model_history(spark, tmp_path):
    loc = Location(str(tmp_path))
    write_overwrite(training_data(cleaning.clean_trips(frame(spark, four_rows()))), loc.table(analytics.TRAINING))
    for day in ("2024-04-01", "2024-04-02"):
        analytics.refresh_models(spark, loc, day, "main", "taxi")
    history = spark.read.parquet(loc.table(analytics.REGISTRY_HISTORY))
    assert history.count() == 2
    assert modeling.latest_versions(history).first().registered_at.day == 2
    versions = history.withColumn("registered_at", F.lit("2024-04-03").cast("timestamp"))
    both = versions.withColumn("model_version", F.lit("v2.0")).union(versions.withColumn("model_version", F.lit("v10.0")))
    assert modeling.latest_versions(both).first().model_version == "v10.0"
