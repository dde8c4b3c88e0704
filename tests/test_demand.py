"""Demand features: backfill equals per-date recomputation; dedup and key checks."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cabmeter.operators import demand
from cabmeter.plans.demand import publish_features
from tests.rows import frame, trip

HOURLY = "date date, hour int, pickup_zone int, trip_count bigint, avg_fare double, avg_distance double, " \
         "avg_passengers double"


def hourly_rows(spark):
    d = dt.date(2024, 1, 30)
    rows = []
    for zone, days_back, hour, n in [
        (1, 0, 8, 5), (1, 1, 9, 7), (1, 7, 8, 3), (1, 8, 8, 11), (1, 20, 3, 2),
        (2, 3, 10, 4),                       # a zone with one active hour
        (None, 2, 1, 6), (None, 9, 1, 1),    # NULL zone is its own group
        (3, -2, 5, 9),                       # after the as-of date
    ]:
        rows.append((d - dt.timedelta(days=days_back), hour, zone, n, 10.0, 2.0, 1.0))
    rows.append((dt.date(2023, 12, 31), 5, 1, 100, 10.0, 2.0, 1.0))  # before the history start
    return spark.createDataFrame(rows, HOURLY)


def test_zone_features_last_week_bounds(spark):
    got = {r.pickup_zone: r for r in demand.zone_demand_features(hourly_rows(spark), "2024-01-30",
                                                                 "2024-02-01 00:00:00").collect()}
    assert got[1].demand_last_7d_max == 7 and got[1].demand_last_7d_avg == pytest.approx(5.0)
    assert got[1].demand_mean == pytest.approx((5 + 7 + 3 + 11 + 2) / 5)
    assert got[2].demand_std is None
    assert got[3].demand_last_7d_max == 9          # no upper bound
    assert got[None].demand_last_7d_max == 6


def test_backfill_matches_recomputation_per_date(spark):
    hourly = hourly_rows(spark)
    first, last = dt.date(2024, 1, 20), dt.date(2024, 2, 1)
    back = demand.demand_feature_backfill(hourly, first, last)
    got = {(r.as_of, r.pickup_zone): r for r in back.collect()}
    d = first
    while d <= last:
        upto = hourly.where(F.col("date") <= F.lit(d))
        expected = demand.zone_demand_features(upto, d, "2024-02-01 00:00:00").collect()
        assert {z for (a, z) in got if a == d} == {r.pickup_zone for r in expected}
        for e in expected:
            g = got[(d, e.pickup_zone)]
            assert g.demand_mean == pytest.approx(e.demand_mean)
            assert (g.demand_std is None) == (e.demand_std is None)
            if e.demand_std is not None:
                assert g.demand_std == pytest.approx(e.demand_std)
            assert g.demand_last_7d_max == e.demand_last_7d_max
            assert g.demand_last_7d_avg == pytest.approx(e.demand_last_7d_avg) if e.demand_last_7d_avg \
                is not None else g.demand_last_7d_avg is None
        d += dt.timedelta(days=1)


def test_dedup_keeps_smallest_trip_id_and_reports_collisions(spark):
    t = dt.datetime(2024, 1, 5, 10, 0)
    rows = [trip(trip_id=7, tpep_pickup_datetime=t), trip(trip_id=7, tpep_pickup_datetime=t),
            trip(trip_id=3, tpep_pickup_datetime=t), trip(trip_id=3, tpep_pickup_datetime=t),
            trip(trip_id=9, tpep_pickup_datetime=t, PULocationID=None),
            trip(trip_id=8, tpep_pickup_datetime=t, PULocationID=None),
            trip(trip_id=1, tpep_pickup_datetime=t, passenger_count=0)]
    df = frame(spark, rows)
    kept = sorted((r.trip_id, r.PULocationID) for r in demand.clean_demand_trips(df).collect())
    assert kept == [(3, 132), (8, None)]
    rep = {r.PULocationID: r for r in demand.pickup_collision_report(df).collect()}
    assert (rep[132].input_rows, rep[132].kept_rows, rep[132].removed_rows) == (4, 1, 3)
    assert (rep[132].removed_repeats, rep[132].merged_trips) == (1, 1)
    assert (rep[None].removed_rows, rep[None].removed_repeats, rep[None].merged_trips) == (1, 0, 1)


def test_publish_rejects_null_and_refuses_repeated_keys(spark, tmp_path):
    feats = spark.createDataFrame(
        [(1, 1.0, None, 3, 2.0), (None, 2.0, 1.0, 4, 3.0)],
        "pickup_zone int, demand_mean double, demand_std double, demand_last_7d_max bigint, "
        "demand_last_7d_avg double").withColumn("created_at", F.lit("2024-02-01 00:00:00").cast("timestamp"))
    out = publish_features(spark, feats, str(tmp_path / "features"), None, str(tmp_path / "rejected"))
    assert [r.pickup_zone for r in out.collect()] == [1]
    assert spark.read.parquet(str(tmp_path / "rejected")).count() == 1
    with pytest.raises(demand.FeatureKeyError):
        publish_features(spark, feats.unionByName(feats), str(tmp_path / "features2"))


def test_demand_update_rerun_gives_same_tables(spark, data_root):
    import tempfile

    from cabmeter.plans import demand as plans
    from cabmeter.plans.layout import trip_feed
    from cabmeter.plans.store import Location

    loc = Location(tempfile.mkdtemp(prefix="loc-", dir="/tmp"))
    feed = trip_feed(f"{data_root}/sf0.001")
    snapshots = []
    for _ in range(2):
        counts = plans.run_demand_update(spark, feed, loc.root, "2024-01-30", "2024-02-01 00:00:00", None)
        tables = {n: sorted((tuple(r) for r in spark.read.parquet(loc.table(n)).collect()), key=repr)
                  for n in plans.DEMAND_TABLES}
        snapshots.append(({r.dataset: r.row_count for r in counts.collect()}, tables))
    assert snapshots[0] == snapshots[1]
    assert snapshots[0][0]["demand_features"] == len(snapshots[0][1]["demand_features"])
