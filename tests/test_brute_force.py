"""Queries without a SQL statement, checked against direct computations on their inputs."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cabmeter.operators import demand as demand_ops
from cabmeter.operators import gold
from cabmeter.plans import analytics, demand, modeling

RUN = "2024-04-01 00:00:00"


@pytest.fixture(scope="module")
def sf(data_root):
    return f"{data_root}/sf0.01"


def test_model_evaluation_matches_numpy(spark, sf):
    errs = analytics.test_set_errors(spark, sf).select("predicted_total_amount", "actual_total_amount").toPandas()
    p, a = errs.predicted_total_amount.to_numpy(), errs.actual_total_amount.to_numpy()
    m = analytics.model_evaluation(spark, sf, RUN).first()
    assert m.rmse == pytest.approx(math.sqrt(np.mean((p - a) ** 2)), rel=1e-9)
    assert m.mae == pytest.approx(np.mean(np.abs(p - a)), rel=1e-9)
    assert m.correlation == pytest.approx(np.corrcoef(p, a)[0, 1], rel=1e-9)
    assert m.training_timestamp == dt.datetime(2024, 4, 1)
    stored = analytics.current_model_metrics(spark, sf, RUN).first()
    assert stored.asDict() == m.asDict()
    reg = analytics.model_registry(spark, sf, RUN).first()
    assert (reg.model_name, reg.model_version, reg.model_status) == ("taxi_fare_prediction_model", "v1.0", "active")
    assert (reg.rmse, reg.mae, reg.correlation) == (m.rmse, m.mae, m.correlation)


def test_approximate_percentiles_are_actual_values_of_the_right_rank(spark, sf):
    values = np.sort(analytics.test_set_errors(spark, sf).select("absolute_error").toPandas().absolute_error)
    n = len(values)
    row = analytics.error_percentiles_approx(spark, sf).first()
    assert row.avg_error == pytest.approx(values.mean()) and row.max_error == values[-1]
    for p, got in ((0.5, row.approx_median), (0.9, row.approx_p90), (0.95, row.approx_p95), (0.99, row.approx_p99)):
        ranks = np.nonzero(values == got)[0]
        assert len(ranks) > 0
        assert min(abs(r - p * n) for r in ranks) <= 0.01 * n + 1


def test_approximate_reach_within_bounds(spark, sf):
    silver = analytics.silver_trips(spark, sf)
    pu, do = F.col("PULocationID"), F.col("DOLocationID")
    exact = silver.groupBy("pickup_date").agg(
        F.count_distinct(pu).alias("pu"), F.count_distinct(do).alias("do"),
        F.count_distinct(F.when(pu.isNotNull() & do.isNotNull(), F.struct(pu, do))).alias("routes"))
    both = exact.join(gold.daily_zone_reach_approx(silver), "pickup_date").collect()
    assert both
    for r in both:
        for e, a in ((r.pu, r.approx_pickup_zones), (r.do, r.approx_dropoff_zones), (r.routes, r.approx_routes)):
            assert abs(a - e) <= (1 if e < 20 else 0.05 * e)


def test_zone_features_match_pandas(spark, sf):
    hourly = demand.hourly_demand(spark, sf).toPandas()
    as_of = dt.date(2024, 1, 30)
    got = {r.pickup_zone: r for r in demand.zone_demand_features(spark, sf, as_of, RUN).collect()}
    h = hourly[hourly.date >= dt.date(2024, 1, 1)]
    zones = h.pickup_zone.astype("object").where(h.pickup_zone.notna(), None)
    assert set(got) == set(zones)
    for zone, g in h.assign(z=zones).groupby("z", dropna=False):
        zone = None if zone is None or (isinstance(zone, float) and math.isnan(zone)) else int(zone)
        r = got[zone]
        assert r.demand_mean == pytest.approx(g.trip_count.mean())
        if len(g) > 1:
            assert r.demand_std == pytest.approx(g.trip_count.std(ddof=1))
        recent = g[g.date >= as_of - dt.timedelta(days=7)]
        assert r.demand_last_7d_max == (recent.trip_count.max() if len(recent) else None)


def test_demand_update_counts_match_queries(spark, sf):
    counts = {r.dataset: r.row_count for r in demand.demand_update(spark, sf).collect()}
    assert counts["bronze_yellow_trips"] == demand.demand_trip_load(spark, sf).count()
    assert counts["silver_yellow_trips"] == demand.demand_trip_cleaning(spark, sf).count()
    assert counts["gold_hourly_demand"] == demand.hourly_demand(spark, sf).count()
    features = demand.zone_demand_features(spark, sf)
    assert counts["demand_features"] == features.where(F.col("pickup_zone").isNotNull()).count()
    quality = {r.rule: r.failed_rows for r in demand.demand_quality_report(spark, sf).collect()}
    assert quality["valid_fare"] == quality["valid_distance"] == quality["valid_timestamp"] == 0


def test_version_history_returns_latest_per_name(spark, sf):
    rows = modeling.model_version_history(spark, sf, RUN).collect()
    assert len(rows) == 1 and rows[0].model_version == modeling.FITTED_VERSION


def test_backfill_last_day_equals_zone_features(spark, sf):
    last = dt.date(2024, 3, 31)
    back = demand.demand_feature_backfill(spark, sf).where(F.col("as_of") == F.lit(last))
    hourly = demand.hourly_demand(spark, sf).where(F.col("date") <= F.lit(last))
    direct = demand_ops.zone_demand_features(hourly, last, RUN).drop("created_at")
    from tests.support import compare_frames
    compare_frames(back.drop("as_of"), direct, tol=1e-9)
