"""Exact percentiles per group against Spark's in-memory percentile, including ties and NULL keys."""

import pytest
from pyspark.sql import functions as F

from cabmeter.functions.stats import exact_percentile
from cabmeter.plans import analytics


@pytest.mark.parametrize("p", [0.0, 0.05, 0.5, 0.95, 1.0])
def test_matches_percentile_on_errors(spark, data_root, p):
    errs = analytics.test_set_errors(spark, f"{data_root}/sf0.01")
    got = {(r.time_of_day, r.trip_category): r.q
           for r in exact_percentile(errs, ["time_of_day", "trip_category"], "absolute_error", p, "q", 50).collect()}
    want = {(r.time_of_day, r.trip_category): r.q for r in errs.groupBy("time_of_day", "trip_category")
            .agg(F.percentile("absolute_error", p).alias("q")).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == pytest.approx(want[k], rel=1e-12, abs=1e-12)


def test_ties_null_keys_and_small_accuracy(spark, data_root):
    trips = analytics.silver_trips(spark, f"{data_root}/odd")
    for p in (0.25, 0.5, 0.9):
        got = {r.PULocationID: r.q for r in exact_percentile(trips, ["PULocationID"], "pickup_hour", p, "q", 20)
               .collect()}
        want = {r.PULocationID: r.q for r in trips.groupBy("PULocationID")
                .agg(F.percentile("pickup_hour", p).alias("q")).collect()}
        assert got == pytest.approx(want)


def test_groups_beyond_the_sketch_size_stay_exact(spark):
    """Three groups above the size up to which all values are compared: distinct values, many ties, and a long tail."""
    k = F.col("id")
    spread = F.pmod(F.xxhash64("id"), F.lit(1_000_003))
    rows = spark.range(120_000).select((k % 3).alias("g"), F.when(k % 3 == 0, spread).when(k % 3 == 1, spread % 5)
                                       .otherwise(F.pow(spread / 1000, F.lit(4))).cast("double").alias("x"))
    for p in (0.0, 0.37, 0.5, 0.999, 1.0):
        got = {r.g: r.q for r in exact_percentile(rows, ["g"], "x", p, "q").collect()}
        assert got == pytest.approx({r.g: r.q for r in rows.groupBy("g").agg(F.percentile("x", p).alias("q")).collect()})


def test_a_bracket_that_misses_is_an_error(spark, monkeypatch):
    rows = spark.range(1000).select(F.lit(1).alias("g"), F.col("id").cast("double").alias("x"))
    monkeypatch.setattr(F, "percentile_approx", lambda *_: F.array(F.lit(900.0), F.lit(950.0)))
    with pytest.raises(Exception, match="doesn't enclose"):
        exact_percentile(rows, ["g"], "x", 0.5, "q", 100).collect()
