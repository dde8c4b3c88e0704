"""Split hash against an independent Murmur3, the fitted model, and the comparison."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cabmeter.operators import training
from cabmeter.plans import analytics, modeling

MASK = 0xFFFFFFFF


def _rotl(x, r):
    return ((x << r) | (x >> (32 - r))) & MASK


def murmur3_int(value, seed):
    """32-bit Murmur3 of one 4-byte integer (independent implementation for the test)."""
    k = (value & MASK) * 0xCC9E2D51 & MASK
    k = _rotl(k, 15) * 0x1B873593 & MASK
    h = _rotl(seed ^ k, 13)
    h = (h * 5 + 0xE6546B64) & MASK
    h ^= 4
    h ^= h >> 16
    h = h * 0x85EBCA6B & MASK
    h ^= h >> 13
    h = h * 0xC2B2AE35 & MASK
    h ^= h >> 16
    return h


def split_hash(date, zone):
    h = murmur3_int((date - dt.date(1970, 1, 1)).days, 42)
    if zone is not None:
        h = murmur3_int(zone, h)
    return h - (1 << 32) if h >= (1 << 31) else h


def test_known_keys():
    d = dt.date(2024, 1, 1)
    assert split_hash(d, 132) == 1666113635
    assert split_hash(d, 4) == 967500483
    assert split_hash(d, 2) == -1079305014


def test_split_flags_match_independent_hash(spark, data_root):
    rows = (analytics.training_rows(spark, f"{data_root}/odd")
            .select("pickup_date", "PULocationID", "is_training").distinct().collect())
    assert rows
    for r in rows:
        h = split_hash(r.pickup_date, r.PULocationID)
        signed_rem = abs(h) % 100 * (1 if h >= 0 else -1)
        assert r.is_training == (signed_rem < 80), r


def test_split_summary_laws(spark, data_root):
    train = analytics.training_rows(spark, f"{data_root}/sf0.01")
    out = {(r.split_form, r.is_training): r for r in training.split_summary(train).collect()}
    total = train.count()
    for form in ("signed", "pmod"):
        assert out[(form, True)].rows + out[(form, False)].rows == total
        assert out[(form, True)].row_share + out[(form, False)].row_share == pytest.approx(1.0)
    keys = train.groupBy("pickup_date", "PULocationID").agg(F.count_distinct("is_training").alias("n"))
    assert keys.where("n > 1").count() == 0


def test_fitted_model_no_worse_than_fixed(spark, data_root):
    cmp = {r.model_type: r for r in modeling.model_comparison(spark, f"{data_root}/sf0.01", "2024-04-01").collect()}
    fixed, fitted = cmp["simple_linear_model"], cmp["linear_regression"]
    assert fixed.test_rows == fitted.test_rows
    assert fitted.rmse <= 1.01 * fixed.rmse
    fit = modeling.fare_model_fit(spark, f"{data_root}/sf0.01", "2024-04-01").first()
    assert fit.rmse == pytest.approx(fitted.rmse, rel=0.01)
    assert fit.train_rows > fit.test_rows > 0
