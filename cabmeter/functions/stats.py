"""Exact percentiles per group without gathering a group's values in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Quantile-sketch accuracy used to bracket the target rank (rank error <= n / ACCURACY).
ACCURACY = 10_000


def _same_keys(left: str, right: str, keys: list[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}"))
    return cond


def exact_percentile(df: DataFrame, keys: list[str], value: str, p: float, name: str,
                     accuracy: int = ACCURACY) -> DataFrame:
    """Per group of ``keys``: the exact ``p`` percentile of ``value``, linearly interpolated.

    The result for a group of n non-NULL values is v[lo] + (r - lo) * (v[hi] - v[lo])
    with r = p * (n - 1), lo = floor(r), hi = ceil(r), v sorted ascending. Groups
    with no value are absent.

    A group is never gathered in one task. A quantile sketch (bounded size,
    merged map-side) brackets the target rank: for n > accuracy the values at
    fractions p -/+ 3/accuracy enclose ranks lo..hi. Rows below the bracket are
    only counted; rows inside it are reduced to (value, count) pairs, at most
    about 6n/accuracy + 2 per group, and a running count over those pairs finds
    v[lo] and v[hi]. Groups of at most ``accuracy`` values use their whole range
    as the bracket, which is bounded by the same size. The counts also show whether
    the bracket holds both ranks; the query fails if it doesn't, as the sketch would
    then have broken its bound, and never returns another percentile.
    """
    if not keys:
        raise ValueError("exact_percentile needs at least one grouping column")
    v = F.col("_v")
    base = df.select(*keys, F.col(value).cast("double").alias("_v")).where(v.isNotNull())
    lo_frac, hi_frac = max(0.0, p - 3.0 / accuracy), min(1.0, p + 3.0 / accuracy)
    sketch = base.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx(v, [lo_frac, hi_frac], accuracy).alias("_q"))
    small = F.col("_n") <= accuracy
    bounds = sketch.select(
        *keys, "_n",
        F.when(small, F.lit(float("-inf"))).otherwise(F.col("_q")[0]).alias("_a"),
        F.when(small, F.lit(float("inf"))).otherwise(F.col("_q")[1]).alias("_b"))
    tagged = (base.alias("x").join(bounds.alias("g"), _same_keys("x", "g", keys), "inner")
              .select(*[F.col(f"x.{k}").alias(k) for k in keys], "x._v", "g._n", "g._a", "g._b"))
    inside = (v >= F.col("_a")) & (v <= F.col("_b"))
    below = tagged.groupBy(*keys).agg(F.count_if(v < F.col("_a")).alias("_below"))
    pairs = tagged.where(inside).groupBy(*keys, "_v", "_n").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*keys).orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (pairs.alias("y").join(below.alias("b"), _same_keys("y", "b", keys), "inner")
              .select(*[F.col(f"y.{k}").alias(k) for k in keys], "y._v", "y._n", "y._c", "b._below"))
    r = F.lit(p) * (F.col("_n") - 1)
    # _last_rank: 0-based rank of the last copy of each value in the sorted group.
    ranked = ranked.select(
        *keys, "_v", "_below", (F.col("_below") + F.sum("_c").over(w) - 1).alias("_last_rank"),
        F.floor(r).alias("_lo"), F.ceil(r).alias("_hi"), r.alias("_r"))
    picked = ranked.groupBy(*keys).agg(
        F.min(F.when(F.col("_last_rank") >= F.col("_lo"), F.col("_v"))).alias("_vlo"),
        F.min(F.when(F.col("_last_rank") >= F.col("_hi"), F.col("_v"))).alias("_vhi"),
        F.first("_r").alias("_r"), F.first("_lo").alias("_lo"),
        (F.first("_below") <= F.first("_lo")).alias("_from"), (F.max("_last_rank") >= F.first("_hi")).alias("_to"))
    exact = F.col("_vlo") + (F.col("_r") - F.col("_lo")) * (F.col("_vhi") - F.col("_vlo"))
    missed = F.raise_error(F.lit(f"the sketch of {value} doesn't enclose percentile {p}")).cast("double")
    return picked.select(*keys, F.when(F.col("_from") & F.col("_to"), exact).otherwise(missed).alias(name))


def with_exact_percentiles(summary: DataFrame, df: DataFrame, keys: list[str], value: str,
                           probs: dict[str, float], accuracy: int = ACCURACY) -> DataFrame:
    """Add exact percentiles of ``value`` (one column per name in ``probs``) to a per-group summary.

    Groups are matched null-safely on ``keys``.
    """
    out = summary
    for col_name, p in probs.items():
        q = exact_percentile(df, keys, value, p, col_name, accuracy)
        out = (out.alias("s").join(q.alias("q"), _same_keys("s", "q", keys), "left")
               .select("s.*", f"q.{col_name}"))
    return out
