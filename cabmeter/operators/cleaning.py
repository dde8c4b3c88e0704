"""Silver cleaning of the analytics pipeline and its quality reporting.

Rows without a vendor are removed first and never counted. Features are derived
before the rules run, because two rules name derived flags. Failing rows of the
drop rules are removed; keep rules only count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabmeter.functions.features import with_trip_features
from cabmeter.functions.rules import (ANALYTICS_RULES, MISSING_VENDOR, Rule, all_pass, drop_rules,
                                     keep_filter)


def trip_features(bronze: DataFrame) -> DataFrame:
    """Bronze rows with a vendor plus the eleven derived features; no rule applied."""
    return with_trip_features(bronze.where(F.col("VendorID").isNotNull()))


def apply_drop_rules(features: DataFrame, rules: tuple[Rule, ...] = ANALYTICS_RULES) -> DataFrame:
    return features.where(keep_filter(drop_rules(rules)))


def clean_trips(bronze: DataFrame, rules: tuple[Rule, ...] = ANALYTICS_RULES) -> DataFrame:
    """The silver trips: vendor filter, features, then the drop rules. No shuffle."""
    return apply_drop_rules(trip_features(bronze), rules)


def rule_count_columns(rules: tuple[Rule, ...]) -> list[Column]:
    """checked, per-rule failures and rows failing any drop rule, as aggregate columns."""
    cols = [F.count(F.lit(1)).alias("checked_rows")]
    cols += [F.count_if(~r.passes()).alias(f"failed__{r.name}") for r in rules]
    cols.append(F.count_if(~all_pass(drop_rules(rules))).alias("dropped_rows"))
    return cols


def _unpivot_rules(counts: DataFrame, rules: tuple[Rule, ...], keys: list[str]) -> DataFrame:
    rows = F.array(*[
        F.struct(F.lit(r.name).alias("rule"), F.lit(r.action).alias("action"),
                 F.col(f"failed__{r.name}").alias("failed_rows"))
        for r in rules
    ])
    return counts.select(*keys, "checked_rows", "dropped_rows", F.posexplode(rows).alias("rule_pos", "r"))


def quality_counts(features: DataFrame, rules: tuple[Rule, ...] = ANALYTICS_RULES) -> DataFrame:
    """One-row frame of rule counts over already-featured rows (a global partial aggregate)."""
    return features.agg(*rule_count_columns(rules))


def quality_report_from_counts(counts: DataFrame, rules: tuple[Rule, ...] = ANALYTICS_RULES) -> DataFrame:
    """One row per rule from summed counts: action, checked, failed, pass rate, dropped."""
    return (_unpivot_rules(counts, rules, [])
            .orderBy("rule_pos")
            .select(
                F.col("r.rule").alias("rule"), F.col("r.action").alias("action"),
                F.col("checked_rows"), F.col("r.failed_rows").alias("failed_rows"),
                F.try_divide(F.col("checked_rows") - F.col("r.failed_rows"), F.col("checked_rows"))
                .alias("pass_rate"),
                F.col("dropped_rows")))


def quality_report(bronze: DataFrame, rules: tuple[Rule, ...] = ANALYTICS_RULES) -> DataFrame:
    """Per named rule: rows checked, failing, pass rate and rows dropped by any drop rule."""
    return quality_report_from_counts(quality_counts(trip_features(bronze), rules), rules)


def quality_by_date(bronze: DataFrame, rules: tuple[Rule, ...] = ANALYTICS_RULES) -> DataFrame:
    """Failure counts of every rule per pickup date (one grouped aggregate, then unpivot)."""
    counts = trip_features(bronze).groupBy("pickup_date").agg(*rule_count_columns(rules))
    return _unpivot_rules(counts, rules, ["pickup_date"]).select(
        "pickup_date", F.col("r.rule").alias("rule"), "checked_rows",
        F.col("r.failed_rows").alias("failed_rows"))


def failed_checks(rules: tuple[Rule, ...] = ANALYTICS_RULES) -> Column:
    """Names of every failed check, vendor first, then the drop rules in order."""
    checks = [F.when(F.col("VendorID").isNull(), F.lit(MISSING_VENDOR))]
    checks += [F.when(~r.passes(), F.lit(r.name)) for r in drop_rules(rules)]
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def quarantine(bronze: DataFrame, rules: tuple[Rule, ...] = ANALYTICS_RULES) -> DataFrame:
    """Bronze rows that silver cleaning removes, with the names of the checks they fail."""
    featured = with_trip_features(bronze)
    return (featured.withColumn("failed_rules", failed_checks(rules))
            .where(F.size("failed_rules") > 0)
            .select(*bronze.columns, "failed_rules"))


def vendor_quality_summary(bronze: DataFrame, rules: tuple[Rule, ...] = ANALYTICS_RULES) -> DataFrame:
    """Per vendor: rows delivered, kept in silver, failing each effective drop rule, held-and-sent."""
    featured = with_trip_features(bronze)
    vendor_ok = F.col("VendorID").isNotNull()
    effective = [r for r in drop_rules(rules) if r.name in (
        "valid_trip_distance", "valid_fare", "valid_passenger_count", "valid_timestamps")]
    labels = {"valid_trip_distance": "bad_distance", "valid_fare": "bad_fare",
              "valid_passenger_count": "bad_passengers", "valid_timestamps": "bad_timestamps"}
    return featured.groupBy("VendorID").agg(
        F.count(F.lit(1)).alias("bronze_rows"),
        F.count_if(vendor_ok & all_pass(drop_rules(rules))).alias("silver_rows"),
        *[F.count_if(~r.passes()).alias(labels[r.name]) for r in effective],
        F.count_if(F.col("store_and_fwd_flag") == "Y").alias("store_forward_rows"),
    )


def cleaning_retention_by_date(bronze: DataFrame, rules: tuple[Rule, ...] = ANALYTICS_RULES) -> DataFrame:
    """Per pickup date: bronze rows, silver rows and the kept share, in one aggregate."""
    featured = with_trip_features(bronze)
    kept = F.col("VendorID").isNotNull() & all_pass(drop_rules(rules))
    return (featured.groupBy("pickup_date")
            .agg(F.count(F.lit(1)).alias("bronze_rows"), F.count_if(kept).alias("silver_rows"))
            .withColumn("retention", F.col("silver_rows") / F.col("bronze_rows")))


def quarantine_summary(bronze: DataFrame, rules: tuple[Rule, ...] = ANALYTICS_RULES) -> DataFrame:
    """Rows removed by cleaning per pickup date and failed check.

    A row failing several checks counts once under each; ``only_check_rows`` are
    those removed by that check alone, which is what relaxing the check would
    bring back.
    """
    q = quarantine(bronze, rules)
    return (q.select(F.to_date("tpep_pickup_datetime").alias("pickup_date"),
                     F.size("failed_rules").alias("_checks"), F.explode("failed_rules").alias("failed_check"))
            .groupBy("pickup_date", "failed_check")
            .agg(F.count(F.lit(1)).alias("removed_rows"),
                 F.count_if(F.col("_checks") == 1).alias("only_check_rows")))
