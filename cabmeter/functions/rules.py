"""Named data-quality rules.

A rule is a SQL-like predicate over a trip row (features included) plus an
action: ``drop`` removes failing rows, ``keep`` only counts them. A NULL
predicate fails. Rules are evaluated on the feature-derived rows, so rules may
name derived columns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

DROP = "drop"
KEEP = "keep"


@dataclass(frozen=True)
class Rule:
    name: str
    predicate: str
    action: str = KEEP

    def passes(self) -> Column:
        """True when the row satisfies the rule; NULL counts as failing."""
        return F.coalesce(F.expr(self.predicate), F.lit(False))


# Cleaning rules of the analytics silver table, in report order.
ANALYTICS_RULES: tuple[Rule, ...] = (
    Rule("valid_trip_distance", "trip_distance > 0 AND trip_distance < 100", DROP),
    Rule("valid_fare", "fare_amount > 0 AND fare_amount < 500", DROP),
    Rule("valid_passenger_count", "passenger_count > 0 AND passenger_count <= 6", DROP),
    Rule("valid_timestamps", "tpep_pickup_datetime < tpep_dropoff_datetime", DROP),
    Rule("valid_trip_category", "trip_distance >= 0", DROP),
    Rule("valid_peak_hour_flag", "peak_hour_flag IN (0, 1)", DROP),
    Rule("valid_multi_passenger_flag", "multi_passenger_flag IN (0, 1)", DROP),
    Rule("reasonable_tip", "tip_amount >= 0 AND tip_amount < 100", KEEP),
    Rule("reasonable_total", "total_amount > 0 AND total_amount < 1000", KEEP),
)

# Keep-only rules of the demand job's cleaned trips.
DEMAND_RULES: tuple[Rule, ...] = (
    Rule("valid_fare", "fare_amount > 0", KEEP),
    Rule("valid_distance", "trip_distance > 0.1", KEEP),
    Rule("valid_passengers", "passenger_count > 0 AND passenger_count <= 8", KEEP),
    Rule("valid_timestamp", "tpep_pickup_datetime < tpep_dropoff_datetime", KEEP),
)

# Name of the check for the row-level vendor filter that precedes the rules.
MISSING_VENDOR = "missing_vendor"


def drop_rules(rules: tuple[Rule, ...] = ANALYTICS_RULES) -> tuple[Rule, ...]:
    return tuple(r for r in rules if r.action == DROP)


def all_pass(rules: tuple[Rule, ...]) -> Column:
    """True when every rule passes; NULL never counts as passing."""
    cond = F.lit(True)
    for r in rules:
        cond = cond & r.passes()
    return cond


def keep_filter(rules: tuple[Rule, ...]) -> Column:
    """Filter predicate keeping rows that pass every rule.

    A filter already drops rows whose predicate is NULL, so the raw predicates
    are AND-ed without the NULL guard; that keeps them simple comparisons that
    Spark pushes into the Parquet scan for row-group skipping.
    """
    cond = None
    for r in rules:
        p = F.expr(r.predicate)
        cond = p if cond is None else cond & p
    return F.lit(True) if cond is None else cond
