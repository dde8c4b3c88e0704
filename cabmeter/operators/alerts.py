"""Alerts about pipeline updates, from facts that hold in whatever order and however often their events arrive.

An update's facts are smallest and largest instants and a set, so repeated events change nothing and a late one corrects
what was known. Alerts follow from the facts alone, and one that a late event disproves is gone the next time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabmeter.operators.monitoring import DETAILS_SCHEMA, FINAL_STATES, WAIT_LIMIT_S, details_valid

# Share of failed records above which a quality rule counts as broken.
MAX_FAILED_SHARE = 0.02


def update_facts(events: DataFrame, max_failed_share: float = MAX_FAILED_SHARE) -> DataFrame:
    """One row per update: when it was created, failed, was canceled and ended first, its last event, and broken rules.

    ``events`` are raw log events, as a table or as a stream.
    """
    details = F.when(details_valid(F.col("details")), F.from_json("details", DETAILS_SCHEMA))
    broken = F.filter(details["flow_progress"]["data_quality"]["expectations"],
                      lambda e: e["failed_records"] > max_failed_share * (e["passed_records"] + e["failed_records"]))
    is_type = lambda name: F.col("event_type") == name
    seen = events.select(
        F.col("origin.update_id").alias("update_id"), F.col("origin.pipeline_name").alias("pipeline_name"), "timestamp", "event_type",
        F.when(is_type("update_progress"), details["update_progress"]["state"]).alias("state"),
        F.explode_outer(F.when(is_type("flow_progress"), broken["name"])).alias("rule"))
    first = lambda condition: F.min(F.when(condition, F.col("timestamp")))
    return seen.groupBy("update_id").agg(
        F.max("pipeline_name").alias("pipeline_name"),
        first(is_type("create_update")).alias("created_at"), first(F.col("state") == "FAILED").alias("failed_at"),
        first(F.col("state") == "CANCELED").alias("canceled_at"), first(F.col("state").isin(*FINAL_STATES)).alias("ended_at"),
        F.max("timestamp").alias("last_event_at"),
        F.collect_set(F.when(F.col("rule").isNotNull(), F.struct("rule", F.col("timestamp").alias("raised_at")))).alias("broken_rules"))


def alert(kind: str, rule: Column, raised_at: Column) -> Column:
    return F.struct(F.lit(kind).alias("alert_kind"), rule.cast("string").alias("rule"), raised_at.alias("raised_at"))


def alerts(facts: DataFrame, wait_limit_s: int = WAIT_LIMIT_S) -> DataFrame:
    """(update_id, alert_kind, rule, pipeline_name, raised_at) for updates that failed, were canceled, are overdue or broke rules.

    An update is overdue if it had not ended by its limit and the log already goes on beyond that. Events without an
    update only show how far the log goes.
    """
    limit = F.col("created_at") + F.make_dt_interval(secs=F.lit(wait_limit_s))
    in_time = F.coalesce(F.col("ended_at") <= limit, F.lit(False))
    log_end = facts.agg(F.max("last_event_at")).scalar()
    no_rule = F.lit(None)
    of_update = F.array(alert("failed", no_rule, F.col("failed_at")), alert("canceled", no_rule, F.col("canceled_at")),
                        alert("overdue", no_rule, F.when(~in_time & (F.col("log_end") > limit), limit)))
    of_rules = F.transform("broken_rules", lambda broken: alert("quality", broken["rule"], broken["raised_at"]))
    raised = (facts.where("update_id IS NOT NULL").withColumn("log_end", log_end)
              .select("update_id", "pipeline_name", F.explode(F.concat(of_update, of_rules)).alias("alert")))
    return (raised.where("alert.raised_at IS NOT NULL").groupBy("update_id", "alert.alert_kind", "alert.rule", "pipeline_name")
            .agg(F.min("alert.raised_at").alias("raised_at"))
            .select("update_id", "alert_kind", "rule", "pipeline_name", "raised_at"))
