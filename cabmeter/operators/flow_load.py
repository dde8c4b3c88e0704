"""How much of the shared compute each flow takes, from a sweep over the starts and ends of its runs.

Between two successive instants the number of active runs is constant. Sums over these steps give the busy time, the
overlap and each run's share without comparing runs with each other. Runs are cut at the borders of fixed slots, so every
slot is swept on its own and a busy date is dealt over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabmeter.operators.monitoring import utc_date

FLOW = ["pipeline_name", "flow_name"]
END_STATES = ("COMPLETED", "FAILED", "STOPPED")
# Length of a slot in microseconds; whole slots make a day.
SLOT_US = 3_600_000_000


def active_runs(parsed: DataFrame) -> DataFrame:
    """(pipeline_name, flow_name, start, end) of each run of a flow in an update, in microseconds since 1970."""
    flows = parsed.where("event_type = 'flow_progress'").dropna(subset=["pipeline_name", "update_id", "flow_name"])
    at = F.unix_micros("timestamp")
    runs = flows.groupBy("pipeline_name", "update_id", "flow_name").agg(
        F.min(F.when(F.col("state") == "STARTING", at)).alias("start"),
        F.min(F.when(F.col("state").isin(*END_STATES), at)).alias("end"))
    return runs.where("start < end").select(*FLOW, "start", "end")


def swept(changes: DataFrame, keys: list[str]) -> DataFrame:
    """Adds how many runs are active from each instant of (keys, at, change) on, and for how long that stays so."""
    in_order = Window.partitionBy(*keys).orderBy("at")
    return changes.withColumns({"active": F.sum("change").over(in_order), "lasts": F.coalesce(F.lead("at").over(in_order) - F.col("at"), F.lit(0))})


def flow_load_by_day(parsed: DataFrame) -> DataFrame:
    """Per UTC date and flow: seconds of its runs, seconds with any of them, most at once, and its share of the busy time."""
    slot = F.col("slot") * SLOT_US
    first, last = F.floor(F.col("start") / SLOT_US), F.floor((F.col("end") - 1) / SLOT_US)
    parts = active_runs(parsed).withColumn("slot", F.explode(F.sequence(first, last))).select(
        *FLOW, "slot", F.greatest("start", slot).alias("start"), F.least("end", slot + SLOT_US).alias("end"))
    changes = parts.select(*FLOW, "slot", F.explode(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("change")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("change")))).alias("c"))
    of_flow = changes.groupBy(*FLOW, "slot", "c.at").agg(F.sum("c.change").alias("change"))
    of_all = swept(of_flow.groupBy("slot", "at").agg(F.sum("change").alias("change")), ["slot"])
    # One run's share of all time before each instant; a run's own share is that at its end less that at its start.
    before = Window.partitionBy("slot").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    share = F.coalesce(F.sum(F.when(F.col("active") > 0, F.col("lasts") / F.col("active"))).over(before), F.lit(0.0))
    shares = of_all.select("slot", "at", share.alias("share"))
    steps = swept(of_flow, [*FLOW, "slot"]).join(shares, ["slot", "at"])
    date = utc_date(F.timestamp_micros(slot))
    return steps.groupBy(date.alias("date"), *FLOW).agg(
        (F.sum(F.col("active") * F.col("lasts")) / 1e6).alias("run_seconds"),
        (F.sum(F.when(F.col("active") > 0, F.col("lasts")).otherwise(0)) / 1e6).alias("busy_seconds"),
        F.max("active").alias("peak_runs"), (F.sum(-F.col("change") * F.col("share")) / 1e6).alias("shared_seconds"))
