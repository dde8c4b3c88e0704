"""Alerts about pipeline updates, kept current from the event log read as a stream.

The stream keeps each update's facts as state, without a watermark, as events may come at any time and in any order.
After every micro-batch the facts of the updates that it touched are stored and the table of alerts is written anew from
all facts, one small row per update. A batch that runs again after a stop stores the same facts, so no alert comes twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabmeter.operators.alerts import MAX_FAILED_SHARE, alerts, update_facts
from cabmeter.plans.store import Location, write_overwrite
from cabmeter.sources.events import stream_event_log
from cabmeter.streaming.latest import LatestValues

FACTS = "update_facts"
ALERTS = "update_alerts"


def watch_updates(spark: SparkSession, log_path: str, location: str, max_failed_share: float = MAX_FAILED_SHARE,
                  max_files_per_trigger: int | None = None) -> None:
    """Take in every new event of the log, then stop; ``location`` holds the alerts and the progress."""
    loc = Location(location)
    facts = LatestValues(loc.table(FACTS), ("update_id",))

    def publish(batch: DataFrame, batch_id: int) -> None:
        facts.publish(batch, batch_id)
        write_overwrite(alerts(facts.read(batch.sparkSession)), loc.table(ALERTS))

    events = stream_event_log(spark, log_path, max_files_per_trigger)
    query = (update_facts(events, max_failed_share).writeStream.outputMode("update").foreachBatch(publish)
             .option("checkpointLocation", loc.checkpoint(ALERTS)).trigger(availableNow=True).start())
    query.awaitTermination()
