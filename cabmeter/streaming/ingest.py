"""Bronze ingest: every delivered trip file, appended exactly once.

Each file group has a stream of its own, which remembers in its checkpoint which files it has read. So a group can join
or leave the feed at any time, and all of them fill one table. Every micro-batch is a folder of that table, written once:
a stopped job resumes without losing or repeating rows, and a rerun with no new file adds nothing.
"""

from __future__ import annotations

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cabmeter.plans.store import exists, write_overwrite
from cabmeter.sources.trips import TripFeed, stream_group

INGEST = "ingest"


def append_once(stream: DataFrame, name: str, table_path: str, checkpoint: str) -> StreamingQuery:
    """Starts a query that writes each micro-batch as folder ``name`` and number, unless it is complete already."""

    def append(batch: DataFrame, batch_id: int) -> None:
        folder = f"{table_path}/{INGEST}={name}-{batch_id:010d}"
        if not exists(batch.sparkSession, f"{folder}/_SUCCESS"):
            write_overwrite(batch, folder)

    return stream.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def wait_for_all(queries: list[StreamingQuery]) -> None:
    """Waits until every query has stopped, then raises the first error."""
    errors = []
    for query in queries:
        try:
            query.awaitTermination()
        except StreamingQueryException as error:
            errors.append(error)
    if errors:
        raise errors[0]


def ingest_trip_files(spark: SparkSession, feed: TripFeed, bronze_path: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> None:
    """Append every not-yet-ingested file of the feed to the bronze table, then stop."""
    streams = {group.name: stream_group(spark, group, max_files_per_trigger) for group in feed.groups}
    wait_for_all([append_once(stream, name, bronze_path, f"{checkpoint}/{name}") for name, stream in streams.items()])
