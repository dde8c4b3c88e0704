"""Where the delivered inputs live and where stored tables go."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from cabmeter.sources.trips import FileGroup, TripFeed

# File groups of the trip feed: name, file or folder name and years of the monthly files.
# Their layouts are read from the files, so a column that a file brings is never lost.
TRIP_GROUPS = (
    ("yellow_trips", "yellow_trips.parquet", (2024,)),
    ("yellow_trips_2023", "yellow_trips_2023.parquet", (2023,)),
)
LATER_GROUP = ("yellow_trips_2025", "yellow_trips_2025.parquet", (2025,))
EVENT_LOG = "pipeline_events.parquet"


def trip_feed(data_dir: str, groups=TRIP_GROUPS) -> TripFeed:
    return TripFeed(tuple(FileGroup(name, data_dir, pattern, years=years) for name, pattern, years in groups))


def event_log_path(data_dir: str) -> str:
    return f"{data_dir}/{EVENT_LOG}"


class MissingCheckpointDir(RuntimeError):
    """No shared folder is configured for stored tables and stream progress."""


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for stored tables and stream progress (``spark.checkpoint.dir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise MissingCheckpointDir("set spark.checkpoint.dir to a folder every executor can reach")
    return root.rstrip("/")


def fresh_location(spark: SparkSession, job: str) -> str:
    """A new, empty table location for one run of ``job`` under the shared folder."""
    return f"{shared_root(spark)}/cabmeter/{job}-{uuid.uuid4().hex[:12]}"
