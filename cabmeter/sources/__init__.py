"""Readers for the delivered trip files and the pipeline event log."""

from cabmeter.sources.trips import FileGroup, TripFeed, read_bronze, stream_group

__all__ = ["FileGroup", "TripFeed", "read_bronze", "stream_group"]
