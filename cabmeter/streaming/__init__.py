"""Structured Streaming jobs: file ingest, silver cleaning with per-batch rule counts,
and continuously maintained hourly location metrics."""
