"""Trip analytics on Spark.

Two batch-and-stream pipelines over yellow-taxi trip files and one set of
monitoring queries over the pipelines' event log:

* the analytics pipeline: bronze file ingest -> cleaned silver trips with
  features -> date-partitioned gold aggregates -> fare-model training set,
  fixed-weight scoring, evaluation, registry and predictions;
* the demand pipeline: 2024 monthly files -> validated, deduplicated trips ->
  hourly demand per zone -> zone demand features published as a feature table;
* monitoring: typed event log, update outcomes, flow durations, data-quality
  history.

Everything is expressed with DataFrame operations so Catalyst plans it and the
work runs on the executors; row data never passes through the driver.
"""

__all__ = ["schema"]
