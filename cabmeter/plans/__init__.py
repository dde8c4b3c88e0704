"""Jobs: end-to-end plans over a data directory and a table location.

Each ``(spark, data_dir)`` function reads the delivered tables in ``data_dir``
(``yellow_trips.parquet``, ``yellow_trips_2023.parquet``,
``pipeline_events.parquet``) and returns the named result as a DataFrame.
Jobs that store tables write them under a fresh folder of the session's
``spark.checkpoint.dir`` and return what they read back.
"""
