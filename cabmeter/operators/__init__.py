"""DataFrame -> DataFrame operators of both pipelines and of monitoring."""
