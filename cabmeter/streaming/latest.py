"""Tables that hold the latest values of keys, as the micro-batches of a stream bring them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmeter.plans.store import exists, write_overwrite

BATCH = "batch"


@dataclass(frozen=True)
class LatestValues:
    """Values by ``keys``, stored at ``path``.

    Each micro-batch has a folder of its own with the keys that it changed, so a batch that runs again replaces itself.
    Every ``merge_every`` batches the latest values of all keys are written to one folder, and readers go on from there.
    Nothing is changed in place, so a stop at any moment loses nothing.
    """

    path: str
    keys: tuple[str, ...]
    merge_every: int = 16

    @property
    def merges(self) -> str:
        return f"{self.path}/_merges"

    def publish(self, values: DataFrame, batch_id: int) -> None:
        write_overwrite(values, f"{self.path}/batches/{BATCH}={batch_id}")
        if (batch_id + 1) % self.merge_every == 0:
            self.merge(values.sparkSession, batch_id)

    def merge(self, spark: SparkSession, batch_id: int) -> None:
        folder = f"{self.path}/merged-{batch_id}"
        write_overwrite(self.read(spark, before=batch_id), folder)
        spark.range(1).select(F.lit(batch_id).alias(BATCH)).write.mode("append").parquet(self.merges)

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The latest values of every key; ``before`` leaves out the merge of that batch, which may be under way."""
        stored = spark.read.parquet(f"{self.path}/batches")
        last = None
        if exists(spark, self.merges):
            done = spark.read.schema(f"{BATCH} int").parquet(self.merges)
            last = (done if before is None else done.where(F.col(BATCH) < before)).agg(F.max(BATCH)).first()[0]
        if last is not None:
            merged = spark.read.parquet(f"{self.path}/merged-{last}").withColumn(BATCH, F.lit(last))
            stored = stored.where(F.col(BATCH) > last).unionByName(merged)
        values = F.struct(*[c for c in stored.columns if c not in (*self.keys, BATCH)])
        latest = stored.groupBy(*self.keys).agg(F.max_by(values, BATCH).alias("latest"))
        return latest.select(*self.keys, "latest.*")
