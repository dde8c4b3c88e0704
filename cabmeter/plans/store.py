"""Table location of one pipeline: table paths, stream checkpoints and read-back helpers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Location:
    """All tables of one pipeline under ``root``; progress of its streams under ``root/_checkpoints``."""

    root: str

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def read_table(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def by_date(df: DataFrame) -> DataFrame:
    """Deals rows to tasks by pickup date before a write, so that a date's rows lie in few files.

    Adaptive execution splits a busy date over several tasks and lets quiet ones share a task.
    """
    return df.hint("rebalance", F.col("pickup_date"))


def write_dynamic(df: DataFrame, path: str, *partitions: str) -> None:
    """Replace only the partitions present in ``df``; other partitions stay untouched."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*(partitions or ("pickup_date",))).parquet(path))


def write_overwrite(df: DataFrame, path: str, partition: str | None = None) -> None:
    w = df.write.mode("overwrite")
    if partition:
        w = w.partitionBy(partition)
    w.parquet(path)


class TableInUse(RuntimeError):
    """The catalog's table of this name isn't one that only points to stored files."""


def register_table(spark: SparkSession, name: str, path: str, description: str, schema: T.StructType | None = None) -> None:
    """Let the catalog's table ``name`` stand for what is stored at ``path``.

    An earlier registration is replaced, which touches no stored rows. A table or view that the catalog itself holds is
    never replaced.
    """
    if spark.catalog.tableExists(name):
        held = spark.catalog.getTable(name)
        if held.tableType != "EXTERNAL":
            raise TableInUse(f"{name} is a table of type {held.tableType}; choose another name or prefix")
        spark.sql(f"DROP TABLE {name}")
    options = {} if schema is None else {"schema": schema}
    spark.catalog.createTable(name, path=path, source="parquet", description=description, **options)
