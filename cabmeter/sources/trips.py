"""Trip file feed: file groups with their own stored schema, read as one bronze table.

A feed is a set of file groups. All files of a group share one stored schema
(older months were written with wider integer and double columns and a
lower-case ``airport_fee``). Each group is read with its own schema, converted
strictly to the declared trip schema, and the groups are unioned by name, so
Parquet files with drifted types never need schema merging.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pyspark.errors import AnalysisException

from cabmeter.schema import TRIP_SCHEMA, conform_trips


@dataclass(frozen=True)
class FileGroup:
    """What ``pattern`` matches in ``directory``: files, or folders of part files, all with one stored schema.

    ``years`` names the years of the group's monthly files, where the caller knows them.
    ``stored_schema`` is the schema the files were written with; when omitted it is
    read once from the group's files (never per file).
    """

    name: str
    directory: str
    pattern: str = "*.parquet"
    stored_schema: T.StructType | None = None
    years: tuple[int, ...] = ()

    @property
    def path(self) -> str:
        return f"{self.directory}/{self.pattern}"

    @property
    def may_be_empty(self) -> bool:
        """A pattern can wait for its first file; a plain name must exist."""
        return any(sign in self.pattern for sign in "*?[{")

    def schema(self, spark: SparkSession) -> T.StructType:
        """The stored schema; a group with no file yet is taken to use the declared schema.

        Declare ``stored_schema`` for a group that may start empty but will receive
        files with another layout, so a long-running stream reads them correctly.
        """
        if self.stored_schema is not None:
            return self.stored_schema
        try:
            return spark.read.parquet(self.path).schema
        except AnalysisException as exc:
            if self.may_be_empty and exc.getCondition() in ("UNABLE_TO_INFER_SCHEMA", "PATH_NOT_FOUND"):
                return TRIP_SCHEMA
            raise


@dataclass(frozen=True)
class TripFeed:
    """All file groups that deliver trip records."""

    groups: tuple[FileGroup, ...] = field(default_factory=tuple)

    def with_schemas(self, spark: SparkSession) -> "TripFeed":
        """Pin each group's stored schema so later reads and streams reuse it."""
        return TripFeed(tuple(replace(g, stored_schema=g.schema(spark)) for g in self.groups))

    def of_year(self, year: int) -> "TripFeed":
        """The groups that may hold monthly files of ``year``, so that no other is scanned."""
        return TripFeed(tuple(g for g in self.groups if not g.years or year in g.years))


def read_group(spark: SparkSession, group: FileGroup) -> DataFrame:
    """Batch read of one file group, as stored."""
    schema = group.schema(spark)
    try:
        return spark.read.schema(schema).parquet(group.path)
    except AnalysisException as exc:
        if group.may_be_empty and exc.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


def read_bronze(spark: SparkSession, feed: TripFeed) -> DataFrame:
    """Batch bronze trips: every row of every group, converted to the declared schema.

    Columns that only some groups have come last and are NULL in the rows of the others.
    """
    frames = [conform_trips(read_group(spark, g)) for g in feed.groups]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def stream_path(path: str) -> str:
    """A pattern for one file or folder: a stream takes a plain path for a folder of files to come."""
    directory, _, name = path.rpartition("/")
    return f"{directory}/{{{name}}}"


def stream_group(spark: SparkSession, group: FileGroup, max_files_per_trigger: int | None = None) -> DataFrame:
    """New files of one group as they arrive, read with its stored schema and converted to the declared one."""
    if not group.may_be_empty:
        read_group(spark, group)  # a stream would wait for a missing path without an error
    reader = spark.readStream.schema(group.schema(spark))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return conform_trips(reader.parquet(group.path if group.may_be_empty else stream_path(group.path)))


def monthly_files(bronze: DataFrame, year: int) -> DataFrame:
    """Rows delivered in the monthly files of ``year``, selected by file name.

    The prefix test is pushed to the Parquet scan, so row groups of other years'
    files are skipped by their statistics.
    """
    name = F.col("source_file")
    return bronze.where(name.startswith(f"yellow_tripdata_{year}-") & name.endswith(".parquet"))


def rows_of_files(bronze: DataFrame, files: DataFrame | list[str] | tuple[str, ...]) -> DataFrame:
    """Rows whose ``source_file`` is one of ``files`` (names, or a one-column frame of names)."""
    if isinstance(files, DataFrame):
        names = files.select(F.col(files.columns[0]).alias("source_file")).distinct()
        return bronze.join(names, "source_file", "left_semi").select(*bronze.columns)
    return bronze.where(F.col("source_file").isin(list(files)))


def file_schema_report(spark: SparkSession, feed: TripFeed) -> DataFrame:
    """Per group and stored column: declared target and whether every value converts.

    One aggregate pass per group evaluates every column's lossless-conversion test.
    """
    from cabmeter.schema import TRIP_FIELDS, lossless

    reports = []
    for g in feed.groups:
        # What the files hold, whatever layout the group declares.
        actual = FileGroup(g.name, g.directory, g.pattern)
        stored = actual.schema(spark)
        df = read_group(spark, actual)
        checks = []
        meta = []
        for fld in stored.fields:
            target = next(((n, t) for n, t in TRIP_FIELDS if n.lower() == fld.name.lower()), None)
            if target is None:
                meta.append((fld.name, fld.dataType.simpleString(), None, None))
                continue
            tname, ttype = target
            meta.append((fld.name, fld.dataType.simpleString(), tname, ttype.simpleString()))
            if fld.dataType == ttype or isinstance(ttype, (T.StringType, T.DoubleType)):
                continue
            ok = lossless(F.col(f"`{fld.name}`"), ttype)
            checks.append(F.bool_and(ok).alias(fld.name))
        flags = df.agg(*checks) if checks else None
        rows = []
        for cname, stype, tname, ttype in meta:
            if tname is None:
                castable = F.lit(None).cast("boolean")
            elif flags is not None and cname in flags.columns:
                castable = F.coalesce(F.col(f"`{cname}`"), F.lit(True))
            else:
                castable = F.lit(True)
            rows.append(F.struct(
                F.lit(g.name).alias("source_table"), F.lit(cname).alias("column_name"),
                F.lit(stype).alias("stored_type"), F.lit(tname).cast("string").alias("target_column"),
                F.lit(ttype).cast("string").alias("target_type"), castable.alias("castable")))
        base = flags if flags is not None else spark.range(1)
        reports.append(base.select(F.explode(F.array(*rows)).alias("r")).select("r.*"))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out
