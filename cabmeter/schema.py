"""Declared trip schema and strict conversion of stored file groups to it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared trip columns, in order, with their Spark types.
TRIP_FIELDS: list[tuple[str, T.DataType]] = [
    ("trip_id", T.LongType()),
    ("VendorID", T.IntegerType()),
    ("tpep_pickup_datetime", T.TimestampNTZType()),
    ("tpep_dropoff_datetime", T.TimestampNTZType()),
    ("passenger_count", T.LongType()),
    ("trip_distance", T.DoubleType()),
    ("RatecodeID", T.LongType()),
    ("store_and_fwd_flag", T.StringType()),
    ("PULocationID", T.IntegerType()),
    ("DOLocationID", T.IntegerType()),
    ("payment_type", T.LongType()),
    ("fare_amount", T.DoubleType()),
    ("extra", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("improvement_surcharge", T.DoubleType()),
    ("total_amount", T.DoubleType()),
    ("congestion_surcharge", T.DoubleType()),
    ("Airport_fee", T.DoubleType()),
    ("source_file", T.StringType()),
]

TRIP_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in TRIP_FIELDS])
TRIP_COLUMNS = [n for n, _ in TRIP_FIELDS]


def match_column(stored: T.StructType, target: str) -> T.StructField | None:
    """The stored field that maps to a declared column, matched case-insensitively."""
    for field in stored.fields:
        if field.name.lower() == target.lower():
            return field
    return None


def lossless(value: Column, target: T.DataType) -> Column:
    """True when ``value`` converts to ``target`` and back without change (NULL converts)."""
    converted = value.try_cast(target)
    return value.isNull() | (converted.isNotNull() & (converted == value))


def strict_cast(value: Column, name: str, source: T.DataType, target: T.DataType) -> Column:
    """Cast that fails the task instead of silently truncating or overflowing."""
    if source == target:
        return value
    if isinstance(target, (T.StringType, T.DoubleType)) or isinstance(
        source, (T.TimestampNTZType, T.TimestampType)
    ):
        return value.cast(target)
    return F.when(lossless(value, target), value.try_cast(target)).otherwise(
        F.raise_error(F.concat(F.lit(f"value of {name} does not convert to {target.simpleString()}: "), value.cast("string")))
    ).cast(target)


def conform_trips(df: DataFrame) -> DataFrame:
    """Project a stored trip file group onto the declared schema.

    Columns are matched case-insensitively (``airport_fee`` becomes ``Airport_fee``),
    cast strictly to the declared type and emitted in declared order; a declared
    column the group lacks is NULL. Stored columns outside the declaration follow as they are.
    """
    cols = []
    for name, target in TRIP_FIELDS:
        field = match_column(df.schema, name)
        if field is None:
            cols.append(F.lit(None).cast(target).alias(name))
        else:
            cols.append(strict_cast(F.col(f"`{field.name}`"), name, field.dataType, target).alias(name))
    declared = {name.lower() for name in TRIP_COLUMNS}
    further = [F.col(f"`{name}`") for name in df.columns if name.lower() not in declared]
    return df.select(*cols, *further)
