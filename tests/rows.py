"""Small hand-built trip rows (made up for the tests) in the declared schema."""

from __future__ import annotations

import datetime as dt

from cabmeter.schema import TRIP_COLUMNS, TRIP_SCHEMA

BASE = dict(
    trip_id=1, VendorID=1, tpep_pickup_datetime=dt.datetime(2024, 1, 1, 8, 0),
    tpep_dropoff_datetime=dt.datetime(2024, 1, 1, 8, 20), passenger_count=2, trip_distance=5.0,
    RatecodeID=1, store_and_fwd_flag="N", PULocationID=132, DOLocationID=161, payment_type=1,
    fare_amount=10.0, extra=0.0, mta_tax=0.5, tip_amount=1.0, tolls_amount=0.0,
    improvement_surcharge=1.0, total_amount=35.0, congestion_surcharge=2.5, Airport_fee=0.0,
    source_file="yellow_tripdata_2024-01.parquet",
)


def trip(minutes: float | None = None, **changes) -> tuple:
    row = dict(BASE)
    row.update(changes)
    if minutes is not None:
        row["tpep_dropoff_datetime"] = row["tpep_pickup_datetime"] + dt.timedelta(minutes=minutes)
    elif "tpep_pickup_datetime" in changes and "tpep_dropoff_datetime" not in changes:
        row["tpep_dropoff_datetime"] = row["tpep_pickup_datetime"] + dt.timedelta(minutes=20)
    return tuple(row[c] for c in TRIP_COLUMNS)


def frame(spark, rows):
    return spark.createDataFrame(rows, TRIP_SCHEMA)


def four_rows():
    """Rows 1-4: 08:00 train row, and three test rows in zone 4 on 2024-01-01."""
    day = dt.datetime(2024, 1, 1)
    return [
        trip(trip_id=1),
        trip(trip_id=2, tpep_pickup_datetime=day.replace(hour=22), minutes=30, passenger_count=1,
             trip_distance=10.0, PULocationID=4, DOLocationID=138, total_amount=40.0),
        trip(trip_id=3, tpep_pickup_datetime=day.replace(hour=18), minutes=6, passenger_count=1,
             trip_distance=1.0, PULocationID=4, DOLocationID=161, total_amount=15.0),
        trip(trip_id=4, tpep_pickup_datetime=day.replace(hour=12), minutes=10, passenger_count=2,
             trip_distance=2.0, PULocationID=4, DOLocationID=161, total_amount=14.0),
    ]
