"""Stream laws on a small file feed the test writes: exactly-once ingest, stream equals batch,
reruns add nothing, late files refresh only their dates and match a full refresh."""

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cabmeter.operators import cleaning, gold
from cabmeter.plans import analytics
from cabmeter.plans.store import Location, TableInUse, register_table, write_dynamic, write_overwrite
from cabmeter.schema import TRIP_COLUMNS, TRIP_SCHEMA
from cabmeter.sources.trips import FileGroup, TripFeed, read_bronze
from cabmeter.streaming import silver
from cabmeter.streaming.silver import write_clean_load
from tests.rows import four_rows, frame, trip
from tests.support import compare_frames

ARROW_CURRENT = pa.schema([
    ("trip_id", pa.int64()), ("VendorID", pa.int32()), ("tpep_pickup_datetime", pa.timestamp("us")),
    ("tpep_dropoff_datetime", pa.timestamp("us")), ("passenger_count", pa.int64()),
    ("trip_distance", pa.float64()), ("RatecodeID", pa.int64()), ("store_and_fwd_flag", pa.string()),
    ("PULocationID", pa.int32()), ("DOLocationID", pa.int32()), ("payment_type", pa.int64()),
    ("fare_amount", pa.float64()), ("extra", pa.float64()), ("mta_tax", pa.float64()),
    ("tip_amount", pa.float64()), ("tolls_amount", pa.float64()), ("improvement_surcharge", pa.float64()),
    ("total_amount", pa.float64()), ("congestion_surcharge", pa.float64()), ("Airport_fee", pa.float64()),
    ("source_file", pa.string()),
])
OLDER_TYPES = {"VendorID": pa.int64(), "PULocationID": pa.int64(), "DOLocationID": pa.int64(),
               "passenger_count": pa.float64(), "RatecodeID": pa.float64()}
ARROW_OLDER = pa.schema([(("airport_fee" if f.name == "Airport_fee" else f.name), OLDER_TYPES.get(f.name, f.type))
                         for f in ARROW_CURRENT])


def write_file(directory, name, rows, older=False):
    schema = ARROW_OLDER if older else ARROW_CURRENT
    cols = list(zip(*rows)) if rows else [[] for _ in TRIP_COLUMNS]
    arrays = []
    for field, values in zip(schema, cols):
        if older and field.type == pa.float64() and field.name in OLDER_TYPES:
            values = [None if v is None else float(v) for v in values]
        arrays.append(pa.array(list(values), type=field.type))
    pq.write_table(pa.Table.from_arrays(arrays, schema=schema), os.path.join(directory, name))


def day(d, h=10, m=0):
    return dt.datetime(2024, 1, d, h, m)


def month_rows(start_id, days, per_day=6, source="yellow_tripdata_2024-01.parquet"):
    out = []
    i = start_id
    for d in days:
        for k in range(per_day):
            out.append(trip(trip_id=i, tpep_pickup_datetime=day(d, 8 + k), PULocationID=100 + k % 2,
                            DOLocationID=200, source_file=source))
            i += 1
    # odd rows: a re-sent copy, a vendor-less row and a zero-distance row
    out.append(out[0])
    out.append(trip(trip_id=i, VendorID=None, tpep_pickup_datetime=day(days[0]), source_file=source))
    out.append(trip(trip_id=i + 1, trip_distance=0.0, tpep_pickup_datetime=day(days[0]), source_file=source))
    return out


@pytest.fixture()
def feed_dir():
    return tempfile.mkdtemp(prefix="feed-", dir="/tmp")


def make_feed(directory):
    return TripFeed((FileGroup("current", directory, "yellow_tripdata_2024-*.parquet"),
                     FileGroup("older", directory, "yellow_tripdata_2023-*.parquet")))


def sorted_rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_update_laws(spark, feed_dir):
    older = [trip(trip_id=900 + i, tpep_pickup_datetime=dt.datetime(2023, 12, 30, 9 + i), passenger_count=2,
                  source_file="yellow_tripdata_2023-12.parquet") for i in range(3)]
    write_file(feed_dir, "yellow_tripdata_2023-12.parquet", older, older=True)
    write_file(feed_dir, "yellow_tripdata_2024-01.parquet", month_rows(1, [1, 2, 3], per_day=8))
    feed = make_feed(feed_dir)
    loc = tempfile.mkdtemp(prefix="loc-", dir="/tmp")
    first = {r.dataset: r.row_count for r in analytics.run_analytics_update(spark, feed, loc, "2024-02-01").collect()}
    bronze_batch = read_bronze(spark, feed)
    assert first["bronze_taxi_trips"] == bronze_batch.count() == 3 + 24 + 3
    L = Location(loc)
    assert sorted_rows(spark.read.parquet(L.table("bronze_taxi_trips")).select(*TRIP_COLUMNS)) == \
        sorted_rows(bronze_batch)
    silver_stream = analytics.read_silver(spark, L)
    assert sorted_rows(silver_stream) == sorted_rows(cleaning.clean_trips(bronze_batch).select(*silver_stream.columns))

    # A rerun without new files changes nothing.
    again = {r.dataset: r.row_count for r in analytics.run_analytics_update(spark, feed, loc, "2024-02-02").collect()}
    assert again == first
    assert spark.read.parquet(L.table("ml_model_training")).first().training_timestamp == dt.datetime(2024, 2, 1)

    # A late file for an old date, including the fifth trip of a route.
    route = (F.col("pickup_date") == dt.date(2024, 1, 2)) & (F.col("PULocationID") == 100)
    assert analytics.read_gold(spark, L, analytics.GOLD_ROUTES).where(route).count() == 0
    late = [trip(trip_id=500, tpep_pickup_datetime=day(2, 23), PULocationID=100, DOLocationID=200,
                 source_file="yellow_tripdata_2024-02.parquet")]
    write_file(feed_dir, "yellow_tripdata_2024-02.parquet", late)
    analytics.run_analytics_update(spark, feed, loc, "2024-02-03")
    full_root, full_counts = analytics.run_full_refresh(
        spark, feed, tempfile.mkdtemp(prefix="full-", dir="/tmp"), "2024-02-03")
    F_ = Location(full_root)
    for name in analytics.GOLD_TABLES:
        assert sorted_rows(analytics.read_gold(spark, L, name)) == sorted_rows(analytics.read_gold(spark, F_, name))
    assert sorted_rows(analytics.read_training(spark, L)) == sorted_rows(analytics.read_training(spark, F_))
    routes = analytics.read_gold(spark, L, analytics.GOLD_ROUTES)
    assert routes.where(route).first().route_trip_count == 5
    assert {r.dataset: r.row_count for r in full_counts.collect()} == \
        {r.dataset: r.row_count for r in analytics.dataset_counts(spark, L).collect()}


def test_refresh_for_files_equals_full_and_is_retry_safe(spark, feed_dir):
    rows = month_rows(1, [1, 2], per_day=4) + month_rows(100, [2, 3], per_day=5,
                                                         source="yellow_tripdata_2024-02.parquet")
    write_file(feed_dir, "yellow_tripdata_2024-01.parquet", [r for r in rows if r[-1].endswith("01.parquet")])
    write_file(feed_dir, "yellow_tripdata_2024-02.parquet", [r for r in rows if r[-1].endswith("02.parquet")])
    feed = make_feed(feed_dir)
    loc = tempfile.mkdtemp(prefix="loc-", dir="/tmp")
    analytics.refresh_for_files(spark, feed, loc, ["yellow_tripdata_2024-01.parquet"])
    out = sorted_rows(analytics.refresh_for_files(spark, feed, loc, ["yellow_tripdata_2024-02.parquet"]))
    retry = sorted_rows(analytics.refresh_for_files(spark, feed, loc, ["yellow_tripdata_2024-02.parquet"]))
    assert out == retry
    assert {r[1] for r in out} == {dt.date(2024, 1, 2), dt.date(2024, 1, 3)}
    silver = cleaning.clean_trips(read_bronze(spark, feed))
    L = Location(loc)
    assert sorted_rows(analytics.read_gold(spark, L, analytics.GOLD_HOURLY)) == \
        sorted_rows(gold.hourly_location_metrics(silver).select(*analytics.GOLD_COLUMNS[analytics.GOLD_HOURLY]))
    assert sorted_rows(analytics.read_gold(spark, L, analytics.GOLD_ROUTES)) == \
        sorted_rows(gold.route_metrics(silver).select(*analytics.GOLD_COLUMNS[analytics.GOLD_ROUTES]))


def test_non_whole_double_is_refused(spark, feed_dir):
    bad = [trip(trip_id=1, passenger_count=2, source_file="yellow_tripdata_2023-12.parquet")]
    write_file(feed_dir, "yellow_tripdata_2023-12.parquet", bad, older=True)
    table = pq.read_table(os.path.join(feed_dir, "yellow_tripdata_2023-12.parquet"))
    idx = table.schema.get_field_index("passenger_count")
    table = table.set_column(idx, "passenger_count", pa.array([2.5]))
    pq.write_table(table, os.path.join(feed_dir, "yellow_tripdata_2023-12.parquet"))
    feed = make_feed(feed_dir)
    from cabmeter.sources.trips import file_schema_report
    rep = {r.column_name: r.castable for r in file_schema_report(spark, TripFeed((feed.groups[1],))).collect()}
    assert rep["passenger_count"] is False and rep["PULocationID"] is True
    with pytest.raises(Exception):
        read_bronze(spark, TripFeed((feed.groups[1],))).collect()


def test_replayed_batch_replaces_its_counts(spark):
    loc = Location(tempfile.mkdtemp(prefix="loc-", dir="/tmp"))
    rows = [trip(trip_id=1), trip(trip_id=2, tip_amount=-1.0), trip(trip_id=3, trip_distance=0.0)]
    bronze = spark.createDataFrame(rows, TRIP_SCHEMA)
    for run in ("first", "replay"):
        write_clean_load(bronze, F.lit("stream-0000000000"), loc.table("silver"), loc.table("q"), loc.table("c"), run)
    counts = spark.read.parquet(loc.table("c"))
    assert counts.count() == 1
    assert counts.first().checked_rows == 3 and counts.first().run_id == "replay"
    assert spark.read.parquet(loc.table("silver")).count() == 2


def test_streaming_location_metrics_survive_restarts_and_replays(spark, feed_dir):
    from cabmeter.streaming.gold import latest_location_metrics, maintain_location_metrics

    loc = Location(tempfile.mkdtemp(prefix="loc-", dir="/tmp"))
    feed = make_feed(feed_dir)
    for k, days in enumerate(([1, 2], [3], [1])):
        source = f"yellow_tripdata_2024-0{k + 1}.parquet"
        write_file(feed_dir, source, month_rows(1000 * (k + 1), days, per_day=3, source=source))
        analytics.run_analytics_update(spark, feed, loc.root, "2024-02-01")
        maintain_location_metrics(spark, loc.table(analytics.BRONZE), loc.table("stream_gold"),
                                  loc.checkpoint("stream_gold"), max_files_per_trigger=1)
        if k == 1:  # both streams forget that their last batch was done and run it again
            for name in (analytics.SILVER, "stream_gold"):
                commits = os.path.join(loc.checkpoint(name), "commits")
                last = max((n for n in os.listdir(commits) if n.isdigit()), key=int)
                os.remove(os.path.join(commits, last))
                os.remove(os.path.join(commits, f".{last}.crc"))
    got = latest_location_metrics(spark, loc.table("stream_gold")).select(*analytics.GOLD_COLUMNS[analytics.GOLD_HOURLY])
    bronze = read_bronze(spark, feed)
    expected = gold.hourly_location_metrics(cleaning.clean_trips(bronze))
    assert sorted_rows(got) == sorted_rows(expected.select(*got.columns))
    assert sorted_rows(analytics.read_silver(spark, loc)) == \
        sorted_rows(cleaning.clean_trips(bronze).select(*analytics.SILVER_COLUMNS))


def all_tables(spark, loc):
    tables = {name: sorted_rows(analytics.read_gold(spark, loc, name)) for name in analytics.GOLD_TABLES}
    tables["training"] = sorted_rows(analytics.read_training(spark, loc))
    tables["silver"] = sorted_rows(analytics.read_silver(spark, loc))
    return tables


def test_updates_and_named_files_mix_in_any_order(spark, feed_dir):
    names = [f"yellow_tripdata_2024-0{k}.parquet" for k in (1, 2, 3)]
    for k, name in enumerate(names):
        write_file(feed_dir, name, month_rows(100 * (k + 1), [k + 1, k + 2], per_day=5, source=name))
    feed = make_feed(feed_dir)
    root = tempfile.mkdtemp(prefix="loc-", dir="/tmp")
    full, _ = analytics.run_full_refresh(spark, feed, tempfile.mkdtemp(prefix="full-", dir="/tmp"), "2024-02-01")
    expected = all_tables(spark, Location(full))
    analytics.refresh_for_files(spark, feed, root, names[1:2])
    analytics.refresh_for_files(spark, feed, root, names)
    assert all_tables(spark, Location(root)) == expected
    analytics.run_analytics_update(spark, feed, root, "2024-02-01")
    assert all_tables(spark, Location(root)) == expected
    analytics.refresh_for_files(spark, feed, root, names[2:])
    assert all_tables(spark, Location(root)) == expected
    counts = {r.dataset: r.row_count for r in analytics.dataset_counts(spark, Location(root)).collect()}
    assert counts[analytics.BRONZE] == read_bronze(spark, feed).count()


def test_readers_of_a_location_see_its_full_refresh(spark, feed_dir):
    write_file(feed_dir, "yellow_tripdata_2024-01.parquet", month_rows(1, [1], per_day=3))
    feed = make_feed(feed_dir)
    root = tempfile.mkdtemp(prefix="loc-", dir="/tmp")
    analytics.run_analytics_update(spark, feed, root, "2024-02-01")
    assert analytics.current_location(spark, root).root == root
    refreshed, _ = analytics.run_full_refresh(spark, feed, root, "2024-02-02")
    assert analytics.current_location(spark, root).root == refreshed != root
    source = "yellow_tripdata_2024-02.parquet"
    write_file(feed_dir, source, month_rows(50, [2], per_day=2, source=source))
    analytics.run_analytics_update(spark, feed, root, "2024-02-03")
    silver = analytics.read_silver(spark, analytics.current_location(spark, root))
    assert silver.count() == cleaning.clean_trips(read_bronze(spark, feed)).count()


def test_update_finishes_what_a_stopped_update_left(spark, feed_dir):
    from cabmeter.streaming.ingest import ingest_trip_files
    from cabmeter.streaming.silver import clean_trip_stream

    write_file(feed_dir, "yellow_tripdata_2024-01.parquet", month_rows(1, [1, 2], per_day=5))
    feed = make_feed(feed_dir).with_schemas(spark)
    L = Location(tempfile.mkdtemp(prefix="loc-", dir="/tmp"))
    # An update that stopped right after the silver stream committed its batch.
    ingest_trip_files(spark, feed, L.table(analytics.BRONZE), L.checkpoint(analytics.BRONZE))
    clean_trip_stream(spark, L.table(analytics.BRONZE), L.table(analytics.SILVER), L.table(analytics.QUARANTINE),
                      L.table(analytics.RULE_COUNTS), L.checkpoint(analytics.SILVER), "stopped")
    assert analytics.read_gold(spark, L, analytics.GOLD_HOURLY).count() == 0
    analytics.run_analytics_update(spark, feed, L.root, "2024-02-01")
    expected = gold.hourly_location_metrics(cleaning.clean_trips(read_bronze(spark, feed)))
    assert sorted_rows(analytics.read_gold(spark, L, analytics.GOLD_HOURLY)) == \
        sorted_rows(expected.select(*analytics.GOLD_COLUMNS[analytics.GOLD_HOURLY]))
    assert analytics.pending_loads(spark, L) == []


def test_registered_tables_carry_descriptions(spark, feed_dir):
    write_file(feed_dir, "yellow_tripdata_2024-01.parquet", month_rows(1, [1], per_day=3))
    L = Location(tempfile.mkdtemp(prefix="loc-", dir="/tmp"))
    analytics.run_analytics_update(spark, make_feed(feed_dir), L.root, "2024-02-01", table_prefix="t_")
    L2 = Location(tempfile.mkdtemp(prefix="loc-", dir="/tmp"))
    write_overwrite(spark.range(3), L2.table("x"))
    for _ in range(2):  # a registration replaces an earlier one, never a table that holds rows itself
        register_table(spark, "t_x", L2.table("x"), "three rows")
    spark.sql("DROP TABLE t_x")
    spark.range(5).write.saveAsTable("t_own")
    with pytest.raises(TableInUse):
        register_table(spark, "t_own", L2.table("x"), "")
    assert spark.table("t_own").count() == 5
    spark.sql("DROP TABLE t_own")
    described = {t.name: t.description for t in spark.catalog.listTables() if t.name.startswith("t_")}
    assert described["t_gold_hourly_location_metrics"] == analytics.DESCRIPTIONS[analytics.GOLD_HOURLY]
    assert spark.table("t_silver_taxi_features").count() == \
        cleaning.clean_trips(read_bronze(spark, make_feed(feed_dir))).count()


def test_quality_report_history_accumulates_per_update(spark, feed_dir):
    write_file(feed_dir, "yellow_tripdata_2024-01.parquet", month_rows(1, [1], per_day=3))
    feed = make_feed(feed_dir)
    L = Location(tempfile.mkdtemp(prefix="loc-", dir="/tmp"))
    analytics.run_analytics_update(spark, feed, L.root, "2024-02-01")
    write_file(feed_dir, "yellow_tripdata_2024-02.parquet",
               month_rows(50, [2], per_day=2, source="yellow_tripdata_2024-02.parquet"))
    analytics.run_analytics_update(spark, feed, L.root, "2024-02-02")
    history = analytics.quality_report_by_run(spark, L).collect()
    runs = {r.run_id for r in history}
    assert len(runs) == 2 and len(history) == 18
    total = sum(r.checked_rows for r in history if r.rule == "valid_fare")
    vendor_rows = read_bronze(spark, feed).where(F.col("VendorID").isNotNull()).count()
    assert total == vendor_rows


def test_a_file_group_joins_a_running_feed(spark, feed_dir):
    write_file(feed_dir, "yellow_tripdata_2024-01.parquet", month_rows(1, [1, 2], per_day=4))
    current = FileGroup("current", feed_dir, "yellow_tripdata_2024-*.parquet")
    L = Location(tempfile.mkdtemp(prefix="loc-", dir="/tmp"))
    analytics.run_analytics_update(spark, TripFeed((current,)), L.root, "2024-02-01")
    later = pa.Table.from_pylist(
        [dict(zip(TRIP_COLUMNS, trip(trip_id=900 + k, tpep_pickup_datetime=day(3, 9 + k), source_file="yellow_tripdata_2025-01.parquet")), zone_fee=0.5 * k)
         for k in range(3)], ARROW_CURRENT.append(pa.field("zone_fee", pa.float64())))
    pq.write_table(later, os.path.join(feed_dir, "yellow_tripdata_2025-01.parquet"))
    feed = TripFeed((FileGroup("later", feed_dir, "yellow_tripdata_2025-01.parquet"), current))
    for _ in range(2):  # the second update finds nothing new
        analytics.run_analytics_update(spark, feed, L.root, "2024-02-02")
        further = (read_bronze(spark, feed).schema["zone_fee"],)
        joined = analytics.read_silver(spark, L, further=further)
        expected = cleaning.clean_trips(read_bronze(spark, feed)).select(*joined.columns)
        compare_frames(joined, expected)
        assert joined.where("zone_fee > 0").count() == 2
        compare_frames(analytics.read_gold(spark, L, analytics.GOLD_HOURLY),
                       gold.hourly_location_metrics(expected).select(*analytics.GOLD_COLUMNS[analytics.GOLD_HOURLY]))
    # A group that leaves the feed keeps its rows.
    analytics.run_analytics_update(spark, TripFeed((current,)), L.root, "2024-02-03")
    assert analytics.read_silver(spark, L).count() == expected.count()


def test_latest_values_survive_merges_and_replays(spark):
    from cabmeter.streaming.latest import LatestValues

    table = LatestValues(tempfile.mkdtemp(prefix="loc-", dir="/tmp"), ("k",), merge_every=3)
    expected = {}
    for batch in range(8):
        changed = {k: batch * 10 + k for k in range(batch % 4, 6, 2)}
        expected |= changed
        for _ in range(1 + (batch % 3 == 2)):  # every merging batch runs twice
            table.publish(spark.createDataFrame(list(changed.items()), "k int, v int"), batch)
        assert {r.k: r.v for r in table.read(spark).collect()} == expected


def test_trips_are_dealt_by_date_once_and_without_their_features(spark, tmp_path, monkeypatch):
    written = {}

    def keep_plan(df, path, *partitions):
        written[path.rsplit("/", 1)[-1]] = df._jdf.queryExecution().optimizedPlan().toString()
        write_dynamic(df, path, *partitions)

    monkeypatch.setattr(silver, "write_dynamic", keep_plan)
    monkeypatch.setattr(analytics, "write_dynamic", keep_plan)
    loc = Location(str(tmp_path))
    silver.write_clean_load(frame(spark, four_rows()), F.lit("load-1"), loc.table(analytics.SILVER), loc.table(analytics.QUARANTINE),
                            loc.table(analytics.RULE_COUNTS), "run-1")
    analytics.rebuild_dates(spark, loc, [dt.date(2024, 1, 1)])
    dealt = written[analytics.SILVER].split("RebalancePartitions")[1].splitlines()[1]
    assert "Project" in dealt and "total_amount" in dealt and "speed_mph" not in dealt
    assert "RebalancePartitions" not in written[analytics.TRAINING]
    assert analytics.read_silver(spark, loc).count() == 4 and analytics.read_training(spark, loc).count() == 4
