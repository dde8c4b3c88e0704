"""A trip table may be one file or a folder of part files; both must read alike."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from cabmeter.operators.cleaning import clean_trips
from cabmeter.plans import analytics, demand
from cabmeter.plans.layout import trip_feed
from cabmeter.schema import conform_trips
from cabmeter.sources.trips import read_bronze


@pytest.fixture(scope="module")
def folders(spark, data_root, tmp_path_factory):
    """The trip tables of the smallest data set, each written as a folder of three part files."""
    place = tmp_path_factory.mktemp("folders")
    for name in ("yellow_trips", "yellow_trips_2023"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").repartition(3).write.parquet(f"{place}/{name}.parquet")
    return str(place)


def rows(frame):
    return sorted(map(str, frame.collect()))


def test_batch_and_stream_read_folders_like_files(spark, data_root, folders):
    expected = rows(analytics.bronze_trips(spark, f"{data_root}/sf0.001"))
    assert expected
    assert rows(analytics.bronze_trips(spark, folders)) == expected
    assert rows(analytics.trip_file_ingest(spark, folders)) == expected
    assert rows(analytics.trip_file_ingest(spark, f"{data_root}/sf0.001")) == expected


def test_schema_report_reads_folders_like_files(spark, data_root, folders):
    assert rows(analytics.file_schema_report(spark, folders)) == rows(analytics.file_schema_report(spark, f"{data_root}/sf0.001"))


def test_missing_table_is_an_error(spark, tmp_path):
    with pytest.raises(AnalysisException):
        read_bronze(spark, trip_feed(str(tmp_path)))
    with pytest.raises(AnalysisException):
        analytics.trip_file_ingest(spark, str(tmp_path))


def test_demand_scans_only_its_year(spark, folders):
    files = demand.load_raw(spark, trip_feed(folders)).inputFiles()
    assert files and not any("yellow_trips_2023" in name for name in files)


def test_a_new_column_is_kept_and_is_null_for_earlier_files(spark, data_root):
    place = f"{data_root}/sf0.001"
    silver = analytics.new_column_update(spark, place)
    assert silver.columns == [*analytics.SILVER_COLUMNS, "inner_zone_fee"]
    later = clean_trips(conform_trips(spark.read.parquet(f"{place}/yellow_trips_2025.parquet")))
    is_later = F.col("source_file").contains("2025")
    assert rows(silver.where(is_later)) == rows(later.select(silver.columns))
    assert later.where("inner_zone_fee > 0").count() > 0
    earlier = silver.where(~is_later)
    assert earlier.where("inner_zone_fee is not null").count() == 0
    assert rows(earlier.drop("inner_zone_fee")) == rows(analytics.silver_trips(spark, place).select(analytics.SILVER_COLUMNS))
