"""Count laws between tables and invariance of results under repartitioning, on the dirty tables."""

import pytest
from pyspark.sql import functions as F

from cabmeter.operators import cleaning, gold, training
from cabmeter.plans import analytics
from tests.support import compare_frames


@pytest.fixture(scope="module")
def silver(spark, data_root):
    return analytics.silver_trips(spark, f"{data_root}/odd")


def test_trip_counts_add_up(spark, data_root, silver):
    n = silver.count()
    for table in (gold.hourly_location_metrics(silver), gold.daily_time_patterns(silver),
                  gold.daily_trip_kpis(silver), gold.peak_hour_summary(silver)):
        assert table.agg(F.sum("trip_count")).first()[0] == n
    bronze = analytics.bronze_trips(spark, f"{data_root}/odd")
    assert cleaning.quarantine(bronze).count() + n == bronze.count()
    retention = cleaning.cleaning_retention_by_date(bronze).agg(F.sum("bronze_rows"), F.sum("silver_rows")).first()
    assert tuple(retention) == (bronze.count(), n)


def test_results_do_not_depend_on_partitioning(silver):
    shuffled = silver.repartition(13, "trip_id")
    compare_frames(gold.hourly_location_metrics(shuffled), gold.hourly_location_metrics(silver))
    compare_frames(gold.route_history_features(shuffled), gold.route_history_features(silver))
    compare_frames(training.split_summary(training.training_data(shuffled)),
                   training.split_summary(training.training_data(silver)))
