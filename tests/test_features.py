"""Features, cleaning rules, split, score and errors on hand-built rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cabmeter.functions.features import with_trip_features
from cabmeter.operators import cleaning, demand, evaluation, training
from tests.rows import BASE, four_rows, frame, trip


def test_four_rows_features_split_score(spark):
    silver = cleaning.clean_trips(frame(spark, four_rows()))
    got = {r.trip_id: r for r in silver.collect()}
    assert [got[i].speed_mph for i in (1, 2, 3, 4)] == [15.0, 20.0, 10.0, 12.0]
    assert [got[i].time_of_day for i in (1, 2, 3, 4)] == ["morning", "night", "evening", "afternoon"]
    assert [got[i].trip_category for i in (1, 2, 3, 4)] == ["moyen", "long", "court", "moyen"]
    assert [got[i].peak_hour_flag for i in (1, 2, 3, 4)] == [1, 0, 1, 0]
    assert all(got[i].pickup_day_of_week == 2 for i in got)
    train = training.training_data(silver)
    side = {r.trip_id: r.is_training for r in train.collect()}
    assert side == {1: True, 2: False, 3: False, 4: False}
    preds = {r.trip_id: r for r in evaluation.test_set_errors(train).collect()}
    assert preds[2].predicted_total_amount == pytest.approx(55.5)
    assert preds[3].predicted_total_amount == pytest.approx(11.8)
    assert preds[4].predicted_total_amount == pytest.approx(14.0)
    assert preds[4].prediction_error == pytest.approx(0.0, abs=1e-12)
    assert (preds[4].under_prediction_flag, preds[4].over_prediction_flag) == (0, 0)
    assert preds[2].high_error_flag == 1 and preds[3].under_prediction_flag == 1
    m = evaluation.model_evaluation(train, "2024-01-02 00:00:00").first()
    assert m.rmse == pytest.approx(9.1377, abs=1e-4)
    assert m.mae == pytest.approx(6.2333, abs=1e-4)
    assert m.correlation == pytest.approx(0.9969, abs=1e-4)
    assert m.rmse >= m.mae


def test_score_of_train_row(spark):
    train = training.training_data(cleaning.clean_trips(frame(spark, four_rows())))
    score = {r.trip_id: r.predicted_total_amount for r in training.fare_scores(train).collect()}
    assert score[1] == pytest.approx(35.5)


def test_demand_speed_adds_six_minutes(spark):
    cleaned = demand.clean_demand_trips(frame(spark, [trip(trip_id=1)]))
    assert cleaned.first().speed_mph == pytest.approx(11.5385, abs=1e-4)


# (change to row 1, kept in silver, in training set, kept in demand cleaning)
BOUNDARIES = [
    (dict(VendorID=None), False, False, True),
    (dict(trip_distance=0.0), False, False, False),
    (dict(trip_distance=0.1), True, True, False),
    (dict(trip_distance=100.0), False, False, True),
    (dict(fare_amount=500.0), False, False, True),
    (dict(fare_amount=0.0), False, False, False),
    (dict(passenger_count=0), False, False, False),
    (dict(passenger_count=None), False, False, False),
    (dict(passenger_count=6), True, True, True),
    (dict(passenger_count=7), False, False, True),
    (dict(passenger_count=9), False, False, True),
    (dict(tpep_dropoff_datetime=BASE["tpep_pickup_datetime"]), False, False, False),
    (dict(minutes=180), True, False, True),
    (dict(total_amount=500.0), True, False, True),
    (dict(tip_amount=-1.0), True, True, True),
    (dict(tip_amount=100.0), True, True, True),
    (dict(total_amount=0.0), True, False, True),
    (dict(total_amount=1000.0), True, False, True),
    (dict(PULocationID=None), True, True, True),
]


@pytest.mark.parametrize("change,in_silver,in_training,in_demand", BOUNDARIES)
def test_boundaries(spark, change, in_silver, in_training, in_demand):
    df = frame(spark, [trip(**change)])
    silver = cleaning.clean_trips(df)
    assert silver.count() == int(in_silver)
    assert training.training_data(silver).count() == int(in_training)
    assert demand.clean_demand_trips(df).count() == int(in_demand)


def test_half_second_trip_kept_with_zero_speed(spark):
    pickup = dt.datetime(2024, 1, 1, 8, 0, 0, 900000)
    df = frame(spark, [trip(tpep_pickup_datetime=pickup,
                            tpep_dropoff_datetime=pickup + dt.timedelta(milliseconds=500))])
    row = cleaning.clean_trips(df).first()
    assert row.trip_duration_minutes == pytest.approx(1 / 60)
    # 08:00:00.9 -> 08:00:01.4 truncates to whole seconds 0 -> 1.
    assert row.speed_mph > 0


def test_null_zone_airport_flag_and_split(spark):
    silver = cleaning.clean_trips(frame(spark, [trip(PULocationID=None)]))
    assert silver.first().is_airport_pickup is None
    from cabmeter.operators.gold import hourly_location_metrics
    agg = hourly_location_metrics(silver).first()
    assert agg.airport_pickup_count == 0 and agg.PULocationID is None
    assert training.training_data(silver).first().is_training is not None


def test_every_hour_day_part_and_peak(spark):
    rows = [trip(trip_id=h, tpep_pickup_datetime=dt.datetime(2024, 1, 1, h, 5)) for h in range(24)]
    got = {r.pickup_hour: (r.time_of_day, r.peak_hour_flag)
           for r in with_trip_features(frame(spark, rows)).collect()}
    for h in range(24):
        part = ("morning" if 6 <= h < 12 else "afternoon" if 12 <= h < 18 else "evening" if 18 <= h < 22
                else "night")
        assert got[h] == (part, int(h in (7, 8, 9, 16, 17, 18, 19)))


def test_quarantine_and_silver_partition_bronze(spark):
    rows = [trip(trip_id=i, **c) for i, (c, *_rest) in enumerate(BOUNDARIES)]
    bronze = frame(spark, rows)
    q = cleaning.quarantine(bronze)
    assert q.count() + cleaning.clean_trips(bronze).count() == bronze.count()
    tags = {r.trip_id: r.failed_rules for r in q.collect()}
    assert tags[0] == ["missing_vendor"]
    assert tags[7] == ["valid_passenger_count"]


def test_quality_report_counts_each_rule(spark):
    rows = [trip(trip_id=1, tip_amount=-1.0), trip(trip_id=2, trip_distance=0.0),
            trip(trip_id=3, VendorID=None, fare_amount=0.0)]
    rep = {r.rule: r for r in cleaning.quality_report(frame(spark, rows)).collect()}
    assert rep["reasonable_tip"].failed_rows == 1 and rep["reasonable_tip"].action == "keep"
    assert rep["valid_trip_distance"].failed_rows == 1
    assert rep["valid_fare"].failed_rows == 0
    assert all(r.checked_rows == 2 and r.dropped_rows == 1 for r in rep.values())


def test_routes_need_five_trips(spark):
    rows = [trip(trip_id=i, DOLocationID=10) for i in range(4)] + [trip(trip_id=10 + i, DOLocationID=11)
                                                                   for i in range(5)]
    from cabmeter.operators.gold import route_metrics
    got = route_metrics(cleaning.clean_trips(frame(spark, rows))).collect()
    assert [(r.DOLocationID, r.route_trip_count) for r in got] == [(11, 5)]


def test_payment_encodings(spark):
    rows = [trip(trip_id=i, payment_type=p) for i, p in enumerate([0, 1, 2, 3, 5, 6, None])]
    enc = training.encoded_features(training.training_data(cleaning.clean_trips(frame(spark, rows))))
    got = {r.trip_id: (r.payment_credit, r.payment_cash, r.payment_other) for r in enc.collect()}
    assert got == {0: (0, 0, 0), 1: (1, 0, 0), 2: (0, 1, 0), 3: (0, 0, 1), 4: (0, 0, 1), 5: (0, 0, 0),
                   6: (0, 0, 0)}


def test_absolute_error_of_exactly_ten_is_not_high(spark):
    # Score of row 1 is 35.5; a total of 25.5 gives an absolute error of exactly 10.
    df = spark.createDataFrame([(1, 35.5, 25.5)], "trip_id long, predicted_total_amount double, "
                               "actual_total_amount double")
    from cabmeter.functions.model import error_columns
    row = df.withColumns(error_columns()).first()
    assert row.absolute_error == 10.0 and row.high_error_flag == 0


def test_metrics_on_constant_and_empty_test_sets(spark):
    train = training.training_data(cleaning.clean_trips(frame(spark, four_rows())))
    empty = evaluation.model_evaluation(train.where(F.lit(False)), "2024-01-02 00:00:00").first()
    assert empty.rmse is None and empty.mae is None and empty.correlation is None
    one = evaluation.model_evaluation(train.where(F.col("trip_id") == 2), "2024-01-02 00:00:00").first()
    assert one.correlation is None and one.rmse == pytest.approx(15.5)
