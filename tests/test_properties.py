"""Property tests on generated trip rows (made up by hypothesis), including NULLs and bad values."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cabmeter.operators import cleaning, training
from tests.rows import frame, trip

def maybe(s):
    return st.one_of(st.none(), s)


row = st.builds(
    lambda i, v, minute, minutes, pax, dist, fare, tip, total, pu, do, pay: trip(
        trip_id=i, VendorID=v, tpep_pickup_datetime=dt.datetime(2024, 1, 1) + dt.timedelta(minutes=minute),
        minutes=minutes, passenger_count=pax, trip_distance=dist, fare_amount=fare, tip_amount=tip,
        total_amount=total, PULocationID=pu, DOLocationID=do, payment_type=pay),
    st.integers(1, 50), maybe(st.integers(1, 2)), st.integers(0, 60 * 24 * 20), st.integers(-5, 300),
    maybe(st.integers(0, 9)), maybe(st.sampled_from([-1.0, 0.0, 0.05, 0.1, 1.5, 2.0, 9.99, 10.0, 99.9, 100.0])),
    maybe(st.sampled_from([-5.0, 0.0, 3.0, 499.99, 500.0])), maybe(st.sampled_from([-1.0, 0.0, 2.0, 100.0])),
    maybe(st.sampled_from([-3.0, 0.0, 15.0, 499.0, 500.0, 999.0, 1000.0])),
    maybe(st.sampled_from([1, 4, 132, 138, 161])), maybe(st.sampled_from([1, 4, 132, 161, 236])),
    maybe(st.integers(0, 6)),
)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(row, min_size=1, max_size=30))
def test_cleaning_partitions_bronze_and_split_is_per_key(spark, rows):
    bronze = frame(spark, rows)
    silver = cleaning.clean_trips(bronze)
    kept, removed = silver.count(), cleaning.quarantine(bronze).count()
    assert kept + removed == len(rows)
    report = {r.rule: r for r in cleaning.quality_report(bronze).collect()}
    with_vendor = sum(1 for r in rows if r[1] is not None)
    assert all(r.checked_rows == with_vendor for r in report.values())
    assert report["valid_fare"].dropped_rows == with_vendor - kept
    sides = {}
    for r in training.training_data(silver).collect():
        key = (r.pickup_date, r.PULocationID)
        assert sides.setdefault(key, r.is_training) == r.is_training
