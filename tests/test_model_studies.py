"""Change points, period drift, A/B test, polynomial terms, model versions and zone features against plain versions."""

import datetime as dt
import math
import random
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from cabmeter.operators import ab_test, lasso, versions, zones
from cabmeter.operators.change_points import level_shifts, segment_rows
from cabmeter.operators.distributions import compare_periods, daily_summaries
from cabmeter.plans.modeling import store_feature_summaries

DAY = dt.date(2024, 1, 1)


def days(n):
    return DAY + dt.timedelta(days=n)


def test_level_shifts_are_the_best_division():
    rng = np.random.default_rng(1)
    for _ in range(40):
        n = int(rng.integers(4, 14))
        rows, errors = rng.integers(1, 50, n).astype(float), np.where(np.arange(n) < n // 2, 3.0, rng.choice([3.0, 9.0])) + rng.normal(0, 0.5, n)
        price = 5 * np.mean((errors[1:] - errors[:-1]) ** 2 / (1 / rows[1:] + 1 / rows[:-1])) * math.log(n)
        options = []
        for k in range(n // 2):
            for cuts in combinations(range(1, n), k):
                bounds = [0, *cuts, n]
                if all(b - a >= 2 for a, b in zip(bounds, bounds[1:])):
                    level = [np.average(errors[a:b], weights=rows[a:b]) for a, b in zip(bounds, bounds[1:])]
                    cost = sum((rows[a:b] * (errors[a:b] - m) ** 2).sum() for a, b, m in zip(bounds, bounds[1:], level)) + k * price
                    options.append((cost, bounds[:-1]))
        assert level_shifts(rows, errors, least=2) == min(options)[1] == level_shifts(rows, errors * 1e3, least=2)


def test_a_planted_shift_is_found_on_its_date():
    rng = random.Random(2)
    series = [(days(k), 100 + k % 7, (4.0 if k < 33 else 5.5) + rng.gauss(0, 0.1)) for k in range(60)]
    assert [(r[0], r[1], r[2]) for r in segment_rows(rng.sample(series, 60))] == [(days(0), days(32), 33), (days(33), days(59), 27)]
    assert len(segment_rows([(days(k), 10, 0.1) for k in range(60)])) == 1 and segment_rows([]) == []
    mixed = [(days(k), n, e) for k, (_, n, e) in enumerate(rng.sample(series, 60))]
    assert len(segment_rows(mixed)) == 1


def test_periods_compare_as_their_rows_do(spark, tmp_path):
    rng = np.random.default_rng(3)
    rows = [(days(int(d)), float(np.round(rng.gamma(2, 5 + d / 10), 2)), int(h)) for d, h in zip(rng.integers(0, 40, 20_000), rng.integers(0, 24, 20_000))]
    rows += [(days(3), None, 5)] * 10
    frame, features = spark.createDataFrame(rows, "pickup_date date, fare double, hour int"), ("fare", "hour")
    stored = daily_summaries(frame, features).cache()
    periods = (days(0), days(9)), (days(5), days(39))
    found = {r.feature: r for r in compare_periods(stored, *periods, features).collect()}
    for place, name in enumerate(features, 1):
        base, current = (np.sort([r[place] for r in rows if a <= r[0] <= b and r[place] is not None]) for a, b in periods)
        at = np.unique(np.concatenate([base, current]))
        distance = np.abs(np.searchsorted(base, at, "right") / len(base) - np.searchsorted(current, at, "right") / len(current)).max()
        r = found[name]
        assert (r.base_rows, r.current_rows) == (len(base), len(current)) and abs(r.distance - distance) <= 0.01
        for values, median in ((base, r.base_median), (current, r.current_median)):
            assert (values < median).mean() <= 0.51 and (values > median).mean() <= 0.51
    assert all(r.distance == 0 for r in compare_periods(stored, periods[0], periods[0], features).collect())
    empty = compare_periods(stored, periods[0], (days(90), days(99)), features).collect()
    assert len(empty) == 2 and all((r.current_rows, r.current_median, r.distance) == (0, None, None) for r in empty)


def test_intervals_equal_a_plain_resampling_of_groups(spark):
    rng = np.random.default_rng(4)
    rows = []
    for group in range(60):
        shift = rng.normal(0, 1)
        rows += [(days(group % 10), group // 10 or None, t := float(rng.uniform(5, 50)), t + shift + float(rng.normal()), t + float(rng.normal(0, 1.3)))
                 for _ in range(int(rng.integers(1, 12)))]
    frame = spark.createDataFrame(rows, "pickup_date date, PULocationID int, target_total_amount double, a double, b double")
    found = {r.metric: r for r in ab_test.compare_models(frame, F.col("a"), F.col("b")).collect()}
    keys = sorted({(r[0], r[1] or 0) for r in rows})
    groups = [np.array([r[2:] for r in rows if (r[0], r[1] or 0) == key]) for key in keys]

    def plain(table):
        errors = table[:, 1:] - table[:, :1]
        spread = ((table[:, 0] - table[:, 0].mean()) ** 2).sum()
        return np.array([np.sqrt((errors ** 2).mean(axis=0)), np.abs(errors).mean(axis=0), 1 - (errors ** 2).sum(axis=0) / spread])

    draws = [np.diff(plain(np.concatenate([groups[k] for k in rng.integers(0, len(groups), len(groups))])))[:, 0] for _ in range(4000)]
    for k, metric in enumerate(ab_test.METRICS):
        r, (low, high) = found[metric], np.quantile([d[k] for d in draws], [0.025, 0.975])
        assert np.allclose([r.value_a, r.value_b], plain(np.concatenate(groups))[k])
        assert max(abs(r.lower - low), abs(r.upper - high)) < 0.15 * (high - low)
        assert r.better == (None if r.lower <= 0 <= r.upper else "B" if (r.difference > 0) == (metric == "r_squared") else "A")
    again = ab_test.compare_models(frame.orderBy(F.rand(7)).repartition(5), F.col("a"), F.col("b")).collect()
    assert {r.metric: r for r in again} == found
    assert all(r.value_a is None and r.better is None for r in ab_test.compare_models(frame.limit(0), F.col("a"), F.col("b")).collect())


def test_polynomial_fit_is_optimal_on_the_rows(spark):
    rng = np.random.default_rng(5)
    n = 3000
    inputs = np.column_stack([rng.gamma(2, 2, n), rng.gamma(2, 8, n), rng.integers(1, 7, n), np.full(n, 9)]).astype(float)
    target = 3 + 2 * inputs[:, 0] + 0.02 * inputs[:, 0] * inputs[:, 1] + rng.normal(0, 2, n)
    rows = [(days(int(rng.integers(0, 30))), k % 9 > 0, *map(float, x), float(y)) for k, (x, y) in enumerate(zip(inputs, target))]
    frame = spark.createDataFrame(rows, "pickup_date date, is_training boolean, trip_distance double, trip_duration_minutes double,"
                                        " passenger_count double, pickup_hour double, target_total_amount double")
    weights, penalty, rmse = lasso.chosen_fit(lasso.term_products(frame))
    terms = np.column_stack([*inputs.T, *[inputs[:, a] * inputs[:, b] for a in range(4) for b in range(a, 4)]])
    side = np.array([r[1] for r in rows])
    mean, spread = terms[side].mean(axis=0), terms[side].std(axis=0)
    scaled = (terms - mean) / np.where(spread > 1e-9, spread, np.inf)
    residual = target - scaled @ weights
    residual -= residual[side].mean()
    slope = scaled[side].T @ residual[side] / side.sum()
    # No change of one coefficient improves the penalised error, which makes the fit the best one.
    assert np.allclose(slope[weights != 0], penalty * np.sign(weights[weights != 0]), atol=1e-6) and (np.abs(slope) <= penalty + 1e-6).all()
    assert weights[3] == 0 and weights[0] != 0 and abs(rmse - np.sqrt((residual[~side] ** 2).mean())) < 1e-6 and 1.8 < rmse < 2.6
    lasso.chosen_fit(lasso.term_products(frame.limit(0)))


def test_each_trip_meets_the_version_of_its_day(spark):
    fits = [(f"yellow_tripdata_{month}.parquet", term, value) for month, value in (("2023-11", 1.0), ("2023-12", 2.0), ("2024-02", 3.0))
            for term in ("intercept", "trip_distance")] + [("other.parquet", "intercept", 9.0)]
    known = versions.model_versions(spark.createDataFrame(fits, "source_file string, term string, coefficient double"))
    rows = sorted((r.valid_from, r.valid_to, r.status) for r in known.collect())
    assert rows == [(dt.date(2023, 12, 1), dt.date(2023, 12, 31), "archived"), (DAY, dt.date(2024, 2, 29), "archived"), (dt.date(2024, 3, 1), None, "active")]
    expected = {dt.date(2023, 11, 30): None, dt.date(2023, 12, 1): 1.0, DAY: 2.0, dt.date(2024, 2, 29): 2.0, dt.date(2024, 3, 1): 3.0, dt.date(2025, 1, 1): 3.0}
    trips = spark.createDataFrame([(k, date, 5.0, 1.0) for k, date in enumerate(expected)], "trip_id long, pickup_date date, target_total_amount double, trip_distance double")
    whole = {name: F.lit(0) for name in ("trip_duration_minutes", "passenger_count", "peak_hour_flag")}
    trips = trips.withColumns(whole | {"time_of_day": F.lit("night"), "trip_category": F.lit("court"), "is_airport_pickup": F.lit(False), "is_airport_dropoff": F.lit(False)})
    complete = known.withColumn("coefficients", F.map_concat("coefficients", F.create_map(*[F.lit(x) for name in (
        "trip_duration_minutes", "evening", "night", "airport_pickup", "airport_dropoff", "passenger_count", "peak_distance", "long_trip") for x in (name, 0.0)])))
    found = versions.score_as_of(trips, complete).collect()
    assert {r.pickup_date: r.predicted_total_amount for r in found} == {date: value and 2 * value for date, value in expected.items()}


def test_popularity_is_where_a_traveller_ends_up(spark):
    rng = random.Random(6)
    trips = [(days(rng.randrange(4)), rng.choice([1, 2, 3, None]), rng.choice([1, 2, 3, 4])) for _ in range(60)]
    found = zones.zone_popularity(spark.createDataFrame(trips, "pickup_date date, PULocationID int, DOLocationID int")).collect()
    for date in {r.feature_date for r in found}:
        past = [(a, b) for day, a, b in trips if a and date - dt.timedelta(days=7) <= day < date]
        places = sorted({zone for pair in past for zone in pair})
        share = dict.fromkeys(places, 1 / len(places))
        for _ in range(300):
            after = dict.fromkeys(places, 0.0)
            for zone, part in share.items():
                ends = [b for a, b in past if a == zone]
                for end in ends:
                    after[end] += 0.85 * part / len(ends)
                for end in places:
                    after[end] += part * (0.15 if ends else 1) / len(places)
            share = after
        rows = {r.zone: r for r in found if r.feature_date == date}
        assert sorted(rows) == places and all(abs(rows[z].popularity - share[z]) < 1e-9 for z in places)
        assert all(rows[z].arrivals == sum(b == z for _, b in past) for z in places)


def test_seasonal_features_equal_a_fit_on_all_hours(spark):
    rng, as_of, hours = np.random.default_rng(7), days(84), np.arange(84 * 24)
    trips = {5: rng.poisson(3 + 2 * np.sin(2 * np.pi * (hours - 3) / 24) + hours / 1000), 6: np.full(len(hours), 2), 7: (hours == 30) * 4}
    rows = [(days(int(h // 24)), int(h % 24), zone, int(n[h])) for zone, n in trips.items() for h in hours if n[h]] + [(as_of, 1, 5, 900), (DAY, 1, None, 3)]
    found = {r.pickup_zone: r for r in zones.zone_seasonality(spark.createDataFrame(rows, "date date, hour int, pickup_zone int, trip_count long"), as_of).collect()}
    waves = lambda at, periods: np.column_stack([f(2 * np.pi * at / p) for p in periods for f in (np.sin, np.cos)])
    design = np.column_stack([np.ones(len(hours)), hours, waves(hours, zones.DAY_HOURS), waves(hours, zones.WEEK_HOURS)])
    assert sorted(found) == [5, 6, 7]
    for zone, n in trips.items():
        weights = np.linalg.lstsq(design, n, rcond=None)[0]
        daily, weekly = waves(np.arange(24), zones.DAY_HOURS) @ weights[2:8], waves(np.arange(168), zones.WEEK_HOURS) @ weights[8:]
        r = found[zone]
        assert np.allclose([r.mean_trips, r.trend_per_week, r.daily_swing, r.weekly_swing], [n.mean(), weights[1] * 168, np.ptp(daily), np.ptp(weekly)], atol=1e-9)
        if zone == 6:
            assert r.explained_share is None
        else:
            assert r.busiest_hour == daily.argmax() and np.isclose(r.explained_share, 1 - ((n - design @ weights) ** 2).sum() / ((n - n.mean()) ** 2).sum())


def test_new_trips_renew_only_the_summaries_of_their_dates(spark, tmp_path):
    columns = ("target_total_amount", "trip_distance", "trip_duration_minutes", "speed_mph", "passenger_count", "pickup_hour")
    frame = lambda rows: spark.createDataFrame([(day, *[float(n)] * 6) for day, n in rows], "pickup_date date, " + ", ".join(f"{c} double" for c in columns))
    path = f"{tmp_path}/summaries"
    store_feature_summaries(frame([(DAY, 1), (days(1), 2)]), path)
    store_feature_summaries(frame([(days(1), 2), (days(1), 3)]), path)
    assert {(r.pickup_date, r.n) for r in spark.read.parquet(path).collect()} == {(DAY, 1), (days(1), 2)}
