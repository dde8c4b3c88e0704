"""Causes of fare errors against all combinations, and predicted trip durations against the route's mean."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from cabmeter.operators import evaluation
from cabmeter.operators.error_causes import PROPERTIES, error_causes
from cabmeter.plans import modeling
from cabmeter.plans.analytics import training_rows
from cabmeter.plans.store import Location


def all_causes(rows):
    """Every set of one to three conditions, tried one by one; ``rows`` end with their error."""
    n, total, found = len(rows), sum(row[-1] for row in rows), {}
    for size in (1, 2, 3):
        sums = {}
        for row in rows:
            for places in combinations(range(len(PROPERTIES)), size):
                count, errors = sums.get(key := tuple((p, row[p]) for p in places), (0, 0.0))
                sums[key] = count + 1, errors + row[-1]
        found |= {key: value for key, value in sums.items() if value[0] * 100 >= n and value[1] / value[0] >= 1.5 * total / n
                  and not any(part in found for k in range(1, size) for part in combinations(key, k))}
    text = lambda key: " AND ".join(f"{PROPERTIES[p]}={'NULL' if v is None else v}" for p, v in key)
    return {text(key): (len(key), count, pytest.approx(errors / count), pytest.approx(errors / total)) for key, (count, errors) in found.items()}


def test_causes_match_all_combinations(spark):
    rng = random.Random(1)
    rows = []
    for _ in range(600):
        row = [rng.choice(["a", "b", None]) for _ in range(5)] + [rng.choice("pq") for _ in range(5)] + [str(rng.randint(1, 150))]
        planted = 9 * (row[0] == "a" and row[5] == "p") + 12 * (row[1] is None and row[2] == "b" and row[6] == "q") + 9 * (row[3] == "a" and rng.random() < 0.3)
        rows.append((*row, float(planted + rng.randint(1, 3))))
    frame = spark.createDataFrame(rows, ", ".join(f"{name} string" for name in PROPERTIES) + ", off double")
    expected = all_causes(rows)
    assert {key.count(" AND ") for key in expected} >= {1, 2}
    assert {row.cause: tuple(row)[1:] for row in error_causes(frame, F.col("off")).collect()} == expected
    assert error_causes(frame.limit(0), F.col("off")).count() == 0


def test_durations_beat_the_routes_mean(spark, data_root):
    scored = modeling.trip_eta_model(spark, f"{data_root}/sf0.01")
    squares = lambda name: F.sqrt(F.avg((F.col(name) - F.col("actual_minutes")) ** 2))
    rows, route, predicted, least = scored.agg(F.count("predicted_minutes"), squares("route_minutes"), squares("predicted_minutes"), F.min("predicted_minutes")).first()
    assert rows == evaluation.held_out(training_rows(spark, f"{data_root}/sf0.01")).count()
    assert predicted < route and least >= 0


def test_durations_ignore_what_is_unknown_at_pickup(spark, data_root, tmp_path):
    training, location = training_rows(spark, f"{data_root}/odd"), Location(str(tmp_path))
    modeling.store_eta_model(spark, training, location)
    trips = evaluation.held_out(training)
    changed = trips.withColumns({name: F.col(name) * 3 for name in ("trip_duration_minutes", "trip_distance", "target_total_amount")})
    results = [sorted((r.trip_id, r.predicted_minutes) for r in modeling.score_eta(spark, x, location).collect()) for x in (trips, changed)]
    assert results[0] == results[1] and len(dict(results[0])) == len(set(results[0]))
    nowhere = trips.limit(1).withColumns({name: F.lit(None).cast("int") for name in ("PULocationID", "DOLocationID")})
    overall = training.where("is_training").agg(F.avg("trip_duration_minutes")).first()[0]
    assert modeling.score_eta(spark, nowhere, location).first().route_minutes == pytest.approx(overall)
