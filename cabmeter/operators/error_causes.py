"""Combinations of trip properties on which a fare model fails."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PROPERTIES = (
    "time_of_day", "trip_category", "pickup_day_of_week", "peak_hour_flag", "payment_type", "RatecodeID", "passenger_count",
    "is_airport_pickup", "is_airport_dropoff", "PULocationID", "DOLocationID")
CAUSE_SCHEMA = "cause string, conditions int, rows bigint, mae double, error_share double"
MOST_CONDITIONS = 3
# A combination's key holds the number of each of its conditions in so many bits.
KEY_BITS = 20


def condition(name: str) -> Column:
    """The property with its value, as in ``payment_type=2``; NULL is a value."""
    return F.concat(F.lit(f"{name}="), F.coalesce(F.col(name).cast("string"), F.lit("NULL")))


def common(rows: DataFrame, keys: list[Column], least_rows: float) -> list[tuple]:
    """(key, rows, summed error) of each key that at least ``least_rows`` rows hold; NULL keys don't count."""
    sums = rows.select("error", F.explode(F.array(*keys)).alias("key")).where("key IS NOT NULL").groupBy("key")
    return [tuple(row) for row in sums.agg(F.count("*").alias("rows"), F.coalesce(F.sum("error"), F.lit(0.0)).alias("errors"))
            .where(F.col("rows") >= least_rows).collect()]


def error_causes(scored: DataFrame, error: Column, least_percent: int = 1, least_ratio: float = 1.5) -> DataFrame:
    """Sets of one to three conditions whose rows have at least ``least_ratio`` times the mean error of all rows.

    A set counts if at least ``least_percent`` percent of the rows meet it and no smaller set within it is a cause.

    Rare conditions can't be part of a common set, so a first pass finds the common ones and a second counts their
    combinations, summed before the shuffle. A row meets 231 sets at most, so no more than 23,100 can hold a hundredth
    of the rows each; only these reach the driver.
    """
    rows = scored.select(*PROPERTIES, error.cast("double").alias("error"))
    n, summed = rows.agg(F.count("*"), F.coalesce(F.sum("error"), F.lit(0.0))).first()
    least_rows, limit = n * least_percent / 100, least_ratio * summed / max(n, 1)
    is_cause = lambda found: found[2] / found[1] >= limit
    single = common(rows, [condition(name) for name in PROPERTIES], least_rows)
    causes = [((text,), count, errors) for text, count, errors in filter(is_cause, single)]
    rest = sorted(text for text, count, errors in single if not is_cause((text, count, errors)))
    if rest:
        numbers = F.create_map(*[F.lit(x) for number, text in enumerate(rest, 1) for x in (text, number)])
        numbered = rows.select("error", *[F.try_element_at(numbers, condition(name)).cast("long").alias(name) for name in PROPERTIES])
        keys = [sum((F.shiftleft(F.col(name), KEY_BITS * place) for place, name in enumerate(names)), F.lit(0))
                for size in range(2, MOST_CONDITIONS + 1) for names in combinations(PROPERTIES, size)]
        members = lambda key: tuple(rest[number - 1] for place in range(MOST_CONDITIONS) if (number := key >> KEY_BITS * place & (1 << KEY_BITS) - 1))
        joint = [(members(key), count, errors) for key, count, errors in filter(is_cause, common(numbered, keys, least_rows))]
        pairs = {texts for texts, _, _ in joint if len(texts) == 2}
        causes += [found for found in joint if len(found[0]) == 2 or not pairs.intersection(combinations(found[0], 2))]
    return scored.sparkSession.createDataFrame(
        [(" AND ".join(texts), len(texts), count, errors / count, errors / summed if summed else None) for texts, count, errors in causes], CAUSE_SCHEMA)
