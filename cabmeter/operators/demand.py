"""Demand pipeline: validated, deduplicated 2024 trips, hourly demand and zone features."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabmeter.functions.features import duration_minutes, smoothed_speed
from cabmeter.functions.rules import DEMAND_RULES, Rule

# Validity filter of the demand job; NULL fails.
DEMAND_FILTER = ("passenger_count > 0 AND trip_distance > 0.1 AND fare_amount > 0"
                 " AND tpep_pickup_datetime < tpep_dropoff_datetime")
DEDUP_KEYS = ["tpep_pickup_datetime", "PULocationID"]
# First date of the demand history.
HISTORY_START = dt.date(2024, 1, 1)
# Days before the as-of date that make the recent window (inclusive).
RECENT_DAYS = 7


def valid_demand_trips(raw: DataFrame) -> DataFrame:
    return raw.where(F.expr(DEMAND_FILTER))


def clean_demand_trips(raw: DataFrame) -> DataFrame:
    """Validate, keep the smallest trip_id per pickup second and zone, add duration and speed.

    ``row_number() == 1`` is planned as a window group limit: each task keeps its
    top row per key before the shuffle, so a crowded key is reduced map-side.
    """
    valid = valid_demand_trips(raw)
    w = Window.partitionBy(*DEDUP_KEYS).orderBy("trip_id")
    kept = valid.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
    return kept.withColumn("trip_duration_minutes", duration_minutes()).withColumn(
        "speed_mph", smoothed_speed())


def demand_quality_report(cleaned: DataFrame, rules: tuple[Rule, ...] = DEMAND_RULES) -> DataFrame:
    counts = cleaned.agg(F.count(F.lit(1)).alias("checked_rows"),
                         *[F.count_if(~r.passes()).alias(f"f{i}") for i, r in enumerate(rules)])
    rows = F.array(*[F.struct(F.lit(i).alias("pos"), F.lit(r.name).alias("rule"), F.col(f"f{i}").alias("failed_rows"))
                     for i, r in enumerate(rules)])
    return counts.select("checked_rows", F.explode(rows).alias("r")).orderBy("r.pos").select(
        F.col("r.rule").alias("rule"), "checked_rows", F.col("r.failed_rows").alias("failed_rows"),
        F.try_divide(F.col("checked_rows") - F.col("r.failed_rows"), F.col("checked_rows")).alias("pass_rate"))


def hourly_demand(cleaned: DataFrame) -> DataFrame:
    pickup = F.col("tpep_pickup_datetime")
    return cleaned.groupBy(F.to_date(pickup).alias("date"), F.hour(pickup).alias("hour"),
                           F.col("PULocationID").alias("pickup_zone")).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.avg("fare_amount").alias("avg_fare"),
        F.avg("trip_distance").alias("avg_distance"),
        F.avg("passenger_count").alias("avg_passengers"),
    )


def _date(value: dt.date | str | None) -> Column:
    return F.current_date() if value is None else F.lit(value).cast("date")


def zone_demand_features(hourly: DataFrame, as_of: dt.date | str | None = None,
                         run_time: dt.datetime | str | None = None) -> DataFrame:
    """Per zone: mean and sample stddev of hourly trips since 2024, and the recent-week peak and mean.

    The recent window is every date from ``as_of`` minus seven days on, with no
    upper bound; hours without trips are absent, not zero.
    """
    recent = F.col("date") >= F.date_sub(_date(as_of), RECENT_DAYS)
    n = F.col("trip_count")
    created = F.current_timestamp() if run_time is None else F.lit(run_time).cast("timestamp")
    return (hourly.where(F.col("date") >= F.lit(HISTORY_START))
            .groupBy("pickup_zone").agg(
                F.avg(n).alias("demand_mean"), F.stddev_samp(n).alias("demand_std"),
                F.max(F.when(recent, n)).alias("demand_last_7d_max"),
                F.avg(F.when(recent, n)).alias("demand_last_7d_avg"))
            .withColumn("created_at", created))


def _date_span(start: Column, stop: Column) -> Column:
    """Dates from start to stop inclusive; empty when start is after stop."""
    return F.when(start <= stop, F.sequence(start, stop))


def _exact(c: Column) -> Column:
    """Integer sums widened so products of running sums cannot overflow."""
    return c.cast("decimal(38,0)")


def demand_feature_backfill(hourly: DataFrame, first: dt.date | str, last: dt.date | str) -> DataFrame:
    """Zone features as of every date in [first, last], each from data up to that date only.

    Hourly rows are reduced to per-zone daily sufficient statistics (active
    hours, trips, squared trips, busiest hour). A running sum over each zone's
    active dates gives the history as of that date; an active date stands for
    every as-of date up to the zone's next active date. The same daily row also
    feeds the recent-week figures of the eight as-of dates whose window holds
    it. Both fan-outs are emitted by one explode and folded by one aggregate per
    (as-of date, zone), so the cost follows the output size: there is no
    product of dates and rows and no self-join.
    """
    first_d, last_d = F.lit(first).cast("date"), F.lit(last).cast("date")
    n = F.col("trip_count")
    daily = (hourly.where((F.col("date") >= F.lit(HISTORY_START)) & (F.col("date") <= last_d))
             .groupBy("pickup_zone", "date").agg(
                 F.count(F.lit(1)).alias("hours"), F.sum(n).alias("trips"), F.sum(n * n).alias("sq"),
                 F.max(n).alias("peak")))
    zone_order = Window.partitionBy("pickup_zone").orderBy("date")
    running = zone_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_history = daily.select(
        "pickup_zone", "date", "hours", "trips", "peak",
        F.sum("hours").over(running).alias("cum_hours"), F.sum("trips").over(running).alias("cum_trips"),
        F.sum("sq").over(running).alias("cum_sq"),
        F.lead("date").over(zone_order).alias("next_date"))
    hist_span = _date_span(F.greatest("date", first_d),
                           F.least(F.coalesce(F.date_sub("next_date", 1), last_d), last_d))
    recent_span = _date_span(F.greatest("date", first_d), F.least(F.date_add("date", RECENT_DAYS), last_d))

    def tagged(span: Column, history: bool) -> Column:
        return F.transform(F.coalesce(span, F.array().cast("array<date>")), lambda d: F.struct(
            d.alias("as_of"), F.lit(history).alias("history"),
            F.col("cum_hours").alias("cum_hours"), F.col("cum_trips").alias("cum_trips"),
            F.col("cum_sq").alias("cum_sq"), F.col("hours").alias("hours"), F.col("trips").alias("trips"),
            F.col("peak").alias("peak")))

    rows = with_history.select("pickup_zone", F.explode(F.concat(tagged(hist_span, True),
                                                                 tagged(recent_span, False))).alias("r"))
    is_hist = F.col("r.history")
    folded = rows.groupBy(F.col("r.as_of").alias("as_of"), "pickup_zone").agg(
        F.max(F.when(is_hist, F.col("r.cum_hours"))).alias("cum_hours"),
        F.max(F.when(is_hist, F.col("r.cum_trips"))).alias("cum_trips"),
        F.max(F.when(is_hist, F.col("r.cum_sq"))).alias("cum_sq"),
        F.max(F.when(~is_hist, F.col("r.peak"))).alias("demand_last_7d_max"),
        F.sum(F.when(~is_hist, F.col("r.trips"))).alias("recent_trips"),
        F.sum(F.when(~is_hist, F.col("r.hours"))).alias("recent_hours"))
    hours, trips, sq = F.col("cum_hours"), F.col("cum_trips"), F.col("cum_sq")
    var_num = _exact(hours) * _exact(sq) - _exact(trips) * _exact(trips)
    return folded.where(hours.isNotNull()).select(
        "as_of", "pickup_zone",
        (trips / hours).alias("demand_mean"),
        F.when(hours > 1, F.sqrt(var_num.cast("double") / (hours * (hours - 1)).cast("double")))
        .alias("demand_std"),
        "demand_last_7d_max",
        (F.col("recent_trips") / F.col("recent_hours")).alias("demand_last_7d_avg"))


def weekly_demand_profile(hourly: DataFrame) -> DataFrame:
    return hourly.groupBy("pickup_zone", F.dayofweek("date").alias("day_of_week"), "hour").agg(
        F.count(F.lit(1)).alias("active_hours"), F.avg("trip_count").alias("mean_trips"),
        F.max("trip_count").alias("max_trips"))


def pickup_collision_report(raw: DataFrame) -> DataFrame:
    """Per pickup zone: what deduplication by pickup second and zone removes.

    Copies of one record are first collapsed per (second, zone, trip_id) with a
    map-side partial count, then each (second, zone) key yields its removed
    copies of the kept (smallest) trip_id and its merged distinct trips.
    """
    # Each level is a partial-then-final aggregate, so copies of one record and
    # crowded (second, zone) keys are combined in every task before a shuffle.
    valid = valid_demand_trips(raw)
    per_trip = valid.groupBy(*DEDUP_KEYS, "trip_id").agg(F.count(F.lit(1)).alias("copies"))
    per_key = per_trip.groupBy(*DEDUP_KEYS).agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("trips"),
        F.min_by("copies", "trip_id").alias("kept_copies"))
    return (per_key.groupBy("PULocationID").agg(
        F.sum("rows").alias("input_rows"), F.count(F.lit(1)).alias("kept_rows"),
        F.sum(F.col("kept_copies") - 1).alias("removed_repeats"),
        F.sum(F.col("trips") - 1).alias("merged_trips"))
        .withColumn("removed_rows", F.col("input_rows") - F.col("kept_rows"))
        .where(F.col("removed_rows") > 0)
        .select("PULocationID", F.col("input_rows").cast("bigint"), F.col("kept_rows").cast("bigint"),
                F.col("removed_rows").cast("bigint"), F.col("removed_repeats").cast("bigint"),
                F.col("merged_trips").cast("bigint")))


class FeatureKeyError(ValueError):
    """The feature table key has repeated values; nothing is published."""


def key_check(features: DataFrame, keys: tuple[str, ...] = ("pickup_zone",)) -> DataFrame:
    """One row: rows with a NULL in their key and number of complete keys that occur more than once."""
    complete = F.array_position(F.array(*[F.col(k).isNull() for k in keys]), F.lit(True)) == 0
    per_key = features.groupBy(*keys).count()
    return per_key.agg(
        F.coalesce(F.sum(F.when(~complete, F.col("count"))), F.lit(0)).alias("null_keys"),
        F.count_if(complete & (F.col("count") > 1)).alias("repeated_keys"))


# Weeks of history behind a forecast, and how many weeks the mean over all weekdays counts for in it.
FORECAST_WEEKS = 4
POOLED_WEEKS = 2.0


def zone_demand_forecast(hourly: DataFrame, as_of: dt.date) -> DataFrame:
    """Expected trips per zone and hour of the week from ``as_of`` on, with the actual ones and those a week earlier.

    The forecast is the zone's mean for this weekday and hour over the last four weeks, drawn towards its mean for the
    hour over all weekdays. Hours without a row had no trips. A date without any row has no actual trips (NULL).
    """
    hourly = hourly.where(F.col("date") >= F.lit(HISTORY_START))
    ahead = F.datediff("date", F.lit(as_of))
    past = hourly.where((ahead < 0) & F.col("pickup_zone").isNotNull())
    n_days = max(1, min(7 * FORECAST_WEEKS, (as_of - HISTORY_START).days))
    n = F.col("trip_count")
    by_slot = (past.where(ahead >= -7 * FORECAST_WEEKS)
               .groupBy("pickup_zone", F.date_add(F.lit(as_of), F.pmod(ahead, F.lit(7))).alias("date"), "hour")
               .agg(F.sum(n).alias("weekday_trips"), F.sum(F.when(ahead >= -7, n)).alias("last_week")))
    week = F.sequence(F.lit(as_of), F.date_add(F.lit(as_of), 6))
    slots = (past.select("pickup_zone").distinct().withColumn("date", F.explode(week))
             .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23)))))
    coming = hourly.where(ahead.between(0, 6))
    actual = coming.where(F.col("pickup_zone").isNotNull()).select("pickup_zone", "date", "hour", n.alias("actual"))
    known = coming.select("date").distinct().withColumn("is_known", F.lit(True))
    weekday_trips = F.coalesce("weekday_trips", F.lit(0))
    hour_mean = F.sum(weekday_trips).over(Window.partitionBy("pickup_zone", "hour")) / n_days
    # The history may be too short to hold this weekday four times.
    weeks = F.floor((n_days + ahead) / 7).cast("double")
    weeks = F.least(weeks, F.lit(float(FORECAST_WEEKS)))
    return (slots.join(by_slot, ["pickup_zone", "date", "hour"], "left")
            .join(actual, ["pickup_zone", "date", "hour"], "left").join(known, "date", "left")
            .select("pickup_zone", "date", "hour",
                    F.when(F.col("is_known"), F.coalesce("actual", F.lit(0))).cast("bigint").alias("trip_count"),
                    F.coalesce("last_week", F.lit(0)).cast("bigint").alias("baseline_trips"),
                    ((weekday_trips + POOLED_WEEKS * hour_mean) / (weeks + POOLED_WEEKS)).alias("forecast_trips")))
