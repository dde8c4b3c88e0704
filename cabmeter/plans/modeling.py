"""Fitted fare model, its comparison with the fixed formula, and the registry history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabmeter.functions.model import fare_score, fare_terms
from cabmeter.operators import ab_test, change_points, distributions, error_causes, eta, evaluation, fitting, lasso, tips, versions
from cabmeter.operators.training import training_data
from cabmeter.plans.analytics import DEFAULT_CATALOG, DEFAULT_SCHEMA, REGISTRY_HISTORY, silver_trips, training_rows
from cabmeter.plans.layout import fresh_location
from cabmeter.plans.store import Location, exists, write_dynamic, write_overwrite

COEFFICIENTS = "ml_fitted_coefficients"
FITS = "ml_fit_history"
ENRICHED_FEATURES = "ml_enriched_features"
ENRICHED_COEFFICIENTS = "ml_enriched_coefficients"
TIP_MODEL = "high_tip_model"
SUMMARIES = "ml_feature_summaries"
POLYNOMIAL_COEFFICIENTS = "ml_polynomial_coefficients"
VERSIONS = "ml_model_versions"
ETA_ROUTES, ETA_HOURS, ETA_COEFFICIENTS = "ml_eta_routes", "ml_eta_hours", "ml_eta_coefficients"
# Periods that are compared where a caller names none: the month before the delivered quarter, and its second month.
BASE_PERIOD = (dt.date(2023, 12, 1), dt.date(2023, 12, 31))
CURRENT_PERIOD = (dt.date(2024, 2, 1), dt.date(2024, 2, 29))
FITTED_VERSION = "v2.0"


def fit_and_store(spark: SparkSession, train: DataFrame, location: str, run_time=None):
    """Fit the least-squares model, store its coefficients with the run time, return model and scores."""
    model, scored = fitting.fit_fare_model(train)
    write_overwrite(fitting.coefficients(spark, model, run_time), Location(location).table(COEFFICIENTS))
    return model, scored


def fare_model_fit(spark: SparkSession, data_dir: str, run_time=None) -> DataFrame:
    _, scored = fit_and_store(spark, training_rows(spark, data_dir), fresh_location(spark, "fare_model_fit"), run_time)
    return fitting.fit_summary(scored)


def fitted_model_coefficients(spark: SparkSession, data_dir: str, run_time=None) -> DataFrame:
    """Fit the least-squares model and return its coefficients as stored with the run time."""
    location = fresh_location(spark, "fitted_model_coefficients")
    fit_and_store(spark, training_rows(spark, data_dir), location, run_time)
    return spark.read.parquet(Location(location).table(COEFFICIENTS))


def model_comparison(spark: SparkSession, data_dir: str, run_time=None) -> DataFrame:
    """Fixed-weight and fitted model on the same held-out rows: rows, rmse, mae, R squared, bias."""
    train = training_rows(spark, data_dir).persist()
    _, scored = fit_and_store(spark, train, fresh_location(spark, "model_comparison"), run_time)
    test = scored.where(~F.col("is_training"))
    fixed = evaluation.comparison_row(
        evaluation.held_out(train).withColumn("score", fare_score()), evaluation.MODEL_TYPE, "score")
    fitted = evaluation.comparison_row(test, fitting.FITTED_MODEL_TYPE, "fitted_total_amount")
    return fixed.unionByName(fitted)


def register_versions(spark: SparkSession, history_path: str, entries: DataFrame) -> None:
    """Append registry entries to the history table (entries are never rewritten)."""
    entries.write.mode("append").parquet(history_path)


def latest_versions(history: DataFrame) -> DataFrame:
    """Latest registered entry per model name; identical re-appended entries collapse."""
    distinct = history.dropDuplicates(["model_name", "model_version", "registered_at"])
    # Versions compare by their numbers, so v10.0 comes after v2.0.
    version = F.regexp_extract_all("model_version", F.lit(r"(\d+)")).cast("array<int>")
    w = Window.partitionBy("model_name").orderBy(F.col("registered_at").desc(), version.desc())
    return distinct.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def model_version_history(spark: SparkSession, data_dir: str, run_time: dt.datetime | str | None = None) -> DataFrame:
    """Register the fixed-weight model (v1.0) and the fitted model (v2.0); return the latest per name."""
    loc = Location(fresh_location(spark, "model_version_history"))
    train = training_rows(spark, data_dir).persist()
    fixed_metrics = evaluation.model_evaluation(train, run_time)
    fixed = evaluation.model_registry(fixed_metrics, DEFAULT_CATALOG, DEFAULT_SCHEMA, run_time)
    _, scored = fit_and_store(spark, train, loc.root, run_time)
    summary = fitting.fit_metrics(scored)
    stamp = F.current_timestamp() if run_time is None else F.lit(run_time).cast("timestamp")
    fitted = summary.select(
        F.lit(evaluation.MODEL_NAME).alias("model_name"), F.lit(FITTED_VERSION).alias("model_version"),
        "model_type", F.lit("candidate").alias("model_status"),
        F.lit(DEFAULT_CATALOG).alias("catalog"), F.lit(DEFAULT_SCHEMA).alias("schema"),
        "rmse", "mae", "correlation",
        F.lit("Least-squares fare model fitted on the training side").alias("description"),
        stamp.alias("training_timestamp"), stamp.alias("registered_at"))
    register_versions(spark, loc.table(REGISTRY_HISTORY), fixed)
    register_versions(spark, loc.table(REGISTRY_HISTORY), fitted)
    return latest_versions(spark.read.parquet(loc.table(REGISTRY_HISTORY)))


def add_fits(spark: SparkSession, training: DataFrame, path: str, run_time=None) -> DataFrame:
    """Fit after each delivery that the history at ``path`` lacks, add these fits to it, and return the whole history."""
    fits = fitting.successive_fits(training)
    if exists(spark, path):
        known = {row.source_file for row in spark.read.parquet(path).select("source_file").distinct().collect()}
        fits = [fit for fit in fits if fit[0] not in known]
    (spark.createDataFrame(fits, fitting.FIT_SCHEMA).withColumn("fitted_at", evaluation.run_timestamp(run_time))
     .coalesce(1).write.mode("append").parquet(path))
    return spark.read.parquet(path)


def fitted_model_drift(spark: SparkSession, data_dir: str, run_time=None) -> DataFrame:
    """Coefficients and held-out error of the fare model after each delivered file, beside those of the fit before."""
    path = Location(fresh_location(spark, "fitted_model_drift")).table(FITS)
    training = training_data(silver_trips(spark, data_dir), further=("source_file",))
    return add_fits(spark, training, path, run_time).drop("fitted_at")


def enriched_fare_model(spark: SparkSession, data_dir: str, run_time=None) -> DataFrame:
    """Compare the fare model with one that also knows interactions, busy zones and the route's recent fares.

    The features are stored once per training row; both fits and the comparison read them from there.
    """
    loc = Location(fresh_location(spark, "enriched_fare_model"))
    write_overwrite(fitting.enriched_features(silver_trips(spark, data_dir)), loc.table(ENRICHED_FEATURES))
    features = spark.read.parquet(loc.table(ENRICHED_FEATURES))
    fits = fitting.base_and_enriched_fit(features)
    terms = [(kind, term, float(value)) for kind, fit in fits.items() for term, value in fit.items()]
    write_overwrite(spark.createDataFrame(terms, "model_type string, term string, coefficient double")
                    .withColumn("fitted_at", evaluation.run_timestamp(run_time)), loc.table(ENRICHED_COEFFICIENTS))
    return fitting.compare_fits(features, fits)


def high_tip_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn which trips tip high, store the model, and score every held-out trip with it."""
    rows = tips.tip_rows(silver_trips(spark, data_dir))
    model = tips.fit_tip_model(rows)
    path = Location(fresh_location(spark, "high_tip_model")).table(TIP_MODEL)
    model.write().save(path)
    return tips.tip_likelihoods(model, rows)


def model_error_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments of dates between which the fare formula's mean error shifted lastingly; one small row per date is compared."""
    by_date = evaluation.model_metrics_by_date(training_rows(spark, data_dir)).select("pickup_date", "rows", "mae")
    return spark.createDataFrame(change_points.segment_rows([tuple(row) for row in by_date.collect()]), change_points.SEGMENT_SCHEMA)


def store_feature_summaries(training: DataFrame, path: str) -> None:
    """Write the daily summaries of the dates in ``training``, which must hold all rows of these; other dates stay."""
    write_dynamic(distributions.daily_summaries(training), path)


def period_feature_drift(spark: SparkSession, data_dir: str, base: tuple[dt.date, dt.date] = BASE_PERIOD,
                         current: tuple[dt.date, dt.date] = CURRENT_PERIOD) -> DataFrame:
    """Store the daily summaries of every model feature, and compare two periods by them alone."""
    path = Location(fresh_location(spark, "period_feature_drift")).table(SUMMARIES)
    store_feature_summaries(training_rows(spark, data_dir), path)
    return distributions.compare_periods(spark.read.schema(distributions.SUMMARY_SCHEMA).parquet(path), base, current)


def fare_model_ab_test(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """The fixed fare formula (A) against its least-squares refit (B) on the held-out trips."""
    training = training_rows(spark, data_dir)
    weights, terms = fitting.base_fit(training), fare_terms()
    refitted = sum((F.lit(float(w)) * terms[name] for name, w in weights.items()), F.lit(0.0))
    return ab_test.compare_models(evaluation.held_out(training), fare_score(), refitted, seed=seed)


def polynomial_fare_model(spark: SparkSession, data_dir: str, run_time=None) -> DataFrame:
    """Choose polynomial terms by cross-validation, store the fitted model with the run time, and return it."""
    weights, penalty, rmse = lasso.chosen_fit(lasso.term_products(training_rows(spark, data_dir)))
    rows = [(term, float(weight), penalty, rmse) for term, weight in zip(lasso.polynomial_terms(), weights, strict=True)]
    path = Location(fresh_location(spark, "polynomial_fare_model")).table(POLYNOMIAL_COEFFICIENTS)
    write_overwrite(spark.createDataFrame(rows, "term string, coefficient double, penalty double, test_rmse double")
                    .withColumn("fitted_at", evaluation.run_timestamp(run_time)).coalesce(1), path)
    return spark.read.parquet(path).drop("fitted_at")


def model_as_of_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a version after each delivered file, store all with their validity, and score each trip with the one of its day."""
    path = Location(fresh_location(spark, "model_as_of_scores")).table(VERSIONS)
    training = training_data(silver_trips(spark, data_dir), further=("source_file",))
    fits = spark.createDataFrame(fitting.successive_fits(training), fitting.FIT_SCHEMA)
    write_overwrite(versions.model_versions(fits).coalesce(1), path)
    return versions.score_as_of(training, spark.read.parquet(path))


def fare_error_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combinations of trip properties on which the fixed fare formula is far off, over all held-out trips."""
    error = F.abs(fare_score() - F.col("target_total_amount"))
    return error_causes.error_causes(evaluation.held_out(training_rows(spark, data_dir)), error)


def store_eta_model(spark: SparkSession, training: DataFrame, location: Location) -> None:
    """Learn trip durations and write the model's three small tables, from which any later trip can be scored."""
    for name, keys in ((ETA_ROUTES, eta.ROUTE), (ETA_HOURS, eta.HOUR)):
        write_overwrite(eta.duration_sums(training, keys), location.table(name))
    routes, hours = (spark.read.parquet(location.table(name)) for name in (ETA_ROUTES, ETA_HOURS))
    coefficients = spark.createDataFrame(eta.fit_durations(training, routes, hours), eta.COEFFICIENT_SCHEMA)
    write_overwrite(coefficients.coalesce(1), location.table(ETA_COEFFICIENTS))


def score_eta(spark: SparkSession, trips: DataFrame, location: Location) -> DataFrame:
    """Predicted duration of each trip under the model stored at ``location``."""
    routes, hours, coefficients = (spark.read.parquet(location.table(name)) for name in (ETA_ROUTES, ETA_HOURS, ETA_COEFFICIENTS))
    return eta.predicted_durations(trips, routes, hours, {row.term: row.coefficient for row in coefficients.collect()})


def trip_eta_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn how long trips take from what is known at pickup, store the model, and score every held-out trip with it."""
    location, training = Location(fresh_location(spark, "trip_eta_model")), training_rows(spark, data_dir)
    store_eta_model(spark, training, location)
    return score_eta(spark, evaluation.held_out(training), location)
