"""Runnable jobs over an input folder: each takes ``(spark, data_dir)`` and returns
its result as a DataFrame.

Jobs that publish a table (the prepared files, the energy, weather, daily-mean and
feature tables, quarantines) write it to the folder's table store first and return
the stored snapshot, so what a caller sees is what later jobs will read.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.config import Period
from gridcast.operators.checks import (
    IntegrityError,
    calendar_violations,
    key_violations,
    require_none,
    verify_keyed_table,
)
from gridcast.plans import energy as energy_plans
from gridcast.plans import features as feature_plans
from gridcast.plans import households as household_plans
from gridcast.plans import known_features, panel_linear, reading_changes
from gridcast.plans import reports as report_plans
from gridcast.plans import segments as segment_plans
from gridcast.plans import weather as weather_plans
from gridcast.plans.calendar import build_calendar
from gridcast.operators.regression import fit_linear_min_norm, residual_udf
from gridcast.plans import modelling
from gridcast.plans import updates as update_plans
from gridcast.sources.store import TableStore
from gridcast.plans.forecast import HISTORY_SCHEMA, Forecaster
from gridcast.plans.pipeline import Pipeline
from gridcast.sources.tables import table_path
from gridcast.streaming import updates as streaming
from gridcast.streaming.merged_table import MergedEnergy


# -- preparation -----------------------------------------------------------------
def prepare_energy_file_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the prepared energy CSV (header, no index) and return its rows."""
    p = Pipeline(spark, data_dir)
    p.store.replace_csv("energy_file", p.prepared_energy)
    return p.store.read_csv("energy_file", energy_plans.PREPARED_ENERGY_SCHEMA)


def prepare_weather_file_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the prepared weather CSV and return its rows; a bad day fails the job."""
    p = Pipeline(spark, data_dir)
    p.store.replace_csv("weather_file", p.prepared_weather)
    return p.store.read_csv("weather_file", weather_plans.PREPARED_WEATHER_SCHEMA)


# -- loading -----------------------------------------------------------------------
def load_energy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the typed energy table, write quarantined rows beside it, verify the
    stored table's key, calendar and id rules, and return it."""
    p = Pipeline(spark, data_dir)
    found = energy_plans.reading_keys(p.prepared_energy, p.period, p.household_tasks)
    keys = spark.read.schema(found.schema).parquet(p.store.replace("reading_keys", found, ("single",)))
    conflicts = keys.where("NOT single").select("household_id", "date")
    p.store.replace("energy_quarantine", energy_plans.quarantine_rows(p.classified, conflicts))
    p.store.replace("energy", keys.where("single").select("household_id", "date", "kwhr"))
    stored = p.store.read("energy")
    verify_keyed_table(stored, ("household_id", "date"), p.calendar, "energy")
    require_none(stored.where(energy_plans.bad_id(F.col("household_id"))), "energy id length")
    return stored


def load_weather_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the typed weather table with the cloud-cover repair, failing on a repeated
    or non-calendar day, and return it."""
    p = Pipeline(spark, data_dir)
    require_none(key_violations(p.weather, ("date",)), "weather key")
    p.store.replace("weather", p.weather)
    stored = p.store.read("weather")
    require_none(calendar_violations(stored, p.calendar), "weather calendar")
    return stored


def quarantine_bad_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every raw reading that does not reach the energy table."""
    p = Pipeline(spark, data_dir)
    p.store.replace("energy_quarantine", energy_plans.quarantine_rows(p.classified))
    return p.store.read("energy_quarantine")


def feed_quality_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return energy_plans.feed_quality(Pipeline(spark, data_dir).classified)


# -- integrity checks ----------------------------------------------------------------
def check_primary_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return energy_plans.primary_key_violations(Pipeline(spark, data_dir).classified)


def check_foreign_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Pipeline(spark, data_dir)
    return energy_plans.energy_calendar_violations(p.prepared_energy, p.calendar).unionByName(
        weather_plans.weather_calendar_violations(p.prepared_weather, p.calendar)
    )


def check_value_domain_job(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Pipeline(spark, data_dir)
    return energy_plans.id_length_violations(p.classified).unionByName(
        energy_plans.mean_magnitude_violations(p.energy)
    )


# -- daily series and reports ----------------------------------------------------------
def daily_mean_consumption_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the daily mean table after checking its key and calendar."""
    p = Pipeline(spark, data_dir)
    p.store.replace("avg_consumption", p.daily_mean)
    stored = p.store.read("avg_consumption")
    verify_keyed_table(stored, ("date",), p.calendar, "avg_consumption")
    return stored


def daily_model_input_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the model input under a stable name and return it."""
    p = Pipeline(spark, data_dir)
    p.store.replace("daily_model_input", p.model_input)
    return p.store.read("daily_model_input")


def monthly_consumption_temperature_job(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Pipeline(spark, data_dir)
    return report_plans.monthly_consumption_temperature(p.daily_mean, p.calendar, p.weather)


def consumption_extremes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Pipeline(spark, data_dir)
    return report_plans.consumption_extremes(p.daily_mean, p.weather, p.calendar)


def weekday_vs_weekend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Pipeline(spark, data_dir)
    return report_plans.weekday_vs_weekend(p.daily_mean, p.calendar)


def holiday_vs_regular_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Pipeline(spark, data_dir)
    return report_plans.holiday_vs_regular_days(p.daily_mean, p.calendar)


def consumption_by_temperature_band_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_plans.consumption_by_temperature_band(Pipeline(spark, data_dir).model_input)


def weather_correlations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_plans.weather_correlations(Pipeline(spark, data_dir).model_input)


def monthly_weather_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_plans.monthly_weather_summary(Pipeline(spark, data_dir).weather)


def impute_weather_gaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_plans.impute_weather_gaps(Pipeline(spark, data_dir).weather)


def model_input_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Pipeline(spark, data_dir)
    return report_plans.model_input_coverage(p.calendar, p.daily_mean, p.weather, p.model_input, p.features)


def daily_reading_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_plans.daily_reading_stats(Pipeline(spark, data_dir).energy)


def approx_daily_percentiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_plans.approx_daily_percentiles(Pipeline(spark, data_dir).energy)


# -- households -----------------------------------------------------------------------
def top_raw_row_households_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return household_plans.top_raw_row_households(Pipeline(spark, data_dir).meter_days)


def household_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return household_plans.household_coverage(Pipeline(spark, data_dir).energy)


def household_monthly_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return household_plans.household_monthly_profile(Pipeline(spark, data_dir).energy)


def household_weekday_weekend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Pipeline(spark, data_dir)
    return household_plans.household_weekday_weekend(p.energy, p.calendar)


def household_extremes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Pipeline(spark, data_dir)
    return household_plans.household_extremes(p.energy, p.weather, p.calendar)


def top_households_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return household_plans.top_households_by_month(Pipeline(spark, data_dir).energy)


def household_temperature_correlation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Pipeline(spark, data_dir)
    return household_plans.household_temperature_correlation(p.energy, p.weather)


def approx_households_per_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return household_plans.approx_households_per_day(Pipeline(spark, data_dir).classified)


def complete_household_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return household_plans.complete_household_series(Pipeline(spark, data_dir).energy)


def monthly_load_factor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return household_plans.monthly_load_factor(Pipeline(spark, data_dir).energy)


def weather_normalised_consumption_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consumption under the normal weather of the whole archive, beyond the analysed days too."""
    p = Pipeline(spark, data_dir)
    return household_plans.weather_normalised_consumption(p.energy, p.weather, p.weather_obs)


def household_anomaly_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reading_changes.household_anomaly_days(Pipeline(spark, data_dir).energy)


def household_level_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Pipeline(spark, data_dir)
    return reading_changes.household_level_changes(p.energy, p.weather)


def recover_stray_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Pipeline(spark, data_dir)
    return reading_changes.recover_stray_readings(p.prepared_energy, p.household_series, p.period, p.household_tasks)


def household_segments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the household profiles, which every round of the clustering reads, and segment them."""
    p = Pipeline(spark, data_dir)
    p.store.replace("household_profiles", segment_plans.household_profiles(p.energy, p.weather, p.calendar))
    return segment_plans.segment_households(p.store.read("household_profiles"))


# -- features ---------------------------------------------------------------------------
def features_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the stored daily feature table after checking key and calendar."""
    p = Pipeline(spark, data_dir)
    p.store.replace("features_daily", p.features)
    stored = p.store.read("features_daily")
    verify_keyed_table(stored, ("date",), p.calendar, "features_daily")
    return stored


def features_daily_sql_variant_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_plans.features_daily_sql_variant(Pipeline(spark, data_dir).model_input)


def cascade_delete_features_job(spark: SparkSession, data_dir: str, cutoff: dt.date = dt.date(2013, 12, 31)) -> DataFrame:
    """Feature rows that survive deleting the calendar days after ``cutoff``."""
    p = Pipeline(spark, data_dir)
    shortened = build_calendar(spark, Period(start=p.period.start, end=cutoff))
    return feature_plans.cascade_delete_features(p.features, shortened)


def household_daily_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the household feature table."""
    p = Pipeline(spark, data_dir)
    p.store.replace("household_features", feature_plans.household_daily_features(p.household_series, p.weather, p.calendar))
    return p.store.read("household_features")


def point_in_time_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the household features as they were known on each day."""
    p = Pipeline(spark, data_dir)
    features = known_features.point_in_time_features(p.household_series, p.meter_updates, p.weather, p.calendar, p.period, p.household_tasks)
    p.store.replace("point_in_time_features", features)
    return p.store.read("point_in_time_features")


# -- model preparation ----------------------------------------------------------------
def _daily_split_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return modelling.with_splits(Pipeline(spark, data_dir).features)


def split_feature_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return modelling.split_feature_rows(Pipeline(spark, data_dir).features)


def scaler_statistics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return modelling.scaler_statistics(_daily_split_features(spark, data_dir))


def assemble_model_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    split = _daily_split_features(spark, data_dir)
    scaler = modelling.fit_scaler(split)
    return modelling.model_matrix(split, scaler).select("date", "split", "features", "y_next", "y_delta")


def persistence_baseline_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return modelling.persistence_baseline(_daily_split_features(spark, data_dir))


def _household_features(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Pipeline(spark, data_dir)
    return feature_plans.household_daily_features(p.household_series, p.weather, p.calendar)


def household_split_assignment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return modelling.split_feature_rows(_household_features(spark, data_dir), ("household_id",))


def household_persistence_baseline_job(spark: SparkSession, data_dir: str) -> DataFrame:
    split = modelling.with_splits(_household_features(spark, data_dir), ("household_id",))
    return modelling.household_persistence_baseline(split)


# -- forecasting ---------------------------------------------------------------------
def linear_residual_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares residual model on fit and validation rows, scored on test rows.

    The daily rows are stored first: each of the fit's steps would build them anew from the readings.
    """
    p = Pipeline(spark, data_dir)
    p.store.replace("daily_linear_rows", modelling.with_splits(feature_plans.features_daily(p.model_input, True)))
    split = p.store.read("daily_linear_rows")
    scaler = modelling.fit_scaler(split)
    matrix = modelling.model_matrix(split, scaler)
    model = fit_linear_min_norm(matrix.where(F.col("split").isin("fit", "validation")), len(scaler.names))
    return matrix.where(F.col("split") == "test").select(
        "date",
        "target_date",
        F.col("y_next").alias("actual"),
        F.col("consumption").alias("persistence"),
        (F.col("consumption") + model.predict_column(F.col("features"))).alias("predicted"),
    )


def forecast_next_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train (or reload) the daily forecaster, store forecasts, metrics and
    importances, and return the test-day forecasts."""
    f = Forecaster(spark, data_dir)
    model, _, matrix = f.trained()
    store = f.pipeline.store
    store.replace("daily_forecasts", f.forecasts(model, matrix))
    forecasts = store.read("daily_forecasts")
    store.replace("daily_forecast_metrics", modelling.evaluate_forecasts(forecasts))
    store.replace("daily_importance", f.importance(model, matrix))
    store.replace("daily_top_features", modelling.top_features(store.read("daily_importance")))
    return forecasts


def _daily_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Forecaster(spark, data_dir)
    model, _, matrix = f.trained()
    return f.forecasts(model, matrix)


def train_residual_mlp_job(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Forecaster(spark, data_dir)
    model, _, _ = f.trained()
    return spark.createDataFrame(model.history, HISTORY_SCHEMA)


def evaluate_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return modelling.evaluate_forecasts(_daily_forecasts(spark, data_dir))


def permutation_importance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Forecaster(spark, data_dir)
    model, _, matrix = f.trained()
    return f.importance(model, matrix)


def top_important_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return modelling.top_features(permutation_importance_job(spark, data_dir))


def forecast_vs_actual_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return modelling.forecast_vs_actual(_daily_forecasts(spark, data_dir))


def score_saved_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test rows with the stored model and scaler, without retraining."""
    f = Forecaster(spark, data_dir)
    if f.load() is None:
        f.trained()
    model, scaler = f.load()
    split = modelling.with_splits(f.feature_table())
    matrix = modelling.model_matrix(split, scaler)
    score = residual_udf(model.weights)
    return matrix.where(F.col("split") == "test").select(
        "date", (F.col("consumption") + score(F.col("features"))).alias("predicted")
    )


def _panel_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Forecaster(spark, data_dir, panel=True)
    model, _, matrix = f.trained()
    return f.forecasts(model, matrix)


def train_panel_forecaster_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train (or reload) one forecaster across households; store and return its test forecasts."""
    f = Forecaster(spark, data_dir, panel=True)
    model, _, matrix = f.trained()
    f.pipeline.store.replace("panel_forecasts", f.forecasts(model, matrix))
    forecasts = f.pipeline.store.read("panel_forecasts")
    f.pipeline.store.replace("panel_forecast_metrics", modelling.evaluate_forecasts(
        forecasts.withColumn("target_date", F.lit(None).cast("date"))))
    return forecasts


def household_forecast_accuracy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return modelling.household_forecast_accuracy(_panel_forecasts(spark, data_dir))


def panel_forecast_tomorrow_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the coming day of every household with the saved panel model; train one only if none exists."""
    f = Forecaster(spark, data_dir, panel=True)
    if f.load() is None:
        f.trained()
    return f.tomorrow()


def panel_permutation_importance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Forecaster(spark, data_dir, panel=True)
    model, _, matrix = f.trained()
    return f.importance(model, matrix)


def _panel_split(p: Pipeline) -> DataFrame:
    """The split household features, for fitting and for scoring.

    Each builds them anew from the readings: storing the features takes several times the
    room that a second shuffle of the readings does.
    """
    features = feature_plans.household_daily_features(p.household_series, p.weather, p.calendar)
    return modelling.with_splits(features, ("household_id",))


def panel_linear_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the linear forecasts of all households, with their overall errors beside them."""
    p = Pipeline(spark, data_dir)
    p.store.replace("panel_linear_forecasts", panel_linear.panel_linear_forecast(_panel_split(p)))
    forecasts = p.store.read("panel_linear_forecasts")
    p.store.replace("panel_linear_metrics", modelling.evaluate_forecasts(forecasts))
    return forecasts


def panel_forecast_ranges_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return forecasts with ranges, with the share of actual values inside them."""
    p = Pipeline(spark, data_dir)
    p.store.replace("panel_forecast_ranges", panel_linear.panel_forecast_ranges(_panel_split(p)))
    ranges = p.store.read("panel_forecast_ranges")
    inside = F.col("actual").between(F.col("lower"), F.col("upper")).cast("double")
    p.store.replace("panel_range_coverage", ranges.agg(F.count("lower").alias("ranges"), F.avg(inside).alias("share_inside")))
    return ranges


def _target_rows(p: Pipeline) -> DataFrame:
    """Household features with the day each row forecasts, built anew by every reader like the split ones."""
    features = feature_plans.household_daily_features(p.household_series, p.weather, p.calendar, with_target_date=True)
    return panel_linear.without_warmup(features)


def panel_monthly_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel_linear.panel_monthly_backtest(_target_rows(Pipeline(spark, data_dir)))


def bottom_up_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return both forecasts of the daily mean, with their mean absolute errors."""
    p = Pipeline(spark, data_dir)
    p.store.replace("top_down_forecasts", linear_residual_forecast_job(spark, data_dir))
    p.store.replace("bottom_up_forecasts", panel_linear.bottom_up_forecast(p.store.read("top_down_forecasts"), _target_rows(p)))
    forecasts = p.store.read("bottom_up_forecasts")
    p.store.replace("bottom_up_metrics", forecasts.agg(
        *[F.avg(F.abs(F.col("actual") - F.col(c))).alias(f"{c}_mae") for c in ("persistence", "top_down", "bottom_up")]))
    return forecasts


# -- update feed ------------------------------------------------------------------------
def validate_meter_updates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every distinct message; write the rejected ones to a quarantine table."""
    p = Pipeline(spark, data_dir)
    status = update_plans.message_status(p.meter_updates, p.period)
    p.store.replace("update_quarantine", status.where(F.col("status").isin("out_of_range", "bad_id")))
    return status.select("update_id", "household_id", "reading_date", "status")


def late_update_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return update_plans.late_update_summary(Pipeline(spark, data_dir).meter_updates)


def _merged_energy(spark: SparkSession, data_dir: str) -> MergedEnergy:
    """The merged table of this folder, brought up to date with the feed files not yet applied.

    Table and progress lie in one folder of the store, so a later call goes on where the
    last one stopped. New raw readings start a new one.
    """
    p = Pipeline(spark, data_dir)
    raw = json.dumps(p.store.files(table_path(data_dir, "meter_days")))
    root = f"{p.store.root}/merged-{hashlib.sha1(raw.encode()).hexdigest()[:12]}"
    table = MergedEnergy(TableStore(spark, root), p.period)
    # dealt like the messages that it is joined with
    energy = energy_plans.load_energy_rows(p.prepared_energy, p.period, p.household_tasks, ("household_id", "date"))
    streaming.run_update_stream(spark, data_dir, table, f"{root}/progress", energy=energy, file_glob=None)
    return table


def merge_meter_updates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the messages that are new in the feed to the stored energy table and return it."""
    return _merged_energy(spark, data_dir).energy().select("household_id", "date", "kwhr")


DEFAULT_AS_OF = dt.datetime(2013, 1, 1, tzinfo=dt.timezone.utc)


def energy_as_of_job(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The energy table as it stood once every message received by ``as_of`` was applied."""
    p = Pipeline(spark, data_dir)
    return update_plans.merged_energy(p.energy, p.meter_updates, p.period, as_of)


def daily_mean_revisions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Pipeline(spark, data_dir)
    after = energy_plans.daily_mean(update_plans.merged_energy(p.energy, p.meter_updates, p.period))
    return update_plans.daily_mean_revisions(p.daily_mean, after)


def stream_meter_updates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the feed as a stream and return the streamed energy table."""
    return _merged_energy(spark, data_dir).energy().select("household_id", "date", "kwhr")


def stream_daily_mean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the feed as a stream and return the incrementally kept daily means."""
    return _merged_energy(spark, data_dir).daily_means()


def stream_windowed_counts_watermark_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per reading day counted by a watermarked stream over the feed."""
    import uuid

    from gridcast.session import checkpoint_dir

    p = Pipeline(spark, data_dir)
    run = uuid.uuid4().hex[:12]
    out = f"{p.store.root}/streams/{run}/message_counts"
    checkpoint = f"{checkpoint_dir(spark).rstrip('/')}/gridcast-streams/{run}"
    return streaming.run_message_counts(streaming.read_update_table(spark, data_dir), out, checkpoint)


def incremental_features_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored feature table after the updates, rewriting only the rows
    whose windows see a changed daily mean."""
    p = Pipeline(spark, data_dir)
    p.store.replace("features_daily", p.features)
    after_mean = energy_plans.daily_mean(update_plans.merged_energy(p.energy, p.meter_updates, p.period))
    refreshed = feature_plans.refresh_features(
        p.store.read("features_daily"), p.daily_mean, after_mean, p.weather, p.calendar
    )
    p.store.replace("features_daily", refreshed)
    return p.store.read("features_daily")


def rebuild_all_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from gridcast.plans.rebuild import rebuild_all_tables

    return rebuild_all_tables(spark, data_dir)


__all__ = [name for name in dir() if name.endswith("_job")] + ["IntegrityError"]
