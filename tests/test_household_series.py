"""Household series: what is shuffled, stored and checked on the way to a model."""

import datetime as dt

import pytest

from gridcast import jobs
from gridcast.jobs import linear_residual_forecast_job
from gridcast.operators.cleaning import drop_incomplete_rows, incomplete_rows
from gridcast.plans import panel_linear
from gridcast.plans.energy import load_energy_rows
from gridcast.plans.features import household_daily_features
from gridcast.plans.pipeline import Pipeline


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def pipeline(spark, data_root):
    return Pipeline(spark, f"{data_root.rstrip('/')}/sf0.001")


def test_readings_are_shuffled_once_and_without_weather(pipeline):
    features = household_daily_features(pipeline.household_series, pipeline.weather, pipeline.calendar)
    shuffles = [line for line in plan(features).splitlines() if "Exchange hashpartitioning(household_id" in line]
    assert len(shuffles) == 1
    other = household_daily_features(pipeline.energy, pipeline.weather, pipeline.calendar)
    assert features.exceptAll(other).isEmpty() and other.exceptAll(features).isEmpty()


def test_incomplete_rows_are_found_without_a_shuffle(spark):
    rows = [("a", 1.0, dt.date(2012, 1, 1)), (None, 1.0, dt.date(2012, 1, 1)), ("c", float("nan"), dt.date(2012, 1, 1)),
            ("d", None, dt.date(2012, 1, 1)), ("e", 1.0, None), ("a", 1.0, dt.date(2012, 1, 1))]
    df = spark.createDataFrame(rows, "id string, x double, day date")
    found = incomplete_rows(df)
    assert "Exchange" not in plan(found)
    assert found.count() == 4 and drop_incomplete_rows(df).count() == 2 and drop_incomplete_rows(found).isEmpty()


def test_linear_forecast_reads_stored_days(pipeline):
    found = linear_residual_forecast_job(pipeline.spark, pipeline.data_dir)
    assert found.count() > 0
    assert not [file for file in found.inputFiles() if "meter_days" in file]


def test_readings_are_dealt_by_their_number(spark, tmp_path):
    """Their size says little, as they compress well; a task must not get more than it can hold."""
    rows = spark.range(4000).selectExpr("concat('HH', id % 50) AS household_id", "string(date_add(DATE '2012-01-01', int(id div 50))) AS reading_date", "1.0D AS kwh")
    rows.write.parquet(f"{tmp_path}/meter_days.parquet")
    few = Pipeline(spark, str(tmp_path))
    assert few.household_tasks == spark.sparkContext.defaultParallelism
    energy = load_energy_rows(few.prepared_energy, few.period, tasks=13)
    assert energy.rdd.getNumPartitions() == 13 and energy.count() == 4000


@pytest.mark.parametrize("name", ["bottom_up_forecast", "panel_forecast_ranges", "panel_linear_forecast", "panel_monthly_backtest"])
def test_linear_forecasts_store_no_household_features(pipeline, monkeypatch, name):
    """They take several times the room of the readings that they are built from."""
    class Reached(Exception):
        pass

    def reached(*frames):
        raise Reached(frames[-1])

    monkeypatch.setattr(panel_linear, name, reached)
    monkeypatch.setattr(jobs, "linear_residual_forecast_job", lambda spark, _: spark.range(1))
    with pytest.raises(Reached) as stopped:
        getattr(jobs, f"{name}_job")(pipeline.spark, pipeline.data_dir)
    assert any("meter_days" in file for file in stopped.value.args[0].inputFiles())
