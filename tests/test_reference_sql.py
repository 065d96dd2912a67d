"""Every query with reference SQL gives the same rows as DuckDB over the same tables."""

import importlib

import pytest

from frames import compare, duck_views, rows_of_duck, rows_of_spark
from gridcast import jobs

REFERENCE = {
    "prepare_energy_file": "energy", "load_energy": "energy", "quarantine_bad_readings": "energy",
    "feed_quality_summary": "energy", "check_primary_key": "energy", "check_value_domain": "energy",
    "prepare_weather_file": "weather", "load_weather": "weather", "monthly_weather_summary": "weather",
    "impute_weather_gaps": "weather", "daily_mean_consumption": "reports",
    "check_foreign_key": "reports",
    "daily_reading_stats": "reports", "household_coverage": "households",
    "household_monthly_profile": "households", "household_weekday_weekend": "households",
    "top_households_by_month": "households",
    "household_temperature_correlation": "households", "top_raw_row_households": "households",
    "complete_household_series": "households", "monthly_load_factor": "households",
    "weather_normalised_consumption": "households",
    "household_anomaly_days": "reading_changes", "recover_stray_readings": "reading_changes",
    "validate_meter_updates": "updates", "late_update_summary": "updates", "merge_meter_updates": "updates",
    "energy_as_of": "updates", "daily_mean_revisions": "updates", "stream_meter_updates": "updates",
    "stream_daily_mean": "updates",
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root.rstrip('/')}/{request.param}"


@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_query_matches_reference_sql(spark, folder, name):
    import os

    if not os.path.exists(f"{folder}/meter_days.parquet"):
        pytest.skip(f"no input tables in {folder}")
    sql = getattr(importlib.import_module(f"gridcast.plans.{REFERENCE[name]}"), name.upper() + "_SQL")
    spark_cols, spark_rows = rows_of_spark(getattr(jobs, name + "_job")(spark, folder))
    duck_cols, duck_rows = rows_of_duck(duck_views(folder), sql)
    assert compare(spark_cols, spark_rows, duck_cols, duck_rows) == []
