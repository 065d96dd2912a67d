"""Rebuild every derived table from the raw inputs, in dependency order.

Each table is written as a new snapshot of the table store and becomes visible only
when complete, so readers never see a half-written table. A run stopped part-way
leaves the earlier snapshots current; running again rebuilds the same tables from
the same inputs. Loads read the prepared CSV files with declared schemas, exactly
as a separate loading step would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.operators.checks import require_none, verify_keyed_table
from gridcast.plans import energy as energy_plans
from gridcast.plans import weather as weather_plans
from gridcast.plans.features import features_daily
from gridcast.plans.pipeline import Pipeline
from gridcast.plans.reports import daily_model_input

TABLE_ORDER = (
    "calendar",
    "date_definitions",
    "energy",
    "weather",
    "avg_consumption",
    "daily_model_input",
    "features_daily",
)


def rebuild_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all tables of ``data_dir``'s store; one row per table with its row count."""
    p = Pipeline(spark, data_dir)
    store = p.store
    store.replace_csv("weather_file", p.prepared_weather)
    store.replace_csv("energy_file", p.prepared_energy)
    store.replace("date_definitions", p.calendar)
    calendar = store.read("date_definitions")
    verify_keyed_table(calendar, ("date",), None, "date_definitions")
    store.replace("calendar", calendar.select("date"))
    verify_keyed_table(store.read("calendar"), ("date",), calendar, "calendar")

    prepared_energy = store.read_csv("energy_file", energy_plans.PREPARED_ENERGY_SCHEMA)
    store.replace("energy", energy_plans.load_energy_rows(prepared_energy, p.period))
    energy = store.read("energy")
    verify_keyed_table(energy, ("household_id", "date"), calendar, "energy")

    prepared_weather = store.read_csv("weather_file", weather_plans.PREPARED_WEATHER_SCHEMA)
    weather_rows = weather_plans.load_weather_rows(prepared_weather, p.period)
    store.replace("weather", weather_rows)
    weather = store.read("weather")
    verify_keyed_table(weather, ("date",), calendar, "weather")

    store.replace("avg_consumption", energy_plans.daily_mean(energy))
    daily = store.read("avg_consumption")
    verify_keyed_table(daily, ("date",), calendar, "avg_consumption")

    store.replace("daily_model_input", daily_model_input(daily, weather, calendar))
    model_input = store.read("daily_model_input")
    verify_keyed_table(model_input, ("date",), calendar, "daily_model_input")

    store.replace("features_daily", features_daily(model_input))
    features = store.read("features_daily")
    verify_keyed_table(features, ("date",), calendar, "features_daily")
    require_none(features.where(F.col("y_next").isNull()), "features_daily completeness")

    counts = [(name, store.read(name).count()) for name in TABLE_ORDER]
    return spark.createDataFrame(counts, "table_name string, row_count long")
