"""Declared schemas and readers of the three input tables.

Inputs are read with the schema declared here, never inferred, so that a changed
file layout fails loudly instead of silently re-typing a column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from gridcast.config import WEATHER_MEASURES

METER_DAYS_SCHEMA = T.StructType(
    [
        T.StructField("household_id", T.StringType()),
        T.StructField("reading_date", T.StringType()),
        T.StructField("kwh", T.DoubleType()),
    ]
)

METER_UPDATES_SCHEMA = T.StructType(
    [
        T.StructField("update_id", T.LongType()),
        T.StructField("household_id", T.StringType()),
        T.StructField("reading_date", T.DateType()),
        T.StructField("kwh", T.DoubleType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

WEATHER_OBS_SCHEMA = T.StructType(
    [T.StructField("obs_date", T.LongType())]
    + [T.StructField(m, T.DoubleType()) for m in WEATHER_MEASURES]
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_meter_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw daily readings as exported by the meter head-end."""
    return spark.read.schema(METER_DAYS_SCHEMA).parquet(table_path(data_dir, "meter_days"))


def read_meter_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Later deliveries that correct, complete or withdraw readings."""
    return spark.read.schema(METER_UPDATES_SCHEMA).parquet(table_path(data_dir, "meter_updates"))


def read_weather_obs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The city's daily weather archive, days as YYYYMMDD integers."""
    return spark.read.schema(WEATHER_OBS_SCHEMA).parquet(table_path(data_dir, "weather_obs"))
