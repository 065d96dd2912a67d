"""The daily pipeline as lazily built DataFrames over one input folder.

``Pipeline`` names each stage once (classified readings, energy, weather, calendar,
daily mean, model input, features) so that jobs compose them instead of repeating
plans. Nothing is computed until a job runs an action; stages that several actions
reuse are written to the table store rather than cached in executor memory.
"""

from __future__ import annotations

import hashlib
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from gridcast.config import DEFAULT_PERIOD, Period
from gridcast.plans import energy as energy_plans
from gridcast.plans import weather as weather_plans
from gridcast.plans.calendar import build_calendar
from gridcast.session import warehouse_dir
from gridcast.sources.store import TableStore
from gridcast.sources.tables import read_meter_days, read_meter_updates, read_weather_obs


def dataset_store(spark: SparkSession, data_dir: str) -> TableStore:
    """The table store of one input folder: a sub-folder of the warehouse named after it."""
    clean = data_dir.rstrip("/")
    slug = clean.rsplit("/", 1)[-1] + "-" + hashlib.sha1(clean.encode()).hexdigest()[:10]
    return TableStore(spark, f"{warehouse_dir(spark)}/{slug}")


class Pipeline:
    """Stages of the daily pipeline over the input tables in ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD):
        self.spark = spark
        self.data_dir = data_dir
        self.period = period

    @cached_property
    def store(self) -> TableStore:
        return dataset_store(self.spark, self.data_dir)

    # -- inputs ------------------------------------------------------------------
    @property
    def meter_days(self) -> DataFrame:
        return read_meter_days(self.spark, self.data_dir)

    @property
    def meter_updates(self) -> DataFrame:
        return read_meter_updates(self.spark, self.data_dir)

    @property
    def weather_obs(self) -> DataFrame:
        return read_weather_obs(self.spark, self.data_dir)

    # -- stages ------------------------------------------------------------------
    @cached_property
    def calendar(self) -> DataFrame:
        return build_calendar(self.spark, self.period)

    @cached_property
    def classified(self) -> DataFrame:
        return energy_plans.classify_readings(self.meter_days, self.period)

    @cached_property
    def prepared_energy(self) -> DataFrame:
        return energy_plans.prepared_energy_rows(self.meter_days, self.period)

    @cached_property
    def energy(self) -> DataFrame:
        """The energy table with all rows of a household in one partition."""
        return energy_plans.load_energy_rows(self.prepared_energy, self.period, self.household_tasks)

    @property
    def household_series(self) -> DataFrame:
        """The energy table, for windows over each household's series."""
        return self.energy

    @cached_property
    def household_tasks(self) -> int:
        """Tasks for work by household: enough for all cores, and none with too many readings for its memory."""
        return max(self.spark.sparkContext.defaultParallelism, self.meter_days.count() // energy_plans.ROWS_PER_TASK)

    @cached_property
    def prepared_weather(self) -> DataFrame:
        return weather_plans.prepared_weather_rows(self.weather_obs, self.period)

    @cached_property
    def weather(self) -> DataFrame:
        return weather_plans.load_weather_rows(self.prepared_weather, self.period)

    @cached_property
    def daily_mean(self) -> DataFrame:
        return energy_plans.daily_mean(self.energy)

    @cached_property
    def model_input(self) -> DataFrame:
        from gridcast.plans.reports import daily_model_input

        return daily_model_input(self.daily_mean, self.weather, self.calendar)

    @cached_property
    def features(self) -> DataFrame:
        from gridcast.plans.features import features_daily

        return features_daily(self.model_input)
