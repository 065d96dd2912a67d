"""Feature tables: the canonical daily table, its SQL variant and the household panel.

The daily table is one series of at most one row per calendar day, so its
windows run in one ordered partition of bounded size. The household panel
partitions the same windows by household; each household has at most one row per
day, so no window partition grows with the number of households.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.config import WEATHER_MEASURES
from gridcast.operators.checks import keep_calendar_days
from gridcast.operators.cleaning import drop_incomplete_rows
from gridcast.operators.series import (
    CYCLE_COLUMNS,
    FEATURE_TABLE_COLUMNS,
    SIGNAL_COLUMNS,
    cycle_columns,
    series_window,
    signal_columns,
)


def feature_rows(
    base: DataFrame, keys: Sequence[str] = (), with_target_date: bool = False
) -> DataFrame:
    """All feature columns for every row of ``base`` (before incomplete rows are dropped).

    ``base`` has ``keys``, ``date``, a double ``consumption``, the weather measures,
    ``dow`` and ``doy``. With ``with_target_date`` a ``target_date`` column holds the
    date of the next row of the series, the day a forecast made on this row is for.
    """
    extra = [F.lead("date", 1).over(series_window(keys)).alias("target_date")] if with_target_date else []
    return base.select(
        *keys,
        "date",
        *signal_columns(F.col("consumption"), keys),
        *WEATHER_MEASURES,
        *cycle_columns(F.col("dow"), F.col("doy")),
        *extra,
    )


def features_daily(model_input: DataFrame, with_target_date: bool = False) -> DataFrame:
    """The canonical 25-column daily feature table: complete rows only."""
    base = model_input.withColumn("consumption", F.col("consumption").cast("double"))
    rows = feature_rows(base, (), with_target_date)
    cols = list(FEATURE_TABLE_COLUMNS) + (["target_date"] if with_target_date else [])
    # Completeness is judged on the table's own columns; the target day of the last
    # kept row may lie beyond the data.
    return rows.na.drop(how="any", subset=list(FEATURE_TABLE_COLUMNS)).select(*cols)


def features_daily_sql_variant(model_input: DataFrame) -> DataFrame:
    """The 27-column variant: decimal window arithmetic compared as doubles, the weekend
    and holiday flags kept, only rows without a next-day value dropped, and its last
    four columns holding the 7-, 7-, 14- and 30-row rolling means under the cyclical
    names, exactly as that variant defines them."""
    value = F.col("consumption")
    signals = signal_columns(value, ())
    rows = model_input.select(
        "date", *signals, *WEATHER_MEASURES, "is_weekend", "is_holiday"
    )
    doubled = rows.select(
        "date",
        *[F.col(c).cast("double").alias(c) for c in SIGNAL_COLUMNS],
        *WEATHER_MEASURES,
        "is_weekend",
        "is_holiday",
    )
    return doubled.where(F.col("y_next").isNotNull()).select(
        "date",
        *SIGNAL_COLUMNS,
        *WEATHER_MEASURES,
        "is_weekend",
        "is_holiday",
        F.col("rm_7").alias(CYCLE_COLUMNS[0]),
        F.col("rm_7").alias(CYCLE_COLUMNS[1]),
        F.col("rm_14").alias(CYCLE_COLUMNS[2]),
        F.col("rm_30").alias(CYCLE_COLUMNS[3]),
    )


def day_columns(weather: DataFrame, calendar: DataFrame) -> DataFrame:
    """The features that all households share: one row per day with its weather and cycles."""
    return weather.join(calendar, "date").select("date", *WEATHER_MEASURES, *cycle_columns(F.col("dow"), F.col("doy")))


def household_rows(energy: DataFrame, weather: DataFrame, calendar: DataFrame) -> DataFrame:
    """All rows of every household's own series with their features and ``target_date``.

    Only the readings are shuffled by household and sorted for the windows. Weather and
    cycles, one row per day, join their results by broadcast.
    """
    keys = ("household_id",)
    days = day_columns(weather, calendar)
    series = energy.join(F.broadcast(days.select("date")), "date", "left_semi").select(
        "household_id", "date", F.col("kwhr").cast("double").alias("consumption")
    )
    signals = series.select(
        "household_id", "date", *signal_columns(F.col("consumption"), keys),
        F.lead("date", 1).over(series_window(keys)).alias("target_date"),
    )
    return signals.join(F.broadcast(days), "date").select("household_id", *FEATURE_TABLE_COLUMNS, "target_date")


def household_daily_features(
    energy: DataFrame, weather: DataFrame, calendar: DataFrame, with_target_date: bool = False
) -> DataFrame:
    """The 25 features for every household's own series, household_id first: complete rows only."""
    columns = ["household_id", *FEATURE_TABLE_COLUMNS, *(["target_date"] if with_target_date else [])]
    return drop_incomplete_rows(household_rows(energy, weather, calendar).select(*columns))


def cascade_delete_features(features: DataFrame, calendar: DataFrame) -> DataFrame:
    """Feature rows whose day is still in ``calendar``; nothing else changes."""
    return keep_calendar_days(features, calendar)


def refresh_features(
    stored: DataFrame, before_mean: DataFrame, after_mean: DataFrame, weather: DataFrame, calendar: DataFrame
) -> DataFrame:
    """The stored feature table refreshed for changed daily means.

    A changed day alters its own row, the 29 rows after it (the longest frame is 30
    rows) and the row before it (its next-day value). Those rows are recomputed from
    the new means; every other stored row is kept as stored. The daily series has at
    most one row per calendar day, so the marking window is small.
    """
    from pyspark.sql import Window

    from gridcast.plans.reports import daily_model_input

    after_input = daily_model_input(after_mean, weather, calendar)
    before_input = daily_model_input(before_mean, weather, calendar)
    changed = (
        before_input.select("date", F.col("consumption").alias("b"))
        .join(after_input.select("date", F.col("consumption").alias("a")), "date", "full_outer")
        .where(~F.col("a").eqNullSafe(F.col("b")))
        .select("date", F.lit(1).alias("changed"))
    )
    order = after_input.select("date").unionByName(
        changed.join(after_input.select("date"), "date", "left_anti").select("date")
    )
    marks = order.join(F.broadcast(changed), "date", "left").withColumn(
        "changed", F.coalesce(F.col("changed"), F.lit(0))
    )
    reach = Window.orderBy("date").rowsBetween(-29, 1)
    affected = marks.withColumn("hit", F.max("changed").over(reach)).where(F.col("hit") == 1).select("date")
    fresh = features_daily(after_input).join(F.broadcast(affected), "date", "left_semi")
    kept = stored.join(F.broadcast(affected), "date", "left_anti")
    return kept.unionByName(fresh.select(*stored.columns))
