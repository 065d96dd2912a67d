"""Weather archive: preparation, typed loading with the cloud-cover repair, gap
filling and the monthly summary.

The archive has one row per day and does not grow with the meter data, so every
join with it broadcasts it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast.config import CLOUD_COVER_REPAIR_DAY, DEFAULT_PERIOD, WEATHER_MEASURES, Period
from gridcast.functions.dates import format_iso_date, parse_compact_date
from gridcast.operators.checks import calendar_violations
from gridcast.operators.cleaning import fill_gaps_from_neighbours, repair_from_neighbours

PREPARED_WEATHER_SCHEMA = T.StructType(
    [T.StructField("date", T.StringType())] + [T.StructField(m, T.DoubleType()) for m in WEATHER_MEASURES]
)


def prepared_weather_rows(weather_obs: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Rows of the prepared weather file: YYYYMMDD days as ISO text, kept strictly
    between the trim bounds; one bad day fails the job."""
    day = parse_compact_date(F.col("obs_date"), "obs_date")
    parsed = weather_obs.select(day.alias("day"), *WEATHER_MEASURES)
    kept = parsed.where((F.col("day") > F.lit(period.trim_after)) & (F.col("day") < F.lit(period.trim_before)))
    return kept.select(format_iso_date(F.col("day")).alias("date"), *WEATHER_MEASURES)


def weather_calendar_violations(prepared: DataFrame, calendar: DataFrame) -> DataFrame:
    days = prepared.select(F.to_date("date", "yyyy-MM-dd").alias("date"))
    return calendar_violations(days, calendar).select(F.lit("weather").alias("source"), "date", "rows")


def load_weather_rows(prepared: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """The typed weather table: dates in the analysed range, measures unchanged except
    cloud cover on the repair day, which becomes the mean of its neighbours."""
    typed = prepared.select(F.to_date("date", "yyyy-MM-dd").alias("date"), *WEATHER_MEASURES).where(
        F.col("date").between(F.lit(period.start), F.lit(period.end))
    )
    return repair_from_neighbours(typed, "cloud_cover", CLOUD_COVER_REPAIR_DAY)


def impute_weather_gaps(weather: DataFrame) -> DataFrame:
    """Every NULL measure filled from the same measure on the neighbouring calendar days."""
    return fill_gaps_from_neighbours(weather, WEATHER_MEASURES)


def monthly_weather_summary(weather: DataFrame) -> DataFrame:
    """Per (year, month): days, mean of mean_temp, extremes, precipitation and
    sunshine totals and the number of days with snow lying."""
    return (
        weather.groupBy(F.year("date").alias("year"), F.month("date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.avg("mean_temp").alias("avg_mean_temp"),
            F.min("min_temp").alias("min_temp"),
            F.max("max_temp").alias("max_temp"),
            F.sum("precipitation").alias("total_precipitation"),
            F.sum("sunshine").alias("sunshine_hours"),
            F.count(F.when(F.col("snow_depth") > 0, 1)).alias("snow_days"),
        )
    )


# Reference SQL (DuckDB dialect): the prepared and loaded weather tables.
WEATHER_CTES_SQL = """
wx_days AS (
    SELECT strptime(obs_date::VARCHAR, '%Y%m%d')::DATE AS date,
           cloud_cover, sunshine, global_radiation, max_temp, mean_temp, min_temp,
           precipitation, pressure, snow_depth
    FROM weather_obs
),
prepared_weather AS (
    SELECT * FROM wx_days WHERE date > DATE '2011-12-31' AND date < DATE '2014-02-28'
),
weather AS (
    SELECT date,
           CASE WHEN date = DATE '2012-03-02'
                THEN (SELECT avg(cloud_cover) FROM prepared_weather
                      WHERE date IN (DATE '2012-03-01', DATE '2012-03-03'))
                ELSE cloud_cover END AS cloud_cover,
           sunshine, global_radiation, max_temp, mean_temp, min_temp,
           precipitation, pressure, snow_depth
    FROM prepared_weather WHERE date BETWEEN DATE '2012-01-01' AND DATE '2014-02-27'
)
"""

PREPARE_WEATHER_FILE_SQL = "WITH " + WEATHER_CTES_SQL + """
SELECT strftime(date, '%Y-%m-%d') AS date, cloud_cover, sunshine, global_radiation, max_temp,
       mean_temp, min_temp, precipitation, pressure, snow_depth
FROM prepared_weather
"""

LOAD_WEATHER_SQL = "WITH " + WEATHER_CTES_SQL + " SELECT * FROM weather"

MONTHLY_WEATHER_SUMMARY_SQL = "WITH " + WEATHER_CTES_SQL + """
SELECT year(date)::INTEGER AS year, month(date)::INTEGER AS month, count(*)::BIGINT AS days,
       avg(mean_temp) AS avg_mean_temp, min(min_temp) AS min_temp, max(max_temp) AS max_temp,
       sum(precipitation) AS total_precipitation, sum(sunshine) AS sunshine_hours,
       count(*) FILTER (WHERE snow_depth > 0)::BIGINT AS snow_days
FROM weather GROUP BY ALL
"""

IMPUTE_WEATHER_GAPS_SQL = "WITH " + WEATHER_CTES_SQL + """,
filled AS (
    SELECT w.date,
""" + ",\n".join(
    f"""        CASE WHEN w.{m} IS NULL THEN
            CASE WHEN p.{m} IS NOT NULL AND n.{m} IS NOT NULL THEN (p.{m} + n.{m}) / 2
                 ELSE coalesce(p.{m}, n.{m}) END
            ELSE w.{m} END AS {m},
        CASE WHEN w.{m} IS NULL AND coalesce(p.{m}, n.{m}) IS NOT NULL THEN 1 ELSE 0 END AS f_{m}"""
    for m in WEATHER_MEASURES
) + """
    FROM weather w
    LEFT JOIN weather p ON p.date = w.date - 1
    LEFT JOIN weather n ON n.date = w.date + 1
)
SELECT date, """ + ", ".join(WEATHER_MEASURES) + ", (" + " + ".join(f"f_{m}" for m in WEATHER_MEASURES) + """)::INTEGER AS filled_cells
FROM filled
"""
