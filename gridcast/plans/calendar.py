"""The generated calendar: one row per day with its parts and the bank-holiday flag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.config import DEFAULT_PERIOD, Period
from gridcast.functions.dates import date_parts
from gridcast.functions.holidays import BANK_HOLIDAY_OVERRIDES, bank_holidays


def date_spine(spark: SparkSession, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """One row per day of ``period.start..period.end``, both included; empty when reversed."""
    return spark.range(period.n_days).select(
        F.date_add(F.lit(period.start), F.col("id").cast("int")).alias("date")
    )


def build_calendar(
    spark: SparkSession,
    period: Period = DEFAULT_PERIOD,
    overrides=BANK_HOLIDAY_OVERRIDES,
) -> DataFrame:
    """The eight-column calendar: date, dow (Monday 0), day, month, year, doy,
    is_weekend and is_holiday (bank holidays of England and Wales, both 0/1).

    Its size is the number of days in the period, whatever the data volume, so it
    is safe to broadcast into joins with the fact tables.
    """
    days = date_spine(spark, period)
    if period.n_days == 0:
        holidays = days.limit(0)
    else:
        holidays = bank_holidays(spark, period.start.year, period.end.year, overrides).where(
            F.col("date").between(F.lit(period.start), F.lit(period.end))
        )
    flagged = holidays.select("date", F.lit(1).alias("is_holiday"))
    return (
        days.select("date", *date_parts(F.col("date")))
        .join(F.broadcast(flagged), "date", "left")
        .select(
            "date", "dow", "day", "month", "year", "doy", "is_weekend",
            F.coalesce(F.col("is_holiday"), F.lit(0)).alias("is_holiday"),
        )
    )


# Reference SQL (DuckDB dialect) for the default calendar: CTEs ending in
# ``calendar``. Other queries' reference SQL starts with these CTEs.
CALENDAR_CTES_SQL = """
cal_years AS (SELECT y::INTEGER AS y FROM range(2012, 2015) t(y)),
cal_easter_parts AS (
    SELECT y, y % 19 AS a, y // 100 AS b, y % 100 AS c FROM cal_years
),
cal_easter_h AS (
    SELECT y, a, b, c,
           (19 * a + b - b // 4 - (b - (b + 8) // 25 + 1) // 3 + 15) % 30 AS h
    FROM cal_easter_parts
),
cal_easter_l AS (
    SELECT y, a, h, (32 + 2 * (b % 4) + 2 * (c // 4) - h - (c % 4)) % 7 AS l FROM cal_easter_h
),
cal_easter AS (
    SELECT y, make_date(y, ((h + l - 7 * ((a + 11 * h + 22 * l) // 451) + 114) // 31)::INTEGER,
                        (((h + l - 7 * ((a + 11 * h + 22 * l) // 451) + 114) % 31) + 1)::INTEGER) AS easter
    FROM cal_easter_l
),
cal_rule_days AS (
    SELECT make_date(y, 1, 1) AS d FROM cal_years
    UNION ALL SELECT make_date(y, 1, 1) + ((7 - isodow(make_date(y, 1, 1))) % 7 + 1)::INTEGER
        FROM cal_years WHERE isodow(make_date(y, 1, 1)) >= 6
    UNION ALL SELECT easter - 2 FROM cal_easter
    UNION ALL SELECT easter FROM cal_easter
    UNION ALL SELECT easter + 1 FROM cal_easter
    UNION ALL SELECT make_date(y, 4, 30) + ((7 - isodow(make_date(y, 4, 30))) % 7 + 1)::INTEGER FROM cal_years
    UNION ALL SELECT make_date(y, 5, 24) + ((7 - isodow(make_date(y, 5, 24))) % 7 + 1)::INTEGER FROM cal_years
    UNION ALL SELECT make_date(y, 8, 24) + ((7 - isodow(make_date(y, 8, 24))) % 7 + 1)::INTEGER FROM cal_years
    UNION ALL SELECT make_date(y, 12, 25) FROM cal_years
    UNION ALL SELECT make_date(y, 12, 26) FROM cal_years
    UNION ALL SELECT make_date(y, 12, 27) FROM cal_years WHERE isodow(make_date(y, 12, 25)) >= 6
    UNION ALL SELECT make_date(y, 12, 28) FROM cal_years WHERE isodow(make_date(y, 12, 25)) IN (5, 6)
),
cal_holidays AS (
    SELECT DISTINCT d FROM (
        SELECT d FROM cal_rule_days WHERE d NOT IN (DATE '2012-05-28')
        UNION ALL SELECT DATE '2012-06-04' UNION ALL SELECT DATE '2012-06-05'
    ) WHERE d BETWEEN DATE '2012-01-01' AND DATE '2014-02-27'
),
calendar AS (
    SELECT g::DATE AS date,
           (isodow(g) - 1)::INTEGER AS dow,
           day(g)::INTEGER AS day,
           month(g)::INTEGER AS month,
           year(g)::INTEGER AS year,
           dayofyear(g)::INTEGER AS doy,
           CASE WHEN isodow(g) >= 6 THEN 1 ELSE 0 END AS is_weekend,
           CASE WHEN g::DATE IN (SELECT d FROM cal_holidays) THEN 1 ELSE 0 END AS is_holiday
    FROM generate_series(DATE '2012-01-01', DATE '2014-02-27', INTERVAL 1 DAY) t(g)
)
"""
