"""Bank holidays of England and Wales as a small DataFrame.

The regular rules are expressed as column arithmetic per year: New Year's Day,
Good Friday, Easter Sunday and Easter Monday, the first and last Mondays of May,
the last Monday of August, Christmas Day and Boxing Day. A fixed holiday that falls
on a weekend keeps its own date and also gives a substitute weekday. Irregular
years (royal and national occasions) are applied from an override list that
callers can extend.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Published one-off changes to the bank holidays of England and Wales:
# (day, "add" or "remove"). A moved holiday is a removal plus an addition.
BANK_HOLIDAY_OVERRIDES = (
    (dt.date(1999, 12, 31), "add"),  # millennium
    (dt.date(2002, 5, 27), "remove"),  # spring holiday moved for the golden jubilee
    (dt.date(2002, 6, 3), "add"),
    (dt.date(2002, 6, 4), "add"),
    (dt.date(2011, 4, 29), "add"),  # royal wedding
    (dt.date(2012, 5, 28), "remove"),  # spring holiday moved for the diamond jubilee
    (dt.date(2012, 6, 4), "add"),
    (dt.date(2012, 6, 5), "add"),
    (dt.date(2020, 5, 4), "remove"),  # early May holiday moved to VE day
    (dt.date(2020, 5, 8), "add"),
    (dt.date(2022, 5, 30), "remove"),  # spring holiday moved for the platinum jubilee
    (dt.date(2022, 6, 2), "add"),
    (dt.date(2022, 6, 3), "add"),
    (dt.date(2022, 9, 19), "add"),  # state funeral
    (dt.date(2023, 5, 8), "add"),  # coronation
)


def _div(a: Column, b: int) -> Column:
    return F.floor(a / F.lit(b)).cast("int")


def easter_sunday(year: Column) -> Column:
    """Gregorian Easter Sunday of ``year`` (anonymous Gregorian algorithm)."""
    a = year % 19
    b = _div(year, 100)
    c = year % 100
    d = _div(b, 4)
    e = b % 4
    f = _div(b + 8, 25)
    g = _div(b - f + 1, 3)
    h = (a * 19 + b - d - g + 15) % 30
    i = _div(c, 4)
    k = c % 4
    el = (e * 2 + i * 2 - h - k + 32) % 7
    m = _div(a + h * 11 + el * 22, 451)
    month = _div(h + el - m * 7 + 114, 31)
    day = (h + el - m * 7 + 114) % 31 + 1
    return F.make_date(year, month, day)


def _monday_after(day: Column) -> Column:
    return F.next_day(day, "Mon")


def _rule_days(year: Column) -> Column:
    """Array of (name, day) structs of the regular rules for ``year``; NULL days are skipped later."""
    jan1 = F.make_date(year, F.lit(1), F.lit(1))
    easter = easter_sunday(year)
    dec25 = F.make_date(year, F.lit(12), F.lit(25))
    dec26 = F.make_date(year, F.lit(12), F.lit(26))
    dow25 = F.weekday(dec25)  # Monday 0 .. Sunday 6

    def item(name: str, day: Column) -> Column:
        return F.struct(F.lit(name).alias("name"), day.alias("date"))

    return F.array(
        item("New Year's Day", jan1),
        item("New Year's Day substitute", F.when(F.weekday(jan1) >= 5, _monday_after(jan1))),
        item("Good Friday", F.date_sub(easter, 2)),
        item("Easter Sunday", easter),
        item("Easter Monday", F.date_add(easter, 1)),
        item("Early May bank holiday", F.when(year >= 1978, _monday_after(F.make_date(year, F.lit(4), F.lit(30))))),
        item("Spring bank holiday", _monday_after(F.make_date(year, F.lit(5), F.lit(24)))),
        item("Summer bank holiday", _monday_after(F.make_date(year, F.lit(8), F.lit(24)))),
        item("Christmas Day", dec25),
        item("Boxing Day", dec26),
        # Christmas on Saturday: Monday 27 and Tuesday 28; on Sunday: Tuesday 27;
        # Boxing Day on Saturday: Monday 28.
        item("Christmas Day substitute", F.when(dow25 >= 5, F.make_date(year, F.lit(12), F.lit(27)))),
        item(
            "Boxing Day substitute",
            F.when((dow25 == 5) | (dow25 == 4), F.make_date(year, F.lit(12), F.lit(28))),
        ),
    )


def bank_holidays(
    spark: SparkSession,
    first_year: int,
    last_year: int,
    overrides: tuple[tuple[dt.date, str], ...] = BANK_HOLIDAY_OVERRIDES,
) -> DataFrame:
    """Distinct bank-holiday days (column ``date``) of ``first_year..last_year``.

    The result has at most a dozen rows per year.
    """
    years = spark.range(first_year, last_year + 1).select(F.col("id").cast("int").alias("year"))
    regular = (
        years.select(F.explode(_rule_days(F.col("year"))).alias("h"))
        .select(F.col("h.date").alias("date"))
        .where(F.col("date").isNotNull())
    )
    changes = spark.createDataFrame(
        [(d, action) for d, action in overrides if first_year <= d.year <= last_year] or [(None, None)],
        "date date, action string",
    ).where(F.col("date").isNotNull())
    removed = changes.where(F.col("action") == "remove").select("date")
    added = changes.where(F.col("action") == "add").select("date")
    return regular.join(F.broadcast(removed), "date", "left_anti").unionByName(added).distinct()
