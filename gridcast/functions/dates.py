"""Date parsing and calendar parts.

Two parsers exist on purpose. Meter exports are parsed leniently: a value that is
not a real day in the accepted layouts becomes NULL and the row is dropped later.
The weather archive is parsed strictly: one bad day fails the job, because a
silently missing weather day would shift every later feature.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'YYYY-MM-DD', optionally followed by one space or 'T' and a valid 'HH:MM:SS'.
READING_DATE_LAYOUT = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"
)
MIDNIGHT = "00:00:00"


def reading_time(text: Column) -> Column:
    """Clock time of a reading-date text as 'HH:MM:SS' (midnight when absent)."""
    return F.when(F.length(text) > 10, F.substring(text, 12, 8)).otherwise(F.lit(MIDNIGHT))


def reading_day(text: Column) -> Column:
    """The calendar day of a reading-date text, or NULL when it is not a real day.

    Accepts only ``READING_DATE_LAYOUT``; anything else (empty, junk, other layouts,
    impossible days such as 2013-02-30) gives NULL. One anchored regex and a plain
    cast keep this cheap, since the optimizer may evaluate it in several filters.
    """
    return F.when(text.rlike(READING_DATE_LAYOUT), F.substring(text, 1, 10).try_cast("date"))


def strictly_between(day: Column, time: Column, after: dt.date | None, before: dt.date | None) -> Column:
    """Whether the timestamp (day, time) lies strictly after ``after`` and strictly
    before ``before`` midnight; a missing bound does not filter.

    The time of day is compared before it is dropped, so 10:00 on the ``after`` day
    is kept while midnight of that day is not.
    """
    keep = F.lit(True)
    if after is not None:
        keep = keep & ((day > F.lit(after)) | ((day == F.lit(after)) & (time > F.lit(MIDNIGHT))))
    if before is not None:
        keep = keep & (day < F.lit(before))
    return keep


def format_iso_date(day: Column) -> Column:
    """Format a date as 'YYYY-MM-DD' text."""
    return F.date_format(day, "yyyy-MM-dd")


def parse_compact_date(value: Column, what: str = "date") -> Column:
    """Parse a YYYYMMDD integer or text into a DATE, failing the job on a bad value.

    The failure is explicit rather than relying on ANSI mode, so it holds under any
    session setting.
    """
    text = value.cast("string")
    parsed = F.when(text.rlike(r"^[0-9]{8}\z"), F.try_to_date(text, "yyyyMMdd"))
    return F.when(
        value.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"unparseable {what} (expected YYYYMMDD): "), text)),
    ).otherwise(parsed)


def day_of_week(day: Column) -> Column:
    """Day of the week with Monday 0 and Sunday 6."""
    return F.weekday(day)


def weekend_flag(day: Column) -> Column:
    """1 on Saturday and Sunday, otherwise 0."""
    return (F.weekday(day) >= 5).cast("int")


def date_parts(day: Column) -> list[Column]:
    """The calendar attributes dow, day, month, year, doy and is_weekend."""
    return [
        day_of_week(day).alias("dow"),
        F.dayofmonth(day).alias("day"),
        F.month(day).alias("month"),
        F.year(day).alias("year"),
        F.dayofyear(day).alias("doy"),
        weekend_flag(day).alias("is_weekend"),
    ]
