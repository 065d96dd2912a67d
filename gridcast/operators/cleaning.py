"""Row cleaning: blank rows, range deletion, neighbour repairs and incomplete rows."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_blank_rows(df: DataFrame) -> DataFrame:
    """Drop rows in which every field is missing; NaN counts as missing."""
    return df.na.drop(how="all")


def delete_outside_range(df: DataFrame, column: str, start: dt.date, end: dt.date) -> DataFrame:
    """Delete rows whose ``column`` lies before ``start`` or after ``end``.

    As with a SQL ``DELETE``, a row whose predicate is NULL (a NULL date) is kept.
    """
    outside = (F.col(column) < F.lit(start)) | (F.col(column) > F.lit(end))
    return df.where(~F.coalesce(outside, F.lit(False)))


def repair_from_neighbours(df: DataFrame, column: str, day: dt.date, date_column: str = "date") -> DataFrame:
    """Set ``column`` on ``day`` to the mean of its non-NULL values on the day before
    and the day after, whether or not it was NULL; NULL if neither neighbour has a
    value. No other cell changes, and nothing happens when ``day`` is absent.

    The neighbour mean is an uncorrelated scalar subquery over two rows of a table
    keyed by day.
    """
    neighbours = (day - dt.timedelta(days=1), day + dt.timedelta(days=1))
    mean = df.where(F.col(date_column).isin(*neighbours)).select(F.avg(column)).scalar()
    return df.withColumn(column, F.when(F.col(date_column) == F.lit(day), mean).otherwise(F.col(column)))


def fill_gaps_from_neighbours(df: DataFrame, columns: Sequence[str], date_column: str = "date") -> DataFrame:
    """Fill every NULL of ``columns`` with the mean of the same measure's non-NULL values
    on the calendar day before and after (absent days count as NULL). Only original
    values are used. Adds ``filled_cells``, the number of cells filled per row.

    The neighbours are found with two equi-joins on shifted days, not with lag/lead,
    which would jump over missing days. The table has one row per day, so the joins
    are bounded by the number of days.
    """
    prev = df.select(
        F.date_add(F.col(date_column), 1).alias(date_column), *[F.col(c).alias(f"__prev_{c}") for c in columns]
    )
    nxt = df.select(
        F.date_sub(F.col(date_column), 1).alias(date_column), *[F.col(c).alias(f"__next_{c}") for c in columns]
    )
    joined = df.join(prev, date_column, "left").join(nxt, date_column, "left")
    filled = []
    flags = []
    for c in columns:
        p, n = F.col(f"__prev_{c}"), F.col(f"__next_{c}")
        mean = F.when(p.isNotNull() & n.isNotNull(), (p + n) / 2).otherwise(F.coalesce(p, n))
        was_null = F.col(c).isNull()
        filled.append(F.when(was_null, mean).otherwise(F.col(c)).alias(c))
        flags.append(F.when(was_null & mean.isNotNull(), 1).otherwise(0))
    others = [c for c in df.columns if c not in columns]
    total = flags[0]
    for f in flags[1:]:
        total = total + f
    out = joined.select(*[F.col(c) for c in others], *filled, total.cast("int").alias("filled_cells"))
    return out.select(*df.columns, "filled_cells")


def drop_incomplete_rows(df: DataFrame) -> DataFrame:
    """Drop rows with any NULL or NaN value."""
    return df.na.drop(how="any")


def incomplete_rows(df: DataFrame) -> DataFrame:
    """The rows that ``drop_incomplete_rows`` drops."""
    missing = [F.col(c).isNull() | (F.isnan(c) if kind in ("float", "double") else F.lit(False)) for c, kind in df.dtypes]
    return df.where(reduce(or_, missing))
