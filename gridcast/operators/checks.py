"""Integrity checks that replace a database's declared constraints.

Each check returns the violating rows as a DataFrame; ``require_none`` turns a
non-empty result into an error. Checks aggregate first and compare afterwards, so
the only shuffle is the aggregation's own, with map-side partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class IntegrityError(ValueError):
    """A stored table breaks a key, calendar or domain rule."""


def key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keys that occur more than once or contain a NULL, with their row counts."""
    any_null = F.lit(False)
    for k in key:
        any_null = any_null | F.col(k).isNull()
    return df.groupBy(*key).agg(F.count(F.lit(1)).alias("rows")).where(any_null | (F.col("rows") > 1))


def calendar_violations(df: DataFrame, calendar: DataFrame, column: str = "date") -> DataFrame:
    """Days of ``df`` (with their row counts) that are not days of ``calendar``.

    Rows are counted per day before the anti-join, so the join sees one row per day
    on both sides; the calendar holds one row per day of a bounded range and is
    broadcast.
    """
    per_day = df.groupBy(F.col(column).alias("date")).agg(F.count(F.lit(1)).alias("rows"))
    return per_day.join(F.broadcast(calendar.select("date")), "date", "left_anti")


def keep_calendar_days(df: DataFrame, calendar: DataFrame, column: str = "date") -> DataFrame:
    """Rows whose day still exists in ``calendar``, as a cascading delete leaves them."""
    return df.join(F.broadcast(calendar.select(F.col("date").alias(column))), column, "left_semi")


def require_none(violations: DataFrame, what: str) -> None:
    """Raise ``IntegrityError`` when ``violations`` has any row (reads at most one row)."""
    if not violations.isEmpty():
        sample = violations.limit(5).collect()
        raise IntegrityError(f"{what}: violations found, e.g. {sample}")


def verify_keyed_table(df: DataFrame, key: Sequence[str], calendar: DataFrame | None, what: str) -> None:
    """Require a unique non-NULL key and, when given, calendar membership of ``date``.

    All rules are counted in one job: rows are flagged against the broadcast
    calendar, grouped by key, and the groups summarised in a single global
    aggregate. Details are fetched only when a rule is broken.
    """
    rows = df.select(*key)
    if calendar is not None:
        known = F.broadcast(calendar.select("date", F.lit(True).alias("__known")))
        rows = rows.join(known, "date", "left")
    else:
        rows = rows.withColumn("__known", F.lit(True))
    any_null = F.lit(False)
    for k in key:
        any_null = any_null | F.col(k).isNull()
    per_key = rows.groupBy(*key).agg(
        F.count(F.lit(1)).alias("rows"), F.max(F.col("__known").isNull().cast("int")).alias("outside")
    )
    summary = per_key.agg(
        F.count(F.when(F.col("rows") > 1, 1)).alias("repeated"),
        F.count(F.when(any_null, 1)).alias("null_keys"),
        F.coalesce(F.sum("outside"), F.lit(0)).alias("outside"),
    ).first()
    if summary["repeated"] or summary["null_keys"]:
        require_none(key_violations(df, key), f"{what} key")
    if summary["outside"] and calendar is not None:
        require_none(calendar_violations(df, calendar), f"{what} calendar")
