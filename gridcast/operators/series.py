"""Time-series operators over one daily series or many keyed series.

Every operator takes ``keys``: with ``keys=()`` the whole input is one series (the
city-wide daily mean, at most one row per calendar day); with
``keys=("household_id",)`` each household is its own series and the work is
spread over the cluster by household. Offsets and frames count rows, not days, as
the feature definitions require.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.config import WEATHER_MEASURES
from gridcast.functions.numeric import cyclical

SIGNAL_COLUMNS = (
    "consumption",
    "y_next",
    "lag_1",
    "lag_2",
    "lag_7",
    "rm_7",
    "rm_14",
    "rm_30",
    "rs_7",
    "rs_14",
    "delta_1",
)
CYCLE_COLUMNS = ("dow_sin", "dow_cos", "doy_sin", "doy_cos")
FEATURE_TABLE_COLUMNS = ("date",) + SIGNAL_COLUMNS + WEATHER_MEASURES + CYCLE_COLUMNS
# Model inputs: every feature-table column except the day and the target.
MODEL_FEATURES = tuple(c for c in FEATURE_TABLE_COLUMNS if c not in ("date", "y_next"))


def series_window(keys: Sequence[str], order: str = "date"):
    return Window.partitionBy(*keys).orderBy(order)


def signal_columns(value: Column, keys: Sequence[str], order: str = "date") -> list[Column]:
    """Next-day target, lags, rolling means and deviations and the first difference.

    All ten windows share one partitioning and ordering, so Spark evaluates them in
    a single sort of each series.
    """
    w = series_window(keys, order)

    def frame(n: int):
        return w.rowsBetween(1 - n, Window.currentRow)

    lag1 = F.lag(value, 1).over(w)
    return [
        value.alias("consumption"),
        F.lead(value, 1).over(w).alias("y_next"),
        lag1.alias("lag_1"),
        F.lag(value, 2).over(w).alias("lag_2"),
        F.lag(value, 7).over(w).alias("lag_7"),
        F.avg(value).over(frame(7)).alias("rm_7"),
        F.avg(value).over(frame(14)).alias("rm_14"),
        F.avg(value).over(frame(30)).alias("rm_30"),
        F.stddev_samp(value).over(frame(7)).alias("rs_7"),
        F.stddev_samp(value).over(frame(14)).alias("rs_14"),
        (value - lag1).alias("delta_1"),
    ]


def cycle_columns(dow: Column, doy: Column) -> list[Column]:
    """Sine and cosine of the weekday (period 7) and the day of year (period 365.25)."""
    dow_sin, dow_cos = cyclical(dow, 7.0)
    doy_sin, doy_cos = cyclical(doy, 365.25)
    return [dow_sin.alias("dow_sin"), dow_cos.alias("dow_cos"), doy_sin.alias("doy_sin"), doy_cos.alias("doy_cos")]


def positions(df: DataFrame, keys: Sequence[str] = (), order: str = "date") -> DataFrame:
    """Add ``__rn`` (0-based position in ``order``) and ``__n`` (rows of the series)."""
    w = series_window(keys, order)
    return df.withColumn("__rn", F.row_number().over(w) - 1).withColumn(
        "__n", F.count(F.lit(1)).over(Window.partitionBy(*keys))
    )


def _floor_times(count: Column, fraction: float) -> Column:
    """Exact floor(count * fraction) using decimal arithmetic."""
    return F.floor(count.cast("decimal(20,0)") * F.lit(Decimal(str(fraction)))).cast("long")


def assign_splits(
    df: DataFrame,
    keys: Sequence[str] = (),
    warmup: int = 35,
    train_fraction: float = 0.9,
    fit_fraction: float = 0.8,
    order: str = "date",
) -> DataFrame:
    """Label each row 'warmup', 'fit', 'validation' or 'test' by position in its series.

    The first ``warmup`` rows are warm-up only when the series has more rows than
    that. The other m rows get ``pos`` 0..m-1; with t = floor(train_fraction*m), rows
    with pos < floor(fit_fraction*t) are 'fit', the rest below t 'validation', and
    the remainder 'test'. Adds ``pos`` (NULL for warm-up) and ``split``.
    """
    ranked = positions(df, keys, order)
    skip = F.when(F.col("__n") > warmup, F.lit(warmup)).otherwise(F.lit(0))
    m = F.col("__n") - skip
    pos = F.col("__rn") - skip
    t = _floor_times(m, train_fraction)
    fit_end = _floor_times(t, fit_fraction)
    split = (
        F.when(pos < 0, "warmup").when(pos < fit_end, "fit").when(pos < t, "validation").otherwise("test")
    )
    return (
        ranked.withColumn("pos", F.when(pos >= 0, pos).cast("int"))
        .withColumn("split", split)
        .drop("__rn", "__n")
    )
