"""One linear forecaster across all households: test days, months in time order, ranges, and the city's mean.

All jobs here fit the next-day residual by least squares on the 23 standardised features,
every row weighing the same. They differ in the rows that a model may learn from.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.operators.least_squares import Summary, summarise
from gridcast.operators.regression import LinearModel
from gridcast.operators.series import MODEL_FEATURES

#: Rows at the start of each series whose long windows are still filling.
WARMUP = 35
_NO_MODEL = LinearModel(0.0, np.zeros(len(MODEL_FEATURES)))


def fit_residual(summaries: list[Summary]) -> LinearModel:
    """The model of all rows behind ``summaries``; without rows the residual is 0."""
    return reduce(add, summaries).solve() if summaries else _NO_MODEL


def predicted(model: LinearModel) -> Column:
    """Tomorrow's consumption of a feature row: today's plus the fitted residual."""
    return F.col("consumption") + model.predict_column(F.array(*MODEL_FEATURES))


def _summarise(rows: DataFrame, part: Column) -> dict[int, Summary]:
    residual = (F.col("y_next") - F.col("consumption")).alias("residual")
    return summarise(rows.select(*MODEL_FEATURES, residual, part.alias("part")), list(MODEL_FEATURES), "residual", "part")


def panel_linear_forecast(split: DataFrame) -> DataFrame:
    """Forecasts of all households' 'test' rows, learnt from their 'fit' and 'validation' rows.

    ``split`` holds the household features with their split.
    """
    learnt = _summarise(split.where(F.col("split").isin("fit", "validation")), F.lit(0))
    return split.where("split = 'test'").select(
        "household_id", "date", F.col("y_next").alias("actual"), F.col("consumption").alias("persistence"),
        predicted(fit_residual(list(learnt.values()))).alias("predicted"),
    )


def panel_forecast_ranges(split: DataFrame, share: tuple[int, int] = (9, 10)) -> DataFrame:
    """Forecasts of the 'test' rows with a range that should hold the actual value ``share`` of the time.

    The model learns from 'fit' rows only, so that a household's 'validation' rows show its
    errors on days the model has not seen. With n of these, the range reaches as far as
    the k-th smallest error, k being ``share`` of n + 1 rounded up. Households with fewer
    errors than k have no range.
    """
    model = fit_residual(list(_summarise(split.where("split = 'fit'"), F.lit(0)).values()))
    scored = split.where("split IN ('validation', 'test')").select(
        "household_id", "date", "split", F.col("y_next").alias("actual"), predicted(model).alias("predicted")
    )
    household = Window.partitionBy("household_id")
    error = F.when(F.col("split") == "validation", F.abs(F.col("actual") - F.col("predicted")))
    # a household has one row a day at most, so its errors fit a task
    errors = F.sort_array(F.collect_list(error).over(household))
    held = scored.withColumn("errors", errors).where("split = 'test'")
    times, of = share
    k = F.floor(((F.size("errors") + 1) * times + of - 1) / of).cast("int")
    reach = F.get("errors", k - 1)
    return held.select(
        "household_id", "date", "actual", "predicted", (F.col("predicted") - reach).alias("lower"), (F.col("predicted") + reach).alias("upper")
    )


def without_warmup(features: DataFrame, rows: int = WARMUP) -> DataFrame:
    """Household features without the first ``rows`` of each household."""
    place = F.row_number().over(Window.partitionBy("household_id").orderBy("date"))
    return features.withColumn("place", place).where(F.col("place") > rows).drop("place")


def _month(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


def panel_monthly_backtest(rows: DataFrame, first_month: dt.date = dt.date(2013, 1, 1)) -> DataFrame:
    """Accuracy month by month, each month scored by a model that has seen earlier ones only.

    ``rows`` holds household features with ``target_date``, the day that a row forecasts;
    it is read twice. Summaries per month add up to the model of each later month, so
    the number of months does not multiply the work.
    """
    target = _month(F.col("target_date"))
    summaries = _summarise(rows, target)
    first = first_month.year * 12 + first_month.month - 1
    models = []
    for month in sorted(m for m in summaries if m >= first):
        earlier = [summaries[m] for m in sorted(summaries) if m < month]
        model = fit_residual(earlier)
        models.append((month, sum(s.n for s in earlier), float(model.intercept), [float(c) for c in model.coefficients]))
    # one row per month of the analysed period
    table = rows.sparkSession.createDataFrame(models, "month int, train_rows long, intercept double, coefficients array<double>")
    products = F.zip_with(F.array(*MODEL_FEATURES), "coefficients", lambda x, c: x * c)
    residual = F.col("intercept") + F.aggregate(products, F.lit(0.0), lambda total, x: total + x)
    change = F.col("y_next") - F.col("consumption")
    return (
        rows.withColumn("month", target).join(F.broadcast(table), "month").groupBy("month", "train_rows")
        .agg(F.count(F.lit(1)).alias("test_rows"), F.avg(F.abs(change)).alias("baseline_mae"), F.avg(F.abs(change - residual)).alias("model_mae"))
        .select(F.floor(F.col("month") / 12).cast("int").alias("year"), (F.col("month") % 12 + 1).alias("month"),
                "train_rows", "test_rows", "baseline_mae", "model_mae")
    )


def bottom_up_forecast(daily: DataFrame, rows: DataFrame) -> DataFrame:
    """The mean of all households' forecasts beside the forecast of the mean itself.

    ``daily`` holds the test days of the city's series: ``date, actual, persistence`` and
    ``predicted``. ``rows`` holds household features with ``target_date``. The household
    model learns from rows whose target day is the first test day or earlier.
    """
    start = daily.select(F.min("date")).first()[0]
    model = fit_residual(list(_summarise(rows.where(F.col("target_date") <= F.lit(start)), F.lit(0)).values()))
    change = rows.groupBy("date").agg(
        F.avg(predicted(model) - F.col("consumption")).alias("change"), F.count(F.lit(1)).alias("households")
    )
    return daily.join(change, "date", "left").select(
        "date", "actual", "persistence", F.col("predicted").alias("top_down"),
        (F.col("persistence") + F.col("change")).alias("bottom_up"), F.coalesce("households", F.lit(0).cast("long")).alias("households"),
    )
