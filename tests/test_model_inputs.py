"""Checks, deletes, model matrices and forecast reports against results worked out by hand."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from gridcast.functions.numeric import cyclical
from gridcast.operators.checks import calendar_violations
from gridcast.plans import modelling
from gridcast.plans.features import cascade_delete_features

DAYS = [dt.date(2013, 1, 1) + dt.timedelta(days=i) for i in range(260)]


def test_days_outside_the_calendar_are_found_and_deleted(spark):
    calendar = spark.createDataFrame([(d,) for d in DAYS[:3]], "date date")
    rows = spark.createDataFrame([(DAYS[0], 1), (DAYS[4], 2), (DAYS[4], 3), (DAYS[2], 4), (None, 5)], "date date, x int")
    assert {(r.date, r.rows) for r in calendar_violations(rows, calendar).collect()} == {(DAYS[4], 2), (None, 1)}
    assert sorted(r.x for r in cascade_delete_features(rows, calendar).collect()) == [1, 4]


def test_cyclical_terms(spark):
    sine, cosine = cyclical(F.col("d"), 7.0)
    found = spark.createDataFrame([(0,), (6,)], "d int").orderBy("d").select(sine.alias("s"), cosine.alias("c")).collect()
    assert (found[0].s, found[0].c) == (0, 1)
    assert (found[1].s, found[1].c) == (pytest.approx(math.sin(12 * math.pi / 7)), pytest.approx(math.cos(12 * math.pi / 7)))


def split_rows(spark):
    rows = [(DAYS[0], None, "warmup", 90.0, 5.0, 1.0), (DAYS[1], 0, "fit", 1.0, 5.0, 3.0), (DAYS[2], 1, "fit", 2.0, 5.0, 2.0),
            (DAYS[3], 2, "validation", 3.0, 5.0, 4.0), (DAYS[4], 3, "test", 4.0, 7.0, 6.0), (DAYS[5], 4, "test", 6.0, 5.0, 3.0)]
    return spark.createDataFrame(rows, "date date, pos int, split string, consumption double, level double, y_next double")


def test_matrix_is_scaled_by_training_rows_only(spark):
    split = split_rows(spark)
    scaler = modelling.Scaler.from_frame(modelling.scaler_statistics(split, ("consumption", "level")))
    assert scaler.means == (2.0, 5.0) and scaler.scales == (pytest.approx(math.sqrt(2 / 3)), 1.0)
    matrix = modelling.model_matrix(split, scaler).orderBy("date").collect()
    assert [r.pos for r in matrix] == [0, 1, 2, 3, 4]
    assert [r.y_delta for r in matrix] == [2.0, 0.0, 1.0, 2.0, -3.0]
    assert matrix[3].features == [pytest.approx(2 / math.sqrt(2 / 3)), 2.0]


def test_persistence_is_scored_on_test_rows(spark):
    found = modelling.persistence_baseline(split_rows(spark)).first()
    assert (found.test_rows, found.mae) == (2, 2.5)
    assert found.r2 == pytest.approx(1 - (4 + 9) / (2 * 1.5**2))


def test_report_shows_the_latest_days_only(spark):
    rows = [(d, d + dt.timedelta(days=1), 10.0, 10.0 + (i >= 60)) for i, d in enumerate(DAYS)]
    forecasts = spark.createDataFrame(rows, "date date, target_date date, actual double, predicted double").repartition(3)
    found = modelling.forecast_vs_actual(forecasts).collect()
    assert sorted(r.date for r in found) == DAYS[60:] and {r.slice_mae for r in found} == {1.0}
    assert {r.slice_mae for r in modelling.forecast_vs_actual(forecasts, last_n=250).collect()} == {200 / 250}
