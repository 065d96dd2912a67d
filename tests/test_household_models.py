"""Household series, segments and linear forecasts against worked-out results and brute force."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridcast.operators.least_squares import summarise
from gridcast.operators.series import MODEL_FEATURES
from gridcast.plans import panel_linear
from gridcast.plans.features import household_daily_features
from gridcast.plans.modelling import with_splits
from gridcast.plans.pipeline import Pipeline

ENERGY = "household_id string, date date, kwhr double"
MAY = [dt.date(2012, 5, d) for d in range(1, 32)]


@pytest.fixture(scope="module")
def panel(spark, data_root):
    """The pipeline and its household features with target days, in memory of the session."""
    p = Pipeline(spark, f"{data_root.rstrip('/')}/sf0.001")
    return p, household_daily_features(p.energy, p.weather, p.calendar, with_target_date=True).cache()


def fitted(train, test):
    """Minimum-norm least squares on standardised features, as one machine would fit it."""
    def matrix(rows):
        return np.array([[r[f] for f in MODEL_FEATURES] for r in rows])

    x, y = matrix(train), np.array([r.y_next - r.consumption for r in train])
    scale = np.where(x.std(axis=0) > 0, x.std(axis=0), 1)
    weights = np.linalg.pinv((x - x.mean(axis=0)) / scale, rcond=1e-6) @ (y - y.mean())
    return (matrix(test) - x.mean(axis=0)) / scale @ weights + y.mean() + np.array([r.consumption for r in test])


def test_panel_forecast_equals_one_machine_fit(panel):
    _, features = panel
    split = with_splits(features, ("household_id",))
    rows = split.orderBy("household_id", "date").collect()
    test = [r for r in rows if r.split == "test"]
    found = panel_linear.panel_linear_forecast(split).orderBy("household_id", "date").collect()
    assert [(r.household_id, r.date) for r in found] == [(r.household_id, r.date) for r in test]
    assert np.allclose([r.predicted for r in found], fitted([r for r in rows if r.split in ("fit", "validation")], test), atol=1e-7)


def test_ranges_reach_the_right_error(panel):
    _, features = panel
    split = with_splits(features, ("household_id",))
    rows = split.where("split <> 'warmup'").collect()
    later = [r for r in rows if r.split != "fit"]
    errors = {}
    for r, p in zip(later, fitted([r for r in rows if r.split == "fit"], later), strict=True):
        if r.split == "validation":
            errors.setdefault(r.household_id, []).append(abs(r.y_next - p))
    for r in panel_linear.panel_forecast_ranges(split).collect():
        own = sorted(errors.get(r.household_id, []))
        k = -(-9 * (len(own) + 1) // 10)
        if k > len(own):
            assert r.lower is None and r.upper is None
        else:
            assert r.upper - r.predicted == pytest.approx(own[k - 1], abs=1e-6)


def test_backtest_learns_from_earlier_months_only(panel):
    _, features = panel
    rows = panel_linear.without_warmup(features)
    found = {(r.year, r.month): r for r in panel_linear.panel_monthly_backtest(rows).collect()}
    assert min(found) == (2013, 1) and len(found) == 14
    every = rows.collect()
    for month in ((2013, 1), (2013, 8)):
        first = dt.date(*month, 1)
        train = [r for r in every if r.target_date < first]
        test = [r for r in every if (r.target_date.year, r.target_date.month) == month]
        error = np.abs(fitted(train, test) - [r.y_next for r in test]).mean()
        assert (found[month].train_rows, found[month].test_rows) == (len(train), len(test))
        assert found[month].model_mae == pytest.approx(error, abs=1e-7)
    shortened = panel_linear.panel_monthly_backtest(rows.where("target_date < '2013-03-01'")).collect()
    assert {(r.year, r.month): r.model_mae for r in shortened} == {m: pytest.approx(found[m].model_mae) for m in found if m < (2013, 3)}


def test_backtest_without_training_rows_is_persistence(panel):
    _, features = panel
    first = panel_linear.panel_monthly_backtest(features.where("target_date >= '2013-06-01'")).orderBy("year", "month").first()
    assert first.train_rows == 0 and first.model_mae == first.baseline_mae


def test_summaries_with_constant_and_few_rows(spark):
    rows = spark.createDataFrame([(0, 5.0, 1.0, 2.0), (0, 5.0, 2.0, 4.0), (0, 5.0, 3.0, 6.0), (1, 1.0, 1.0, 8.0)], "p int, a double, b double, y double")
    found = summarise(rows.repartition(3), ["a", "b"], "y", "p")
    model = found[0].solve()
    assert model.intercept == pytest.approx(0, abs=1e-12) and model.coefficients == pytest.approx([0, 2])
    alone = found[1].solve()
    assert alone.intercept == pytest.approx(8) and not alone.coefficients.any()
    assert summarise(rows.where(F.lit(False)), ["a", "b"], "y", "p") == {}
