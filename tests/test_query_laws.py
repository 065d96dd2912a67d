"""Queries without reference SQL, checked against brute-force versions and their laws."""

import datetime as dt
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridcast import jobs
from gridcast.plans.pipeline import Pipeline


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root.rstrip('/')}/sf0.001"


def test_approx_households_per_day_within_bounds(spark, folder):
    p = Pipeline(spark, folder)
    approx = {r.date: r.approx_households for r in jobs.approx_households_per_day_job(spark, folder).collect()}
    rows = p.classified.where(
        F.col("date").isNotNull() & F.col("household_id").isNotNull()
        & (F.col("reason").isNull() | (F.col("reason") == "bad_id"))
    )
    exact = {r.date: r.n for r in rows.groupBy("date").agg(F.countDistinct("household_id").alias("n")).collect()}
    assert set(approx) == set(exact)
    for day, n in exact.items():
        tolerance = 1 if n < 20 else 0.05 * n
        assert abs(approx[day] - n) <= tolerance


def test_approx_percentiles_rank_condition(spark, folder):
    p = Pipeline(spark, folder)
    values = {}
    for r in p.energy.where(F.col("kwhr").isNotNull()).collect():
        values.setdefault(r.date, []).append(r.kwhr)
    got = {r.date: r for r in jobs.approx_daily_percentiles_job(spark, folder).collect()}
    assert set(got) == set(values)
    for day, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[day].readings == n
        for q, v in ((0.5, got[day].p50), (0.9, got[day].p90)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, "returned value is not a reading of the day"
            target = math.ceil(q * n)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_forecast_outputs_agree(spark, folder):
    forecasts = jobs.forecast_next_day_job(spark, folder)
    rows = {r.date: r for r in forecasts.collect()}
    assert rows and all(math.isfinite(r.predicted) for r in rows.values())
    assert all(r.target_date > r.date for r in rows.values())
    saved = {r.date: r.predicted for r in jobs.score_saved_model_job(spark, folder).collect()}
    assert set(saved) == set(rows)
    for day, pred in saved.items():
        assert pred == pytest.approx(rows[day].predicted, rel=1e-9)
    metrics = jobs.evaluate_forecast_job(spark, folder).first()
    mae = sum(abs(r.actual - r.predicted) for r in rows.values()) / len(rows)
    assert metrics.test_rows == len(rows) and metrics.model_mae == pytest.approx(mae)
    history = jobs.train_residual_mlp_job(spark, folder).collect()
    assert sum(1 for h in history if h.is_best) == 1 and len(history) <= 200
    importance = jobs.permutation_importance_job(spark, folder).collect()
    assert sorted(r.feature_index for r in importance) == list(range(23))
    top = jobs.top_important_features_job(spark, folder).collect()
    expected = sorted(importance, key=lambda r: (-r.importance, r.feature_index))[:10]
    assert [r.feature for r in sorted(top, key=lambda r: r.rank)] == [r.feature for r in expected]
    recent = jobs.forecast_vs_actual_job(spark, folder).collect()
    assert len(recent) == min(200, len(rows))


def test_linear_forecast_is_finite(spark, folder):
    rows = jobs.linear_residual_forecast_job(spark, folder).collect()
    assert rows and all(math.isfinite(r.predicted) for r in rows)


def test_rebuild_counts_match_queries(spark, folder):
    counts = {r.table_name: r.row_count for r in jobs.rebuild_all_tables_job(spark, folder).collect()}
    assert counts["energy"] == jobs.load_energy_job(spark, folder).count()
    assert counts["features_daily"] == jobs.features_daily_job(spark, folder).count()
    assert counts["calendar"] == counts["date_definitions"] == 789
    again = {r.table_name: r.row_count for r in jobs.rebuild_all_tables_job(spark, folder).collect()}
    assert again == counts


def test_panel_forecaster_rows_match_test_split(spark, folder):
    forecasts = jobs.train_panel_forecaster_job(spark, folder)
    splits = jobs.household_split_assignment_job(spark, folder).where(F.col("split") == "test")
    assert forecasts.count() == splits.count()
    accuracy = {r.household_id: r for r in jobs.household_forecast_accuracy_job(spark, folder).collect()}
    baseline = {r.household_id: r for r in jobs.household_persistence_baseline_job(spark, folder).collect()}
    assert set(accuracy) == set(baseline)
    for hh, row in accuracy.items():
        assert row.test_rows == baseline[hh].test_rows
        assert row.baseline_mae == pytest.approx(baseline[hh].mae)
