import datetime as dt

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from gridcast.operators.regression import (
    MLPConfig,
    MLPTrainer,
    _gradients,
    fit_linear_min_norm,
    forward,
    init_weights,
)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = init_weights((4, 5, 3, 1), seed=1)
    x = rng.normal(size=(6, 4))
    y = rng.normal(size=6)
    _, grads = _gradients(weights, x, y)
    eps = 1e-6
    for k in (0, 1, 4):
        idx = tuple(0 for _ in weights[k].shape)
        plus = [w.copy() for w in weights]
        minus = [w.copy() for w in weights]
        plus[k][idx] += eps
        minus[k][idx] -= eps
        numeric = (np.mean((forward(plus, x) - y) ** 2) - np.mean((forward(minus, x) - y) ** 2)) / (2 * eps)
        assert grads[k][idx] == pytest.approx(numeric, rel=1e-4, abs=1e-8)


def test_linear_min_norm_with_collinear_features(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(200, 3))
    x = np.hstack([x, (x[:, 0] - x[:, 1])[:, None]])  # exactly collinear fourth column
    y = 1.5 + x[:, 0] * 2 - x[:, 2] + rng.normal(scale=0.01, size=200)
    df = spark.createDataFrame([(row.tolist(), float(t)) for row, t in zip(x, y)], "features array<double>, y_delta double")
    model = fit_linear_min_norm(df.repartition(4), 4)
    xc = np.hstack([np.ones((200, 1)), x])
    expected = np.linalg.lstsq(xc, y, rcond=None)[0]
    assert model.intercept == pytest.approx(expected[0], abs=1e-6)
    assert np.allclose(model.coefficients, expected[1:], atol=1e-6)


def _series_matrix(spark, n=400, seed=7):
    rng = np.random.default_rng(seed)
    days = [dt.date(2012, 1, 1) + dt.timedelta(days=i) for i in range(n)]
    level = 10 + 3 * np.sin(2 * np.pi * np.arange(n) / 7) + rng.normal(scale=0.1, size=n)
    rows = []
    for i in range(8, n - 1):
        feats = [float(v) for v in (level[i], level[i - 1], level[i - 7], np.sin(2 * np.pi * i / 7), np.cos(2 * np.pi * i / 7))]
        rows.append((days[i], feats, float(level[i + 1] - level[i]), float(level[i + 1]), float(level[i])))
    df = spark.createDataFrame(rows, "date date, raw array<double>, y_delta double, y_next double, consumption double")
    arr = np.array([r[1] for r in rows])
    mean, sd = arr.mean(axis=0), arr.std(axis=0)
    scaled = F.array(*[(F.col("raw")[i] - float(mean[i])) / float(sd[i]) for i in range(5)])
    return df.withColumn("features", scaled), len(rows)


def test_network_beats_persistence_on_a_weekly_cycle(spark):
    df, n = _series_matrix(spark)
    ordered = df.withColumn("pos", F.row_number().over(Window.orderBy("date")) - 1)
    fit = ordered.where(F.col("pos") < int(n * 0.7)).withColumn("shard", F.lit(0))
    val = ordered.where((F.col("pos") >= int(n * 0.7)) & (F.col("pos") < int(n * 0.85)))
    test = ordered.where(F.col("pos") >= int(n * 0.85))
    cfg = MLPConfig(layers=(5, 16, 8, 1), max_epochs=60)
    result = MLPTrainer(cfg).fit(fit, val, 1)
    assert sum(1 for h in result.history if h[4]) == 1
    lrs = [h[3] for h in result.history]
    assert all(a >= b for a, b in zip(lrs, lrs[1:])) and min(lrs) >= 1e-5
    pdf = test.toPandas()
    pred = pdf["consumption"] + forward(result.weights, np.stack(pdf["features"].to_numpy()))
    model_mae = np.mean(np.abs(pdf["y_next"] - pred))
    persistence_mae = np.mean(np.abs(pdf["y_next"] - pdf["consumption"]))
    assert model_mae < persistence_mae
    again = MLPTrainer(cfg).fit(fit, val, 1)
    assert all(np.array_equal(a, b) for a, b in zip(result.weights, again.weights))


def test_shards_train_alike_in_any_partitioning(spark):
    df, n = _series_matrix(spark)
    fit = df.withColumn("shard", F.pmod(F.hash("date"), F.lit(3)))
    cfg = MLPConfig(layers=(5, 8, 1), max_epochs=3, batch_size=16)
    one = MLPTrainer(cfg).fit(fit, df, 3)
    other = MLPTrainer(cfg).fit(fit.repartition(6), df, 3)
    assert all(np.allclose(a, b, atol=1e-12) for a, b in zip(one.weights, other.weights, strict=True))
