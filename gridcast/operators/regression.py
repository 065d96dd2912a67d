"""Regression models for the next-day residual, trained and applied on Spark.

Both models read a ``features`` array column and a ``y_delta`` label.

* ``fit_linear_min_norm`` solves least squares with an intercept by a tall-skinny QR
  factorisation: every task reduces its rows to a small triangular factor, the
  driver combines the factors and takes a truncated pseudo-inverse. Predictions are
  a plain column expression, so scoring stays inside whole-stage code generation.
* ``MLPTrainer`` trains a dense ReLU network (``23-64-32-1`` by default) with Adam on
  mean squared error, in ordered mini-batches without shuffling. Training is
  data-parallel: rows are split into a set number of shards, every epoch each shard
  streams its rows through one task, and an executor averages the resulting weights by
  row count (parameter averaging), so the driver handles one set of weights at any size.
  With one shard this is exactly sequential mini-batch training. Validation error is
  aggregated on Spark after every epoch and drives early stopping and learning-rate
  reduction.

Only weights and scalar metrics travel to the driver; rows never do.
"""

from __future__ import annotations

import io
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


# -- linear model ----------------------------------------------------------------------
@dataclass
class LinearModel:
    """y = intercept + sum(coefficients[i] * features[i])."""

    intercept: float
    coefficients: np.ndarray

    def predict_column(self, features: Column) -> Column:
        expr = F.lit(float(self.intercept))
        for i, b in enumerate(self.coefficients):
            if b != 0.0:
                expr = expr + features[i] * F.lit(float(b))
        return expr


def _qr_partials(n_features: int, means: np.ndarray, label_mean: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        r = np.zeros((0, n_features + 1))
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.stack(pdf["features"].to_numpy()) - means
            y = pdf["y_delta"].to_numpy(dtype=float)[:, None] - label_mean
            block = np.vstack([r, np.hstack([x, y])])
            r = np.linalg.qr(block, mode="r")
        if r.shape[0]:
            yield pd.DataFrame({"r": [r.ravel().tolist()], "rows": [r.shape[0]]})

    return run


def fit_linear_min_norm(
    df: DataFrame, n_features: int, rcond: float = 1e-9, features: str = "features", label: str = "y_delta"
) -> LinearModel:
    """Minimum-norm least-squares fit with intercept.

    Directions whose singular value of the centred design matrix is below ``rcond``
    times the largest get no weight, which resolves exactly collinear features.
    """
    data = df.select(F.col(features).alias("features"), F.col(label).alias("y_delta"))
    stats = data.agg(
        *[F.avg(F.col("features")[i]).alias(f"m{i}") for i in range(n_features)],
        F.avg("y_delta").alias("my"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    if stats is None or stats["n"] == 0:
        return LinearModel(0.0, np.zeros(n_features))
    means = np.array([stats[f"m{i}"] for i in range(n_features)], dtype=float)
    label_mean = float(stats["my"])
    parts = data.mapInPandas(_qr_partials(n_features, means, label_mean), "r array<double>, rows int").collect()
    stacked = np.vstack([np.array(p["r"]).reshape(-1, n_features + 1) for p in parts])
    r = np.linalg.qr(stacked, mode="r")
    r_xx = r[:n_features, :n_features]
    r_xy = r[:n_features, n_features]
    u, s, vt = np.linalg.svd(r_xx, full_matrices=False)
    keep = s > rcond * (s[0] if s.size else 0.0)
    inv = np.where(keep, 1.0 / np.where(keep, s, 1.0), 0.0)
    beta = vt.T @ (inv * (u.T @ r_xy))
    return LinearModel(float(label_mean - means @ beta), beta)


# -- dense network ---------------------------------------------------------------------
@dataclass
class MLPConfig:
    """Network shape and training schedule: batches of 32 in order, Adam at 1e-3, early
    stopping after 15 epochs without a better validation MAE, halving the rate after 7."""

    layers: tuple[int, ...] = (23, 64, 32, 1)
    max_epochs: int = 200
    batch_size: int = 32
    learning_rate: float = 1e-3
    beta1: float = 0.9
    beta2: float = 0.999
    epsilon: float = 1e-7
    seed: int = 42
    early_stopping_patience: int = 15
    early_stopping_min_delta: float = 0.0
    reduce_lr_patience: int = 7
    reduce_lr_factor: float = 0.5
    reduce_lr_min_delta: float = 1e-4
    min_learning_rate: float = 1e-5
    shards: int = 1


@dataclass
class MLPState:
    """Weights and Adam moments, flattened in layer order."""

    weights: list[np.ndarray]
    m: list[np.ndarray] = field(default_factory=list)
    v: list[np.ndarray] = field(default_factory=list)
    step: int = 0

    def __post_init__(self):
        if not self.m:
            self.m = [np.zeros_like(w) for w in self.weights]
        if not self.v:
            self.v = [np.zeros_like(w) for w in self.weights]


def init_weights(layers: tuple[int, ...], seed: int) -> list[np.ndarray]:
    """Glorot-uniform kernels and zero biases: [W1, b1, W2, b2, ...]."""
    rng = np.random.default_rng(seed)
    out = []
    for fan_in, fan_out in zip(layers[:-1], layers[1:]):
        limit = math.sqrt(6.0 / (fan_in + fan_out))
        out.append(rng.uniform(-limit, limit, size=(fan_in, fan_out)))
        out.append(np.zeros(fan_out))
    return out


def forward(weights: list[np.ndarray], x: np.ndarray) -> np.ndarray:
    h = x
    n_layers = len(weights) // 2
    for i in range(n_layers):
        h = h @ weights[2 * i] + weights[2 * i + 1]
        if i < n_layers - 1:
            h = np.maximum(h, 0.0)
    return h[:, 0]


def _gradients(weights: list[np.ndarray], x: np.ndarray, y: np.ndarray) -> tuple[float, list[np.ndarray]]:
    n_layers = len(weights) // 2
    acts = [x]
    pre = []
    h = x
    for i in range(n_layers):
        z = h @ weights[2 * i] + weights[2 * i + 1]
        pre.append(z)
        h = np.maximum(z, 0.0) if i < n_layers - 1 else z
        acts.append(h)
    err = acts[-1][:, 0] - y
    loss = float(np.mean(err**2))
    delta = (2.0 / len(y)) * err[:, None]
    grads = [None] * len(weights)
    for i in reversed(range(n_layers)):
        grads[2 * i] = acts[i].T @ delta
        grads[2 * i + 1] = delta.sum(axis=0)
        if i > 0:
            delta = (delta @ weights[2 * i].T) * (pre[i - 1] > 0)
    return loss, grads


def train_step(state: MLPState, x: np.ndarray, y: np.ndarray, cfg: MLPConfig, lr: float) -> float:
    """One mini-batch of Adam; updates ``state`` in place and returns the summed loss."""
    loss, grads = _gradients(state.weights, x, y)
    state.step += 1
    alpha = lr * math.sqrt(1 - cfg.beta2**state.step) / (1 - cfg.beta1**state.step)
    for k, g in enumerate(grads):
        state.m[k] = cfg.beta1 * state.m[k] + (1 - cfg.beta1) * g
        state.v[k] = cfg.beta2 * state.v[k] + (1 - cfg.beta2) * g * g
        state.weights[k] = state.weights[k] - alpha * state.m[k] / (np.sqrt(state.v[k]) + cfg.epsilon)
    return loss * len(y)


def _pack(arrays: list[np.ndarray]) -> bytes:
    buf = io.BytesIO()
    np.savez(buf, *arrays)
    return buf.getvalue()


def _unpack(blob: bytes) -> list[np.ndarray]:
    with np.load(io.BytesIO(blob)) as z:
        return [z[f"arr_{i}"] for i in range(len(z.files))]


def residual_udf(weights: list[np.ndarray]):
    """A vectorised UDF scoring a ``features`` array column with fixed weights."""
    frozen = [w.copy() for w in weights]

    @F.pandas_udf(T.DoubleType())
    def score(features: pd.Series) -> pd.Series:
        if features.empty:
            return pd.Series([], dtype=float)
        return pd.Series(forward(frozen, np.stack(features.to_numpy())))

    return score


def variant_udf(weights: list[np.ndarray]):
    """A vectorised UDF of residuals: first that of ``features``, then for each feature that
    of the row with only this feature taken from ``permuted``."""
    frozen = [w.copy() for w in weights]

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def score(features: pd.Series, permuted: pd.Series) -> pd.Series:
        if features.empty:
            return pd.Series([], dtype=object)
        x, other = np.stack(features.to_numpy()), np.stack(permuted.to_numpy())
        found = [forward(frozen, x)]
        for j in range(x.shape[1]):
            own = x[:, j].copy()
            x[:, j] = other[:, j]
            found.append(forward(frozen, x))
            x[:, j] = own
        return pd.Series(list(np.column_stack(found)))

    return score


_EPOCH_SCHEMA = "shard int, rows long, loss double, state binary"


def _epoch_task(state_blob: bytes, cfg: MLPConfig, lr: float):
    """Stream the ordered rows of each shard through mini-batches; only one batch of rows is held."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, state, rows, loss = None, None, 0, 0.0
        x, y = None, None

        def finish() -> pa.RecordBatch:
            nonlocal loss
            if len(y):
                loss += train_step(state, x, y, cfg, lr)
            values = [pa.array([shard], pa.int32()), pa.array([rows], pa.int64()), pa.array([loss], pa.float64()), pa.array([_state_blob(state)], pa.binary())]
            return pa.RecordBatch.from_arrays(values, names=["shard", "rows", "loss", "state"])

        for batch in batches:
            numbers, labels = batch.column("shard").to_numpy(), batch.column("y_delta").to_numpy()
            features = batch.column("features").flatten().to_numpy().reshape(len(labels), -1)
            for number in np.unique(numbers):
                own = numbers == number
                if number != shard:
                    if shard is not None:
                        yield finish()
                    shard, state, rows, loss = int(number), _read_state(state_blob), 0, 0.0
                    x, y = np.empty((0, cfg.layers[0])), np.empty(0)
                x, y = np.vstack((x, features[own])), np.append(y, labels[own])
                rows += int(own.sum())
                whole = len(y) // cfg.batch_size * cfg.batch_size
                for start in range(0, whole, cfg.batch_size):
                    stop = start + cfg.batch_size
                    loss += train_step(state, x[start:stop], y[start:stop], cfg, lr)
                x, y = x[whole:], y[whole:]
        if shard is not None:
            yield finish()

    return run


def _average_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The states of all shards as one, weighted by rows; the order of shards is fixed."""
    frames = [b for b in batches if not b.empty]
    if frames:
        parts = pd.concat(frames).sort_values("shard")
        total, states = int(parts["rows"].sum()), [_unpack(blob) for blob in parts["state"]]
        shares = parts["rows"].to_numpy() / total
        mean = [sum(array * share for array, share in zip(arrays, shares, strict=True)) for arrays in zip(*states, strict=True)]
        mean[-1] = max(s[-1] for s in states)  # steps of Adam, those of the largest shard
        yield pd.DataFrame({"shard": [0], "rows": [total], "loss": [parts["loss"].sum()], "state": [_pack(mean)]})


def _state_blob(state: MLPState) -> bytes:
    return _pack(state.weights + state.m + state.v + [np.array([state.step])])


def _read_state(blob: bytes) -> MLPState:
    arrays = _unpack(blob)
    k = (len(arrays) - 1) // 3
    return MLPState(arrays[:k], arrays[k:2 * k], arrays[2 * k:3 * k], int(arrays[-1][0]))


@dataclass
class TrainingResult:
    weights: list[np.ndarray]
    history: list[tuple[int, float, float, float, bool]]


class MLPTrainer:
    """Parameter-averaging trainer over a fit table and a validation table.

    ``fit`` has ``shard`` (int), the ``order`` columns (row order within a shard),
    ``features`` and ``y_delta``; ``completed`` may add the last two to the stored rows, so
    that fewer columns are shuffled and stored; it must keep their order. The ordered rows are written as a reliable checkpoint, so
    the per-epoch jobs re-read stable data and an executor loss recomputes nothing upstream.
    ``validation`` has ``features`` and ``y_delta`` and is read in every epoch, so it should be stored.
    """

    def __init__(self, config: MLPConfig | None = None):
        self.config = config or MLPConfig()

    def _validation_mae(self, validation: DataFrame, weights: list[np.ndarray]) -> float:
        score = residual_udf(weights)
        row = validation.agg(F.avg(F.abs(score(F.col("features")) - F.col("y_delta"))).alias("mae")).first()
        return float(row["mae"]) if row and row["mae"] is not None else float("nan")

    def fit(self, fit: DataFrame, validation: DataFrame, n_shards: int,
            order: tuple[str, ...] = ("date",),
            completed: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> TrainingResult:
        cfg = self.config
        ordered = fit.repartitionByRange(max(1, n_shards), "shard").sortWithinPartitions("shard", *order)
        # completed after the checkpoint, because a join above a sort lets Spark leave the sort out
        fit_rows = completed(ordered.checkpoint()).select("shard", "features", "y_delta")
        val_rows = validation.select("features", "y_delta")
        has_validation = not val_rows.isEmpty()
        state = MLPState(init_weights(cfg.layers, cfg.seed))
        lr = cfg.learning_rate
        best_es = math.inf
        best_lr_ref = math.inf
        wait_es = wait_lr = 0
        best_weights = [w.copy() for w in state.weights]
        best_epoch = 0
        history = []
        for epoch in range(1, cfg.max_epochs + 1):
            shards = fit_rows.mapInArrow(_epoch_task(_state_blob(state), cfg, lr), _EPOCH_SCHEMA)
            if n_shards > 1:
                shards = shards.repartition(1).mapInPandas(_average_task, _EPOCH_SCHEMA)
            whole = next(iter(shards.collect()), None)
            if whole is None:
                break
            state = _read_state(whole["state"])
            train_loss = whole["loss"] / whole["rows"]
            val_mae = self._validation_mae(val_rows, state.weights) if has_validation else train_loss
            history.append([epoch, train_loss, val_mae, lr, False])
            if val_mae < best_es - cfg.early_stopping_min_delta:
                best_es, wait_es = val_mae, 0
                best_weights = [w.copy() for w in state.weights]
                best_epoch = epoch
            else:
                wait_es += 1
            if val_mae < best_lr_ref - cfg.reduce_lr_min_delta:
                best_lr_ref, wait_lr = val_mae, 0
            else:
                wait_lr += 1
                if wait_lr >= cfg.reduce_lr_patience and lr > cfg.min_learning_rate:
                    lr = max(lr * cfg.reduce_lr_factor, cfg.min_learning_rate)
                    wait_lr = 0
            if wait_es >= cfg.early_stopping_patience:
                break
        for row in history:
            row[4] = row[0] == best_epoch
        return TrainingResult(best_weights, [tuple(r) for r in history])
