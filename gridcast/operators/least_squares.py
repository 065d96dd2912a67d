"""Linear least squares from summaries that add up.

A summary is the triangular factor of the rows ``[1, features, label]``: 25 numbers a
side for 23 features, however many rows it stands for. Summaries of different rows
combine exactly as the rows would, so models for growing spans of time need one pass
over the data. As the first column is constant, the rest of the factor below its first
row describes the centred data; no mean is subtracted from large sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.operators.regression import LinearModel

#: Summaries that meet in one task before the last combination.
_BUNDLE = 256
_SCHEMA = "part long, bundle int, n long, factor array<double>, lowest array<double>, highest array<double>"


@dataclass(frozen=True)
class Summary:
    """Rows seen, their triangular factor, and the range of every feature."""

    n: int
    factor: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray

    @staticmethod
    def of(features: np.ndarray, label: np.ndarray) -> "Summary":
        rows = np.column_stack((np.ones(len(label)), features, label))
        return Summary(len(label), np.linalg.qr(rows, mode="r"), features.min(axis=0), features.max(axis=0))

    def __add__(self, other: "Summary") -> "Summary":
        factor = np.linalg.qr(np.vstack((self.factor, other.factor)), mode="r")
        return Summary(self.n + other.n, factor, np.minimum(self.lowest, other.lowest), np.maximum(self.highest, other.highest))

    def solve(self, smallest: float = 1e-6) -> LinearModel:
        """The minimum-norm fit on standardised features, as coefficients of the raw ones.

        Features are scaled by mean and population deviation; constant ones count as 0.
        Directions whose singular value is below ``smallest`` times the largest get no weight.
        """
        size = len(self.lowest)
        factor = np.vstack((self.factor, np.zeros((max(0, size + 2 - len(self.factor)), size + 2))))
        means = factor[0, 1:] / factor[0, 0]
        centred, label = factor[1:, 1:-1], factor[1:, -1]
        varies = self.lowest < self.highest
        scales = np.where(varies, np.linalg.norm(centred, axis=0) / np.sqrt(self.n), 1.0)
        u, values, v = np.linalg.svd(np.where(varies, centred, 0.0) / scales, full_matrices=False)
        kept = values > smallest * values.max(initial=0.0)
        weights = (v[kept].T @ ((u[:, kept].T @ label) / values[kept])) / scales
        return LinearModel(float(means[-1] - means[:-1] @ weights), weights)


def summarise(rows: DataFrame, features: list[str], label: str, part: str) -> dict[int, Summary]:
    """One summary for each value of the whole-numbered column ``part``.

    ``part`` must have few values, such as months: the driver receives one summary each.
    Every task reduces its rows first, and tasks are combined in bundles.
    """
    columns = F.array(*[F.col(c).cast("double") for c in features]).alias("features")
    selected = rows.select(F.col(part).cast("long").alias("part"), columns, F.col(label).cast("double").alias("label"))
    partial = selected.mapInArrow(_summarise_task, _SCHEMA)
    bundles = partial.groupBy("part", "bundle").applyInArrow(_combine, _SCHEMA)
    whole = bundles.withColumn("bundle", F.lit(0)).groupBy("part").applyInArrow(_combine, _SCHEMA)
    return {r.part: _summary(r.asDict()) for r in whole.collect()}


def _summarise_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: dict[int, Summary] = {}
    for batch in batches:
        if batch.num_rows:
            parts, label = batch.column("part").to_numpy(), batch.column("label").to_numpy()
            features = batch.column("features").flatten().to_numpy().reshape(len(parts), -1)
            for part in np.unique(parts):
                own = parts == part
                summary = Summary.of(features[own], label[own])
                found[part] = found[part] + summary if part in found else summary
    bundle = TaskContext.get().partitionId() // _BUNDLE
    yield _batch([(int(part), bundle, summary) for part, summary in found.items()])


def _combine(table: pa.Table) -> pa.Table:
    rows = table.to_pylist()
    # the order of the summaries decides the last digits, so it is fixed
    rows.sort(key=lambda r: (r["n"], r["factor"]))
    total = _summary(rows[0])
    for row in rows[1:]:
        total = total + _summary(row)
    return pa.Table.from_batches([_batch([(rows[0]["part"], rows[0]["bundle"], total)])])


def _summary(row: dict) -> Summary:
    size = len(row["lowest"]) + 2
    return Summary(row["n"], np.array(row["factor"]).reshape(-1, size), np.array(row["lowest"]), np.array(row["highest"]))


def _batch(rows: list[tuple[int, int, Summary]]) -> pa.RecordBatch:
    numbers = pa.list_(pa.float64())
    return pa.RecordBatch.from_arrays(
        [
            pa.array([part for part, _, _ in rows], pa.int64()),
            pa.array([bundle for _, bundle, _ in rows], pa.int32()),
            pa.array([s.n for *_, s in rows], pa.int64()),
            pa.array([s.factor.ravel() for *_, s in rows], numbers),
            pa.array([s.lowest for *_, s in rows], numbers),
            pa.array([s.highest for *_, s in rows], numbers),
        ],
        names=["part", "bundle", "n", "factor", "lowest", "highest"],
    )
