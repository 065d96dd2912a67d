"""Near-duplicate vectors: E8 lattice hashing with neighbouring cells, verified by cosine."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.components import connected_components
from gridcast.llm.hashing import mix
from gridcast.llm.tables import store

COSINE = 0.93
#: Lattice tables, and the cells of each that a vector visits, its own included.
TABLES, CELLS = 10, 4
#: Width of a lattice cell against the length of a unit vector's projection.
_SCALE = 0.55
#: Most vectors of one cell that one comparison holds; larger cells are split into blocks.
_BLOCK = 2_000


def _shortest_points() -> np.ndarray:
    """The 240 lattice points next to the origin."""
    pairs = []
    for i, j in combinations(range(8), 2):
        for a, b in product((-1.0, 1.0), repeat=2):
            point = np.zeros(8)
            point[[i, j]] = a, b
            pairs.append(point)
    halves = [np.array(s) / 2 for s in product((-1.0, 1.0), repeat=8) if s.count(-1.0) % 2 == 0]
    return np.stack(pairs + halves)


_NEXT = _shortest_points()


def _even_point(x: np.ndarray) -> np.ndarray:
    """Nearest point with whole coordinates of even sum."""
    near = np.round(x)
    odd = np.flatnonzero(near.sum(axis=1) % 2)
    error = x[odd] - near[odd]
    worst = np.abs(error).argmax(axis=1)
    near[odd, worst] += np.where(error[np.arange(len(odd)), worst] >= 0, 1, -1)
    return near


def lattice_cells(x: np.ndarray, cells: int) -> np.ndarray:
    """The nearest E8 point of each row and its ``cells`` - 1 closest neighbours, nearest first."""
    whole, half = _even_point(x), _even_point(x - 0.5) + 0.5
    closer = ((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1)
    home = np.where(closer[:, None], whole, half)
    order = np.argsort(-((x - home) @ _NEXT.T), axis=1, kind="stable")[:, : cells - 1]
    return np.concatenate([home[:, None, :], home[:, None, :] + _NEXT[order]], axis=1)


def similar_vectors(vectors: DataFrame, cosine: float = COSINE, tables: int = TABLES, cells: int = CELLS) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``cosine``.

    Takes ``vec_id, embedding, label``; returns, per row, ``vec_id, n_links,
    component_id, kept``: the other vectors linked directly, the smallest vec_id
    reachable by links, and whether that is the row's own. Vectors without label, and
    those that are missing, zero or hold a missing or infinite component, link with
    nothing. Only vectors of one dimension are compared.

    Equal vectors are joined first and count with their number. Every distinct vector is
    projected to eight random dimensions per table and visits the nearest lattice cells;
    two vectors are compared where one visits the home cell of the other, and counted in
    the first table where they meet.
    """
    values = F.col("embedding").cast("array<double>")
    usable = F.col("label").isNotNull() & F.col("vec_id").isNotNull() & (F.size(F.filter(
        values, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))) == 0) & F.exists(values, lambda v: v != 0)
    rows = store(
        vectors.select(
            F.col("vec_id").cast("long").alias("vec_id"),
            F.when(usable, F.sha2(F.concat_ws(",", F.col("label").cast("string"), F.to_json(values)), 256)).alias("same"),
            F.when(usable, F.xxhash64("label")).alias("class"),
            F.when(usable, values).alias("vector"),
        ),
        "vectors",
    )
    copies = rows.where("same IS NOT NULL").groupBy("same").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    firsts = rows.join(copies, "same").where("vec_id = first_id").dropDuplicates(["vec_id"])
    visits = store(
        firsts.select("vec_id", "class", "copies", "vector").mapInArrow(
            _visitor(tables, cells),
            "cell long, home boolean, number int, vec_id long, copies long, vector binary, cells array<long>",
        ),
        "visits",
    )
    crowds = visits.groupBy("cell").agg(F.count("*").alias("n"), F.count_if("home").alias("homes")).where("n > 1 AND homes > 0")
    blocks = F.ceil(F.col("n") / _BLOCK).cast("int")
    block = F.pmod(F.xxhash64("vec_id"), blocks).cast("int")
    dealt = (
        visits.join(crowds, "cell")
        .withColumn("block", block)
        .withColumn("with", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumns({"one": F.least("block", "with"), "other": F.greatest("block", "with")})
    )
    found = store(
        dealt.select("cell", "one", "other", "block", "home", "number", "vec_id", "copies", "vector", "cells")
        .repartition("cell", "one", "other")
        .sortWithinPartitions("cell", "one", "other")
        .mapInArrow(_comparer(cosine, cells), "vec_id long, linked long, least long"),
        "vector-links",
    )
    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("least").alias("b")))
    linked = found.groupBy("vec_id").agg(F.sum("linked").alias("linked"))
    labels = (
        copies.join(linked.withColumnRenamed("vec_id", "first_id"), "first_id", "left")
        .join(groups.withColumnRenamed("node", "first_id"), "first_id", "left")
        .select("same", (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"),
                F.coalesce("component", "first_id").alias("component_id"))
    )
    return rows.join(labels, "same", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    ).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def _visitor(tables: int, cells: int):
    """Rows of every distinct vector for the lattice cells it visits."""

    def directions(size: int) -> np.ndarray:
        seed = int.from_bytes(hashlib.sha256(str(size).encode()).digest()[:8], "little")
        return np.random.default_rng(seed).standard_normal((size, 8 * tables)) / _SCALE / 2

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, classes, copies = (batch.column(c).to_numpy() for c in ("vec_id", "class", "copies"))
            vectors = [np.array(v.as_py()) for v in batch.column("vector")]
            sizes = np.array([len(v) for v in vectors])
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                unit = np.stack([vectors[i] for i in at])
                unit /= np.abs(unit).max(axis=1, keepdims=True)
                unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                points = lattice_cells((unit @ directions(size)).reshape(-1, 8), cells)
                keys = np.repeat(mix(classes[at].view(np.uint64) + np.uint64(size)), tables)[:, None] * np.uint64(31)
                keys = mix(keys + np.tile(np.arange(tables, dtype=np.uint64), len(at))[:, None])
                for part in np.moveaxis((2 * points).astype(np.int64).view(np.uint64), 2, 0):
                    keys = mix(keys * np.uint64(31) + part)
                keys = keys.view(np.int64).reshape(len(at), tables * cells)
                each = tables * cells
                own = [u.tobytes() for u in unit]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.ravel()), pa.array(np.tile(np.arange(each) % cells == 0, len(at))),
                     pa.array(np.tile(np.arange(each, dtype=np.int32), len(at))), pa.array(np.repeat(ids[at], each)),
                     pa.array(np.repeat(copies[at], each)), pa.array([v for v in own for _ in range(each)], pa.binary()),
                     pa.array([k for k in keys.tolist() for _ in range(each)], pa.list_(pa.int64()))],
                    names=["cell", "home", "number", "vec_id", "copies", "vector", "cells"],
                )

    return visit


def _comparer(cosine: float, cells: int):
    """Per vector of a cell: how many it links with for the first time, and the smallest linked id."""

    def compare(at: tuple, rows: list[dict]) -> pa.RecordBatch | None:
        ids = np.array([r["vec_id"] for r in rows])
        block, table = np.array([r["block"] for r in rows]), rows[0]["number"] // cells
        home = np.array([r["home"] for r in rows])
        unit = np.stack([np.frombuffer(r["vector"]) for r in rows])
        near = np.triu(unit @ unit.T >= cosine, 1) & (home[:, None] | home[None, :])
        if at[1] != at[2]:
            near &= block[:, None] != block[None, :]
        a, b = np.nonzero(near)
        if not len(a):
            return None
        visited = np.array([r["cells"] for r in rows]).reshape(len(rows), -1, cells)
        first = np.ones(len(a), dtype=bool)
        for t in range(table + 1):
            over = (visited[a, t, :1] == visited[b, t]).any(axis=1), (visited[b, t, :1] == visited[a, t]).any(axis=1)
            if t < table:
                first &= ~(over[0] | over[1])
            else:  # where each visits the other's home, the home of the smaller id counts
                smaller_home = np.where(ids[a] < ids[b], home[a], home[b])
                first &= smaller_home | ~(over[0] & over[1])
        copies, linked = np.array([r["copies"] for r in rows]), np.zeros(len(rows), dtype=np.int64)
        np.add.at(linked, a[first], copies[b[first]])
        np.add.at(linked, b[first], copies[a[first]])
        least, before = ids.copy(), None
        while before is None or (least != before).any():
            before = least.copy()
            np.minimum.at(least, a, least[b])
            np.minimum.at(least, b, least[a])
        some = np.unique(np.concatenate((a, b)))
        return pa.RecordBatch.from_arrays([pa.array(x[some]) for x in (ids, linked, least)], names=["vec_id", "linked", "least"])

    def compare_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, rows = None, []
        for batch in batches:
            for row in batch.to_pylist():
                at = (row["cell"], row["one"], row["other"])
                if at != cell:
                    if len(rows) > 1 and (found := compare(cell, rows)):
                        yield found
                    cell, rows = at, []
                rows.append(row)
        if len(rows) > 1 and (found := compare(cell, rows)):
            yield found

    return compare_cells
