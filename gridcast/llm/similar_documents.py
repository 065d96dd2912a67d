"""Near-duplicate documents: Jaccard similarity of their word shingles, by signature trees."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.components import connected_components
from gridcast.llm.hashing import mix, shingle_set
from gridcast.llm.key_marks import split_by_keys
from gridcast.llm.signature_trees import SignatureTree
from gridcast.llm.tables import store

SHINGLE_WORDS = 5
PERCENT = 80
#: Minima joined into one routing key, and the chance of missing a pair just at the threshold.
_ROWS, _MISS = 4, 1e-12
#: Most documents and shingles that one tree holds; larger groups are split into blocks.
_TREE_DOCS, _TREE_SHINGLES = 2_000, 4_000_000


def similar_groups(docs: DataFrame, percent: int = PERCENT, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``percent`` per cent.

    Takes ``doc_id`` and ``text`` of ``docs`` and ignores other columns. Returns, per
    row, ``doc_id, n_shingles, component_id``: the number of distinct shingles of
    ``shingle_words`` lower-cased words and the smallest doc_id reachable by links,
    itself included. A text with fewer words counts as one shingle. Missing, empty and
    blank texts have none and link with nothing. Rows with one doc_id are one document;
    a missing doc_id links with nothing and its component_id is NULL.

    Copies with equal shingles are joined first, by a digest of the set. What remains is
    routed by several min-hash keys, chosen so that a pair at the threshold meets with
    all but 1e-12 probability; documents connected by shared keys go to one signature
    tree, which compares exact sets. Groups too large for one tree are split into
    blocks, and every two blocks meet in a tree of their own.
    """
    percent = int(percent)
    keys = math.ceil(math.log(_MISS) / math.log1p(-((percent / 100) ** _ROWS)))
    rows = store(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
        .mapInArrow(_sketcher(shingle_words, keys), "doc_id long, n_shingles long, set_id binary, keys array<long>"),
        "sketches",
    )
    sets = rows.where("doc_id IS NOT NULL AND n_shingles > 0")
    firsts = sets.groupBy("set_id").agg(F.min("doc_id").alias("first_id"))
    distinct = sets.join(firsts.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")

    routed = distinct.select("doc_id", F.explode("keys").alias("key"))
    hubs = routed.groupBy("key").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")).where("hub < last")
    meeting = routed.join(hubs, "key").select(F.col("doc_id").alias("a"), F.col("hub").alias("b"))
    clusters = connected_components(meeting).withColumnsRenamed({"node": "doc_id", "component": "cluster"})

    cells = store(_cells(clusters, distinct.select("doc_id", "n_shingles")), "cells")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    clustered, _ = split_by_keys(texts, F.xxhash64("doc_id"), cells.select(F.xxhash64("doc_id")))
    linked = store(
        clustered.join(cells, "doc_id")
        .select("cluster", "one", "other", "doc_id", "text")
        .repartition("cluster", "one", "other")
        .sortWithinPartitions("cluster", "one", "other")
        .mapInArrow(_tree_grouper(shingle_words, percent), "a long, b long"),
        "linked",
    )
    groups = connected_components(linked).withColumnsRenamed({"node": "first_id", "component": "group_id"})
    labels = firsts.join(groups, "first_id", "left").select(
        "set_id", F.coalesce("group_id", "first_id").alias("component_id")
    )
    return rows.join(labels, "set_id", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
    )


def _cells(clusters: DataFrame, sizes: DataFrame) -> DataFrame:
    """Assign clustered documents to trees: one per cluster, or one per two blocks of a large one."""
    sized = clusters.join(sizes, "doc_id")
    blocks = sized.groupBy("cluster").agg(
        F.ceil(F.greatest(F.count("*") / _TREE_DOCS, F.sum("n_shingles") / _TREE_SHINGLES)).cast("int").alias("blocks")
    )
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), F.col("block"))
    )
    return (
        clusters.join(blocks, "cluster")
        .withColumn("block", block)
        .withColumn("other", F.explode(others))
        .select("doc_id", "cluster", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("other"))
    )


def _sketcher(shingle_words: int, keys: int):
    """Per document: shingle count, digest of the set and its routing keys."""
    random = np.random.default_rng(20)
    factors = random.integers(0, 1 << 32, keys * _ROWS, dtype=np.uint32) | np.uint32(1)
    masks = random.integers(0, 1 << 32, keys * _ROWS, dtype=np.uint32)
    numbers = mix(np.arange(1, keys + 1, dtype=np.uint64))

    def routing_keys(tokens: np.ndarray) -> np.ndarray:
        short = (tokens >> np.uint64(32)).astype(np.uint32)
        least = np.full(len(factors), 0xFFFFFFFF, dtype=np.uint32)
        for at in range(0, len(short), 4096):
            part = short[None, at: at + 4096] ^ masks[:, None]
            part *= factors[:, None]
            np.minimum(least, part.min(axis=1), out=least)
        key = numbers.copy()
        for minima in least.reshape(_ROWS, keys):
            key = mix(key * np.uint64(31) + minima)
        return key.view(np.int64)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, routes = [], [], []
            for text in batch.column("text"):
                tokens = shingle_set(text.as_py(), shingle_words)
                counts.append(len(tokens))
                digests.append(hashlib.blake2b(tokens, digest_size=16).digest() if len(tokens) else None)
                routes.append(routing_keys(tokens) if len(tokens) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(routes, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "set_id", "keys"],
            )

    return sketch


def _tree_grouper(shingle_words: int, percent: int):
    """Link every document of a cell to the smallest doc_id of its group there."""

    def links(ids: list[int], sets: list[np.ndarray]) -> pa.RecordBatch:
        ids = np.array(ids, dtype=np.int64)
        group = SignatureTree(sets).groups(percent) if len(ids) > 1 else np.zeros(len(ids), dtype=np.int64)
        least = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(least, group, ids)
        linked = least[group] != ids
        return pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(least[group][linked])], names=["a", "b"])

    def group_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, ids, sets = None, [], []
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("cluster", "one", "other", "doc_id")]
            for (*at, doc_id), text in zip(zip(*columns, strict=True), batch.column("text"), strict=True):
                if at != cell:
                    if ids:
                        yield links(ids, sets)
                    cell, ids, sets = at, [], []
                ids.append(doc_id)
                sets.append(shingle_set(text.as_py(), shingle_words))
        if ids:
            yield links(ids, sets)

    return group_cells
