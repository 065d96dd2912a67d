"""Hard negatives for contrastive training: close rows of another label, but not too close."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.llm.cell_index import BestRows, CellIndex
from gridcast.llm.tables import store

#: Rows that one index holds: few enough for a task's memory, and fewer on small tables.
_MOST_INDEXED, _LEAST_INDEXED = 50_000, 4_000


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
    lowest_percent: int = 50, highest_percent: int = 95,
) -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, close rows of other labels.

    ``vectors`` has ``vec_id``, ``label`` and ``vector``; ``is_anchor`` marks the anchors
    among them. Rows are compared by inner product, in double precision; ties go to the
    smaller vec_id. An anchor's positives are its first ``positives`` other rows of its
    label. A negative's score lies from ``lowest_percent`` to ``highest_percent`` of the
    positive's, so none exists for a negative positive score.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``
    with at most ``negatives`` rows per anchor and positive. Rows without id, label or
    vector, or with a missing or infinite component, take no part. Vectors of different
    length never meet. Of rows that repeat a vec_id, the least by label and vector counts.

    All rows are dealt to blocks, and every block indexes its rows and answers all anchors
    exactly; the best answers of all blocks are the result. One pass finds the positives,
    a second one the negatives.
    """
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    usable = vectors.where("vec_id IS NOT NULL AND label IS NOT NULL AND size(vector) > 0").where(finite)
    once = usable.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min(F.struct(F.xxhash64("label").alias("label"), F.col("vector").cast("array<double>").alias("vector"),
                       F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))).alias("row")
    )
    rows = store(once.select("vec_id", "row.*"), "vectors")
    anchors = rows.where("is_anchor")

    near = _ask_all_blocks(rows, anchors.withColumn("wanted", F.lit(None).cast("array<struct<id: long, score: double>>")), _positives(positives))
    by_anchor = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "found_id")
    best = near.withColumn("rank", F.row_number().over(by_anchor)).where(F.col("rank") <= positives)
    wanted = best.groupBy("anchor_id").agg(F.collect_list(F.struct(F.col("found_id").alias("id"), "score")).alias("wanted"))

    asking = anchors.join(wanted, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id")
    far = _ask_all_blocks(rows, asking, _negatives(negatives, lowest_percent, highest_percent))
    by_positive = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "found_id")
    return far.withColumn("rank", F.row_number().over(by_positive)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"),
    )


#: Finds (positive id, positive score, found ids, found scores) for an anchor in an index.
Search = Callable[[CellIndex, int, int, np.ndarray, list[dict] | None], Iterator[tuple]]


def _positives(size: int) -> Search:
    def search(index: CellIndex, anchor: int, label: int, vector: np.ndarray, _: list[dict] | None) -> Iterator[tuple]:
        best = BestRows(size)
        for places, scores, bound in index.visit(vector):
            same = (index.labels[places] == label) & (index.ids[places] != anchor)
            best.add(index.ids[places[same]], scores[same])
            if best.certified(bound):
                break
        yield None, None, best.ids, best.scores

    return search


def _negatives(size: int, lowest_percent: int, highest_percent: int) -> Search:
    def search(index: CellIndex, anchor: int, label: int, vector: np.ndarray, wanted: list[dict] | None) -> Iterator[tuple]:
        # scores times 100, so that whole scores meet whole limits exactly
        windows = [BestRows(size, lowest_percent * p["score"], highest_percent * p["score"]) for p in wanted or []]
        for places, scores, bound in index.visit(vector):
            others = index.labels[places] != label
            ids, hundredfold = index.ids[places[others]], 100 * scores[others]
            for window in windows:
                window.add(ids, hundredfold)
            if all(w.certified(100 * bound) for w in windows):
                break
        for positive, window in zip(wanted or [], windows, strict=True):
            yield positive["id"], positive["score"], window.ids, window.scores / 100

    return search


def _ask_all_blocks(rows: DataFrame, anchors: DataFrame, search: Search) -> DataFrame:
    """What ``search`` finds for every anchor in each block of rows."""
    count, cores = rows.count(), rows.sparkSession.sparkContext.defaultParallelism
    blocks = max(-(-count // _MOST_INDEXED), min(2 * cores, -(-count // _LEAST_INDEXED)), 1)
    columns = ["vec_id", "label", "vector", "wanted"]
    indexed = rows.withColumn("wanted", F.lit(None).cast(anchors.schema["wanted"].dataType)).select(
        F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"), F.lit(False).alias("asks"), *columns
    )
    asking = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(True).alias("asks"), *columns)
    schema = "anchor_id long, positive_id long, positive_score double, found_id long, score double"
    return (
        indexed.union(asking).repartitionByRange(blocks, "block").sortWithinPartitions("block", "asks")
        .mapInArrow(_answer(search), schema)
    )


def _answer(search: Search) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Index the rows of each block, then answer the anchors that follow them, batch by batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, parts, indexes = None, [], {}
        for batch in batches:
            blocks, asks = batch.column("block").to_numpy(), batch.column("asks").to_numpy(zero_copy_only=False)
            edges = np.flatnonzero(np.diff(2 * blocks + asks)) + 1
            for begin, end in zip([0, *edges], [*edges, len(blocks)], strict=True):
                if begin == end:
                    continue
                if blocks[begin] != block:
                    block, parts, indexes = blocks[begin], [], {}
                part = batch.slice(begin, end - begin)
                if not asks[begin]:
                    parts.append(part)
                    continue
                if parts:
                    indexes, parts = _build(parts), []
                yield _found(part, indexes, search)

    return run


def _build(parts: list[pa.RecordBatch]) -> dict[int, CellIndex]:
    """One index per length of vector."""
    table = pa.Table.from_batches(parts).combine_chunks()
    vectors = table.column("vector").combine_chunks()
    lengths, values = vectors.value_lengths().to_numpy(), vectors.flatten().to_numpy()
    begins = np.cumsum(lengths) - lengths
    ids, labels, found = table.column("vec_id").to_numpy(), table.column("label").to_numpy(), {}
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        found[int(length)] = CellIndex(ids[rows], labels[rows], values[begins[rows, None] + np.arange(length)])
    return found


def _found(part: pa.RecordBatch, indexes: dict[int, CellIndex], search: Search) -> pa.RecordBatch:
    columns: list[list] = [[], [], [], [], []]
    vectors = part.column("vector")
    for i, (anchor, label, wanted) in enumerate(zip(*(part.column(c).to_pylist() for c in ("vec_id", "label", "wanted")), strict=True)):
        vector = vectors[i].values.to_numpy()
        if len(vector) not in indexes:
            continue
        for positive, score, ids, scores in search(indexes[len(vector)], anchor, label, vector, wanted):
            for column, values in zip(columns, ([anchor] * len(ids), [positive] * len(ids), [score] * len(ids), ids, scores), strict=True):
                column.extend(values)
    types = [pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.float64()]
    names = ["anchor_id", "positive_id", "positive_score", "found_id", "score"]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)
