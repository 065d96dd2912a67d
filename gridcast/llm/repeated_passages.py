"""Removal of passages that earlier documents already hold, by hashes of all runs of so many words.

A run can only stand in two documents if they share its anchor, the least hash of the
shorter runs within it. Anchors are few, and only runs with a shared one are compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.hashing import find_words, shingle_hashes
from gridcast.llm.key_marks import split_by_keys
from gridcast.llm.tables import store

#: Passages of so many words or more are removed where they stand again.
MIN_WORDS = 30
#: Bits that mark shared anchors. More anchors than bits cost time, as more runs are compared.
_BITS = 1 << 27


def find_runs(words: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` words, none for a shorter text."""
    return shingle_hashes(words, size) if len(words) >= size else words[:0]


def find_anchors(words: np.ndarray, size: int) -> np.ndarray:
    """The anchor of each run of ``size`` words: the least hash of the runs of half its length in it."""
    if len(words) < size:
        return words[:0]
    half = (size + 1) // 2
    least, width = shingle_hashes(words, half), 1
    while width < size - half + 1:
        step = min(width, size - half + 1 - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    return least


def repeated_runs(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id``, ``text_hash`` and the first words of its runs that a document of smaller doc_id holds.

    A run that stands in a document several times is listed once, by its first place.
    Rows without doc_id have no rank: other documents neither repeat nor are repeated by them.
    """
    texts = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"),
        F.col("text").cast("binary").alias("text"),
    )
    schema = "digest long, doc_id long, text_hash long, place int"

    def every_anchor(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        anchors = find_anchors(words, size)
        places = np.flatnonzero(np.diff(anchors, prepend=~anchors[:1]))
        return anchors[places], places

    anchors = texts.mapInArrow(_list_digests(every_anchor), schema)
    marked = _mark(_shared(anchors).select("digest"))

    def candidates(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        bits = find_anchors(words, size) & np.uint64(_BITS - 1)
        places = np.flatnonzero(marked[bits >> np.uint64(6)] >> (bits & np.uint64(63)) & np.uint64(1))
        return (find_runs(words, size)[places], places) if len(places) else (words[:0], places)

    # Both sides of the join list the runs anew: that takes less than writing and reading them.
    runs = texts.mapInArrow(_list_digests(candidates), schema)
    return (
        runs.join(_shared(runs), "digest").where("doc_id > first")
        .groupBy("doc_id", "text_hash").agg(F.collect_list("place").alias("places"))
    )


def _shared(digests: DataFrame) -> DataFrame:
    """Digests that stand in several documents, with the smallest doc_id."""
    ends = F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    return digests.groupBy("digest").agg(*ends).where("first < last").select("digest", "first")


def _mark(digests: DataFrame) -> np.ndarray:
    """Bit set of the digests' lowest bits, in words of 64."""
    bit = F.expr("shiftleft(1L, cast(digest & 63 AS int))")
    word = F.shiftright(F.col("digest").bitwiseAND(F.lit(_BITS - 1)), 6)
    found = digests.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    marked = np.zeros(_BITS >> 6, dtype=np.uint64)
    marked[found.column("word").to_numpy()] = found.column("bits").to_numpy().view(np.uint64)
    return marked


def _list_digests(find: Callable) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows of the distinct digests that ``find`` returns for the words of a text, with their places."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part, digests, places = batch.slice(at, 500), [], []
                for text in part.column("text"):
                    found, place = find(find_words(text.as_py())[0])
                    distinct, firsts = np.unique(found, return_index=True)
                    digests.append(distinct)
                    places.append(place[firsts])
                counts = [len(d) for d in digests]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(digests).view(np.int64)),
                     *(pa.array(np.repeat(part.column(c).to_numpy(), counts)) for c in ("doc_id", "text_hash")),
                     pa.array(np.concatenate(places).astype(np.int32))],
                    names=["digest", "doc_id", "text_hash", "place"],
                )

    return rows


def remove_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Cut passages of ``min_words`` words or more that stand earlier in the corpus.

    The earliest occurrence is that of the smallest doc_id, and within a document the
    first; it stays. Every run of ``min_words`` words that is cut stands as a whole in one
    earlier place, which may overlap it: a line written over and over stays once.

    Returns ``document``, the row of ``docs`` as a struct; ``text``, what is left of its
    text; and ``removed``, the cut spans as ``start`` and ``end`` characters in the
    original. A missing text stays missing. Of texts repeated in full, the one of the
    smallest doc_id stays and the others become empty, if long enough.
    """

    @F.pandas_udf("text string, removed array<struct<start: long, end: long>>")
    def cut_texts(texts: pd.Series, places: pd.Series) -> pd.DataFrame:
        found = [(None, []) if t is None else _cut(t, p, min_words) for t, p in zip(texts, places, strict=True)]
        return pd.DataFrame(found, columns=["text", "removed"])

    # else a filter on what is left would cut every text a second time
    cut = cut_texts.asNondeterministic()
    repeats = store(repeated_runs(docs, min_words).select(F.col("doc_id").alias("repeating_id"), "text_hash", "places"), "repeats")
    # only texts with words of earlier documents are shuffled to meet their places
    repeating, others = split_by_keys(docs, F.xxhash64("text"), repeats.select("text_hash"))
    same = (F.col("document.doc_id") == F.col("repeating_id")) & (F.xxhash64("document.text") == F.col("text_hash"))
    rows = repeating.select(F.struct("*").alias("document")).join(repeats, same, "left").select("document", "places").union(
        others.select(F.struct("*"), F.lit(None).cast("array<int>"))
    )
    return (
        rows.select("document", cut("document.text", "places").alias("cut"))
        .select("document", "cut.text", "cut.removed")
    )


def _cut(text: str, repeated: np.ndarray | None, min_words: int) -> tuple[str, list[dict[str, int]]]:
    data = text.encode("utf-8", "replace")
    words, starts, _ = find_words(data)
    _, firsts, same = np.unique(find_runs(words, min_words), return_index=True, return_inverse=True)
    again = np.ones(len(same), dtype=bool)
    again[firsts] = False
    if repeated is not None:
        again |= np.isin(firsts, repeated)[same]
    runs = np.flatnonzero(again)
    change = np.bincount(runs, minlength=len(words) + 1) - np.bincount(runs + min_words, minlength=len(words) + 1)
    edges = np.flatnonzero(np.diff(np.cumsum(change) > 0, prepend=False))
    spans = list(zip(edges[::2], edges[1::2], strict=True))
    if not spans:
        return text, []
    place = np.append(starts, len(data))
    kept, removed, at, seen = [], [], 0, 0
    for first, last in spans:
        start, end = int(place[first]), int(place[last])
        before, gone = data[at:start].decode("utf-8"), data[start:end].decode("utf-8")
        kept.append(before)
        removed.append({"start": seen + len(before), "end": seen + len(before) + len(gone)})
        at, seen = end, seen + len(before) + len(gone)
    return "".join(kept) + data[at:].decode("utf-8"), removed
