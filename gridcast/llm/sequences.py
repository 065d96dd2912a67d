"""Documents as token sequences of one length: encoding, cutting and packing."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.llm.packing import plan_bins
from gridcast.llm.tables import store
from gridcast.llm.tokens import chunk_encoder

SEQUENCE_TOKENS = 1024
END_OF_TEXT = 2
#: Pieces of one length that one task numbers.
_NUMBERED = 500_000


def pack_documents(
    docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS, end: int = END_OF_TEXT
) -> DataFrame:
    """Place every document in as few sequences of ``capacity`` tokens as the plan finds.

    A document is the ids of its whole text and the id ``end``; a missing text counts as
    an empty one. Only documents longer than a sequence are cut: into full pieces, the
    first of which may be shorter. Returns, per piece, ``doc_id, piece, start, length,
    ids_crc32, sequence_id, offset``: its number and first token in the document, the
    checksum of its little-endian unsigned 32-bit ids, and its place, without gaps
    inside a sequence. Repeated rows are packed once each.
    """
    pieces = store(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
            _encode_pieces(tokenizer_file, capacity, end),
            "doc_id long, piece int, start long, length long, ids_crc32 long",
        ),
        "pieces",
    )
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    places, sequence = [], 0
    begun = dict.fromkeys(counts, 0)
    for bins in plan_bins(counts, capacity):
        offset = 0
        for length in bins.lengths:
            places.append((length, begun[length], begun[length] + bins.count, sequence, offset))
            begun[length] += bins.count
            offset += length
        sequence += bins.count
    # a few places per length, however many pieces there are
    table = docs.sparkSession.createDataFrame(
        places, "place_length long, first long, beyond long, first_sequence long, offset long"
    )
    ranked = _number_by_length(pieces, max(counts.values(), default=0) // _NUMBERED + 1)
    fits = (F.col("length") == F.col("place_length")) & (F.col("number") >= F.col("first")) & (F.col("number") < F.col("beyond"))
    return ranked.join(F.broadcast(table), fits).select(
        *pieces.columns, (F.col("first_sequence") + F.col("number") - F.col("first")).alias("sequence_id"), "offset"
    )


def _number_by_length(pieces: DataFrame, parts: int) -> DataFrame:
    """Number the pieces of each length from 0, in ``parts`` tasks per length."""
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begins = dealt.groupBy("length", "part").count().select(
        "length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("begin")
    )
    within = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "start", "ids_crc32")
    return (
        dealt.withColumn("place", F.row_number().over(within) - 1)
        .join(begins, ["length", "part"])
        .withColumn("number", F.col("begin") + F.col("place"))
    )


def _encode_pieces(tokenizer_file: str, capacity: int, end: int):
    closing = end.to_bytes(4, "little")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = chunk_encoder(tokenizer_file)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = memoryview(encoder.encode(text.as_py() or "") + closing)
                total = len(ids) // 4
                beyond = (total - 1) % capacity + 1
                start = piece = 0
                while start < total:
                    rows.append((doc_id, piece, start, beyond - start, zlib.crc32(ids[4 * start: 4 * beyond])))
                    start, beyond, piece = beyond, beyond + capacity, piece + 1
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            columns = zip(*rows, strict=True) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)
        # the worker lives on beside later stages, so it gives back what the batches took
        pa.default_memory_pool().release_unused()

    return encode
