"""Five fixed filters of whole texts, and how they overlap on a corpus."""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.llm.filter_audit import audit_filters
from gridcast.llm.tables import store

#: The filters, in the order of their bits: few words, few different words, many capitals,
#: marks of markup, and a text that a smaller doc_id holds already.
FILTERS = ["A", "B", "C", "D", "E"]
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 2
MARKS = b"#$%&*|"
_REPEATED = 1 << 4
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_NOT_FIRST_BYTES = bytes(range(0x80, 0xC0))


def _failed(text: bytes) -> int:
    words = text.split()  # bytes are split at ASCII white space only
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    chars = len(text) if text.isascii() else len(text.translate(None, _NOT_FIRST_BYTES))
    return (
        (len(words) < MIN_WORDS)
        | (100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words)) << 1
        | (100 * capitals > MAX_CAPITALS_PERCENT * chars) << 2
        | (len(text.translate(None, MARKS)) < len(text)) << 3
    )


def judge_text(text: Column | str) -> Column:
    """The first four filters that a text fails, as ``failed``, and the ``digest`` of the text.

    Words are runs of characters other than ASCII white space, compared with their case.
    A missing text counts as an empty one.
    """

    @F.pandas_udf("failed int, digest binary")
    def judge(texts: pd.Series) -> pd.DataFrame:
        rows = [(_failed(t), hashlib.blake2b(t, digest_size=16).digest()) for t in texts]
        return pd.DataFrame(rows, columns=["failed", "digest"])

    column = F.col(text) if isinstance(text, str) else text
    return judge(F.coalesce(column, F.lit("")).cast("binary"))


def count_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by ``part``, ``failed`` filters and how many are labelled ``good`` and ``toxic``.

    ``part`` is the source, empty if missing. Of the documents with one text, the one of the
    smallest doc_id is the first, and all others fail the last filter; of rows that repeat
    that doc_id too, one is the first. A document counts as good or toxic if one of its
    labels says so.

    The first documents are found by an aggregation over the digests, and everything else
    is a count, so thousands of copies of a text never meet in one task.
    """
    marks = labels.groupBy(F.col("doc_id").alias("labelled_id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    judged = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), judge_text("text").alias("j"))
    group = ["part", "failed", "good", "toxic"]
    rows = store(
        judged.join(marks, F.col("doc_id") == F.col("labelled_id"), "left").select(
            "doc_id", "part", "j.failed", "j.digest", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("good", "toxic")]
        ),
        "judged-texts",
    )
    every = rows.groupBy(*group).agg(F.count("*").alias("all_rows"), F.lit(0).cast("long").alias("firsts"))
    first = rows.groupBy("digest").agg(F.min(F.struct("doc_id", *group)).alias("first")).select("first.*")
    counted = every.unionByName(
        first.groupBy(*group).agg(F.lit(0).cast("long").alias("all_rows"), F.count("*").alias("firsts"))
    ).groupBy(*group).agg(F.sum("all_rows").alias("all_rows"), F.sum("firsts").alias("firsts"))
    split = F.array(
        F.struct("failed", F.col("firsts").alias("rows")),
        F.struct((F.col("failed") + _REPEATED).alias("failed"), (F.col("all_rows") - F.col("firsts")).alias("rows")),
    )
    return counted.select("part", "good", "toxic", F.explode(split).alias("s")).select(
        "part", "s.failed", "s.rows", (F.col("good") * F.col("s.rows")).alias("good"),
        (F.col("toxic") * F.col("s.rows")).alias("toxic"),
    )


def audit_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The effect of each of the five filters on every source, in all orders.

    ``filter_order`` is one text such as ``ABCDE``. An empty table gives no rows.
    """
    audit = audit_filters(count_failures(docs, labels), FILTERS, marked=("good", "toxic"))
    return audit.withColumn("filter_order", F.array_join("filter_order", ""))
