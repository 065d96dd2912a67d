"""Splits rows by whether they can have a partner in a join, so that only these are shuffled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: More keys than bits cost shuffles, as more rows seem to have a partner; joins stay exact.
_BITS = 1 << 25


def split_by_keys(rows: DataFrame, key: Column, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose ``key`` may be among ``keys``, and the rest, which surely has none of them.

    ``key`` and the only column of ``keys`` are 64-bit hashes. Every executor gets a bit set
    of fixed size (4 MB) of the keys. All rows of one key go to the same part.
    """
    def word(value: Column) -> Column:
        return F.shiftright(value.bitwiseAND(F.lit(_BITS - 1)), 6)

    def bit(value: Column) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("long"), value.bitwiseAND(F.lit(63)).cast("int"))

    value = F.col(keys.columns[0])
    marks = keys.groupBy(word(value).alias("word")).agg(F.bit_or(bit(value)).alias("bits"))
    marked = rows.select(F.struct("*").alias("row"), key.alias("key")).join(F.broadcast(marks), word(F.col("key")) == F.col("word"), "left")
    found = F.coalesce(F.col("bits").bitwiseAND(bit(F.col("key"))) != 0, F.lit(False))
    return marked.where(found).select("row.*"), marked.where(~found).select("row.*")
