"""Fingerprints of texts by context-triggered piecewise hashing, and their likeness.

A text is cut wherever the hash of the last eight bytes ends in enough zero bits, so an
edit moves only the cuts beside it. Each piece gives one character of a signature. The
number of zero bits, the block size, grows with the text; a fingerprint holds the
signatures of two neighbouring sizes, so texts of somewhat different length still compare.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from gridcast.llm.hashing import mix

#: Most characters of a signature.
LENGTH = 64
#: Two signatures only count as alike if they share a run of so many characters.
COMMON = 4
_REACH = 8
_BLOCK = 1 << 20
_SYMBOLS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", dtype=np.uint8)
_SALT = np.uint64(0x9E3779B97F4A7C15)


def _windows(text: bytes) -> Iterator[np.ndarray]:
    """A hash of each byte with the seven before it, in blocks, so that memory stays bounded."""
    for at in range(0, len(text), _BLOCK):
        before = text[max(0, at - _REACH + 1): at].rjust(_REACH - 1, b"\0")
        data = np.frombuffer(before + text[at: at + _BLOCK], dtype=np.uint8)
        yield mix(np.ndarray(len(data) - _REACH + 1, "<u8", data, strides=(1,)) + _SALT)


def _cuts(text: bytes, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes at which a text may be cut, and the sum of all hashes up to each, with the end last."""
    mask, total = np.uint64((1 << bits) - 1), np.zeros(1, dtype=np.uint64)
    hashes, sums = [], []
    for windows in _windows(text):
        places = np.flatnonzero(windows & mask == 0)
        until = np.cumsum(windows)
        hashes.append(windows[places])
        sums.append(until[places] + total)
        total = total + until[-1:]
    return np.concatenate(hashes), np.concatenate([*sums, total])


def _signature(hashes: np.ndarray, sums: np.ndarray, bits: int) -> str:
    """One character for each piece; what follows the last cut is a piece too."""
    ends = sums[:-1][hashes & np.uint64((1 << bits) - 1) == 0]
    if not len(ends) or ends[-1] != sums[-1]:
        ends = np.append(ends, sums[-1])
    pieces = np.diff(ends, prepend=np.uint64(0))
    return _SYMBOLS[mix(pieces) >> np.uint64(58)].tobytes().decode("ascii")


def fingerprint_bytes(text: bytes) -> str:
    """``bits:signature:signature``: the smallest number of zero bits that gives at most
    ``LENGTH`` pieces, with its signature and that of one bit more. Empty for an empty text."""
    if not text:
        return "0::"
    least = max(0, (len(text) // LENGTH).bit_length() - 2)
    hashes, sums = _cuts(text, least)
    while least and len(hashes) < LENGTH:  # repetitive texts have fewer places to cut
        least = max(0, least - 4)
        hashes, sums = _cuts(text, least)
    bits = least
    while np.count_nonzero(hashes & np.uint64((1 << bits) - 1) == 0) >= LENGTH:
        bits += 1
    return f"{bits}:{_signature(hashes, sums, bits)}:{_signature(hashes, sums, bits + 1)}"


def fingerprint(text: Column | str) -> Column:
    """Fingerprint of a whole text; equal texts have equal ones. A missing text counts as empty."""

    @F.pandas_udf("string")
    def compute(texts: pd.Series) -> pd.Series:
        return texts.map(fingerprint_bytes)

    column = F.col(text) if isinstance(text, str) else text
    return compute(F.coalesce(column, F.lit("")).cast("binary"))


def likeness(one: Column | str, other: Column | str) -> Column:
    """How alike two columns of fingerprints are, from 0 to 1, by the edit distance of their signatures.

    Signatures of the same block size are compared, at most two pairs; the more alike pair
    counts. Fingerprints without a block size in common, and signatures without a common
    run of ``COMMON`` characters, or of all if they have fewer, are not alike: 0. Equal
    fingerprints give 1, those of empty texts included.
    """
    one, other = (F.col(c) if isinstance(c, str) else c for c in (one, other))
    a, b = F.split(one, ":"), F.split(other, ":")
    apart = a[0].cast("int") - b[0].cast("int")
    pairs = (
        F.when(apart == 0, F.greatest(_alike(a[1], b[1]), _alike(a[2], b[2])))
        .when(apart == 1, _alike(a[1], b[2]))
        .when(apart == -1, _alike(a[2], b[1]))
        .otherwise(0.0)
    )
    return F.when(one == other, 1.0).otherwise(pairs)


def _alike(one: Column, other: Column) -> Column:
    shorter, longer = F.least(F.length(one), F.length(other)), F.greatest(F.length(one), F.length(other))
    run = F.greatest(F.least(shorter, F.lit(COMMON)), F.lit(1))
    starts = F.sequence(F.lit(1), F.greatest(F.length(one) - run + 1, F.lit(1)))
    shared = F.exists(starts, lambda at: F.contains(other, F.substring(one, at, run)))
    return F.when((shorter > 0) & shared, 1 - F.levenshtein(one, other) / longer).otherwise(0.0)
