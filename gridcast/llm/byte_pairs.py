"""Byte-level BPE: the distinct words of many texts are merged together, by ranks."""

from __future__ import annotations

import base64
import hashlib
import struct
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.tokens import SPLIT_PATTERN, split_chunks

#: Longer words are rare and would take long to merge pair by pair; the library encodes them.
LONGEST_WORD = 48
_WORDS = regex.compile(SPLIT_PATTERN)
#: Rows whose words are merged together, and words of one length in one array.
_ROWS, _WORDS_AT_ONCE = 2_000, 10_000
#: Chunks of text that a task remembers before it starts anew.
_MOST_CHUNKS = 400_000
_NO_TOKEN = np.iinfo(np.int64).max


def read_ranks(rank_file: str) -> dict[bytes, int]:
    """Tokens and their ranks, which are also their ids."""
    with open(rank_file, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class WordMerger:
    """Merges words from their bytes: in each turn, the pair of the lowest rank, the first of equal ones."""

    def __init__(self, ranks: dict[bytes, int]):
        self._bytes = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        pairs = sorted(
            (ranks[token[:at]] << 32 | ranks[token[at:]], rank)
            for token, rank in ranks.items() for at in range(1, len(token)) if token[:at] in ranks and token[at:] in ranks
        )
        self._pairs, self._merged = np.array([*pairs, (_NO_TOKEN, _NO_TOKEN)], dtype=np.int64).T.copy()

    def _rank(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Rank of the token that each two ids form together."""
        pair = one << 32 | other
        at = np.searchsorted(self._pairs, pair)
        return np.where(self._pairs[at] == pair, self._merged[at], _NO_TOKEN)

    def merge(self, words: Iterable[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """Each word with its ids as little-endian unsigned 32-bit integers."""
        by_length = defaultdict(list)
        for word in words:
            by_length[len(word)].append(word)
        for same in by_length.values():
            for at in range(0, len(same), _WORDS_AT_ONCE):
                yield from self._merge_equally_long(same[at: at + _WORDS_AT_ONCE])

    def _merge_equally_long(self, words: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        left = np.arange(len(words))
        parts = self._bytes[np.frombuffer(b"".join(words), dtype=np.uint8)].reshape(len(words), -1)
        # a last column without a token, so that single parts have a lowest rank too
        ranks = np.pad(self._rank(parts[:, :-1], parts[:, 1:]), ((0, 0), (0, 1)), constant_values=_NO_TOKEN)
        while len(left):
            at = ranks.argmin(axis=1)
            lowest = ranks[np.arange(len(left)), at]
            whole, size = lowest == _NO_TOKEN, 4 * parts.shape[1]
            ids = parts[whole].astype("<u4").tobytes()
            yield from ((words[w], ids[k * size: (k + 1) * size]) for k, w in enumerate(left[whole]))

            left, parts, ranks, at, lowest = (x[~whole] for x in (left, parts, ranks, at, lowest))
            column = np.arange(parts.shape[1] - 1)
            kept = column + (column > at[:, None])
            parts, ranks = np.take_along_axis(parts, kept, axis=1), np.take_along_axis(ranks, kept, axis=1)
            parts[np.arange(len(left)), at] = lowest
            ranks[:, -1:] = _NO_TOKEN
            for shift in (-1, 0):  # the pairs that the merged part forms with its neighbours
                row = np.flatnonzero((at + shift >= 0) & (at + shift < parts.shape[1] - 1))
                first = at[row] + shift
                ranks[row, first] = self._rank(parts[row, first], parts[row, first + 1])


def encode_texts(docs: DataFrame, rank_file: str) -> DataFrame:
    """Encode every text and decode its ids again.

    Takes ``doc_id`` and ``text`` of ``docs`` and ignores other columns; returns per row
    ``doc_id, n_tokens, ids_sha256, decoded_sha256``, digests of the little-endian unsigned
    32-bit ids and of the decoded bytes. A missing text counts as an empty one.

    Words are cut by the vocabulary's split pattern. Texts stay in the task that reads them;
    nothing is shuffled or stored. A task merges the distinct new words of many texts at once.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        _encoder(read_ranks(rank_file)), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


class _WordIds:
    """Ids of words, as little-endian unsigned 32-bit integers."""

    def __init__(self, ranks: dict[bytes, int], merger: WordMerger):
        self._ranks, self._merger, self._library = ranks, merger, None

    def encode(self, words: set[str]) -> dict[str, bytes]:
        short, ids = [], {}
        for word in words:
            data = word.encode()
            if data in self._ranks:
                ids[word] = struct.pack("<I", self._ranks[data])
            elif len(data) <= LONGEST_WORD:
                short.append(data)
            else:
                self._library = self._library or tiktoken.Encoding("ranks", pat_str=r"(?s).+", mergeable_ranks=self._ranks, special_tokens={})
                ids[word] = np.array(self._library.encode_ordinary(word), dtype="<u4").tobytes()
        ids.update((word.decode(), merged) for word, merged in self._merger.merge(short))
        return ids


def _encoder(ranks: dict[bytes, int]):
    merger = WordMerger(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = np.array(sorted(ranks, key=ranks.get), dtype=object)
        word_ids = _WordIds(ranks, merger)
        known: dict[str, bytes] = {}  # ids of chunks that follow a space
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS):
                part = batch.slice(at, _ROWS)
                if len(known) > _MOST_CHUNKS:
                    known = {}
                texts = [split_chunks(text) for text in part.column("text").to_pylist()]
                firsts = [_WORDS.findall(first) for first, _ in texts]
                new = {chunk: _WORDS.findall(f" {chunk}") for chunk in set().union(*(rest for _, rest in texts)).difference(known)}
                ids_of = word_ids.encode(set().union(*firsts, *new.values()))
                known.update((chunk, b"".join(map(ids_of.__getitem__, words))) for chunk, words in new.items())

                counts, digests, decoded = [], [], []
                for first, (_, rest) in zip(firsts, texts, strict=True):
                    ids = b"".join([*map(ids_of.__getitem__, first), *map(known.__getitem__, rest)])
                    counts.append(len(ids) // 4)
                    digests.append(hashlib.sha256(ids).hexdigest())
                    decoded.append(hashlib.sha256(b"".join(pieces[np.frombuffer(ids, dtype="<u4")])).hexdigest())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(digests, pa.string()), pa.array(decoded, pa.string())],
                    names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
                )

    return encode
