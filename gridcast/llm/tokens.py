"""Token ids of whole texts by a byte-level BPE vocabulary, encoding frequent chunks once."""

from __future__ import annotations

import json
import os
import re
import struct
from functools import lru_cache

import tiktoken

#: How the vocabulary's words are cut before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A space between two other characters always starts a token, so texts are cut there.
_CUT = re.compile(r"(?<=\S) (?=\S)")
_WIDE = re.compile(r"\s\s")
_MOST_CHUNKS = 50_000


def default_tokenizer_file() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def default_rank_file() -> str:
    """The same vocabulary as ranks, in the same folder."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _byte_of_symbol() -> dict[str, int]:
    """The printable stand-ins that byte-level vocabularies write for the 256 bytes."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    moved = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(moved)}


def load_encoding(tokenizer_file: str) -> tiktoken.Encoding:
    """The vocabulary of a tokenizer file whose ids follow the order of its merges.

    The file's special tokens are recognised inside texts, as its own library does.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        described = json.load(file)
    special = {t["content"]: t["id"] for t in described["added_tokens"]}
    byte = _byte_of_symbol()
    ranks = {bytes(map(byte.__getitem__, t)): i for t, i in described["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def split_chunks(text: str) -> tuple[str, list[str]]:
    """The chunk that begins a text, and the further ones without the space before each."""
    first, *rest = _CUT.split(text) if _WIDE.search(text) else text.split(" ")
    return first, rest


class ChunkEncoder:
    """Encodes texts as little-endian unsigned 32-bit ids, equal to those of the whole text at once.

    The first chunks seen are remembered, up to a fixed number; frequent words are soon
    among them.
    """

    def __init__(self, tokenizer_file: str):
        self._encoding = load_encoding(tokenizer_file)
        self._known: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        first, rest = split_chunks(text)
        known = self._known.get
        found = [known(chunk) or self._learn(chunk) for chunk in rest]
        return self._ids(first) + b"".join(found)

    def _learn(self, chunk: str) -> bytes:
        ids = self._ids(" " + chunk)
        if len(self._known) < _MOST_CHUNKS:
            self._known[chunk] = ids
        return ids

    def _ids(self, text: str) -> bytes:
        special = any(token in text for token in self._encoding.special_tokens_set)
        ids = self._encoding.encode(text, allowed_special="all") if special else self._encoding.encode_ordinary(text)
        return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=1)
def chunk_encoder(tokenizer_file: str) -> ChunkEncoder:
    """The encoder of this worker process."""
    return ChunkEncoder(tokenizer_file)
