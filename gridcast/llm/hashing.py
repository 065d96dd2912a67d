"""Vectorised 64-bit hashes of words and word shingles of one text.

Words are runs of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return; A-Z count as a-z. The hashes depend on nothing but the text, so they
agree between workers, runs and machines.
"""

from __future__ import annotations

import numpy as np

_BLOCK = 1 << 20
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SPACES = np.frombuffer(b" \t\n\x0b\x0c\r", dtype=np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Finalise 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * _MULTIPLIER)
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    values[_SPACES] = 0
    return values


_VALUES = _byte_values()
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[_SPACES] = True
_BASE = 0x2545F4914F6CDD1D
_POWERS = np.full(_BLOCK, _BASE, dtype=np.uint64)
_POWERS[0] = 1
np.multiply.accumulate(_POWERS, out=_POWERS)
_INVERSES = np.full(_BLOCK, pow(_BASE, -1, 1 << 64), dtype=np.uint64)
_INVERSES[0] = 1
np.multiply.accumulate(_INVERSES, out=_INVERSES)


def _block_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of every word of a block no longer than the power table."""
    edge = np.flatnonzero(np.diff(_IS_SPACE[data], prepend=True, append=True))
    starts, ends = edge[::2], edge[1::2]
    if not len(starts):
        return np.empty(0, np.uint64), starts, ends
    weighted = _VALUES[data] * _POWERS[: len(data)]
    return mix(np.add.reduceat(weighted, starts) * _INVERSES[starts]), starts, ends


def find_words(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of every word, in order, as byte positions.

    Long texts are hashed in blocks that end at white space, so memory stays bounded;
    a single word longer than a block is hashed as the pieces it is cut into.
    """
    data = np.frombuffer(text, dtype=np.uint8)
    if len(data) <= _BLOCK:
        return _block_words(data)
    found, at = [], 0
    while at < len(data):
        end = min(at + _BLOCK, len(data))
        if end < len(data):
            spaces = np.flatnonzero(_IS_SPACE[data[at:end]])
            end = at + int(spaces[-1]) + 1 if len(spaces) else end
        hashes, starts, ends = _block_words(data[at:end])
        found.append((hashes, starts + at, ends + at))
        at = end
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash per run of ``size`` words; fewer words give one hash of them all."""
    if not len(words):
        return words
    size = min(size, len(words))
    total = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for k in range(size):
        total *= np.uint64(0xD6E8FEB86659FD93)
        total += words[k: len(words) - size + 1 + k]
    return mix(total)


def shingle_set(text: bytes | None, size: int) -> np.ndarray:
    """Sorted distinct shingle hashes of a text; empty for a missing or blank one."""
    found = shingle_hashes(find_words(text or b"")[0], size)
    found.sort()
    return found[np.concatenate(([True], found[1:] != found[:-1]))] if len(found) else found
