"""Signature trees: hierarchical token bitmaps that find similar sets without comparing all.

A tree orders sets by size and keeps, for every node, the OR of the token bitmaps
below it, the range of set sizes and the largest number of tokens that shared a bit.
Two nodes are opened together only if some pair below them could still overlap enough.
"""

from __future__ import annotations

import numpy as np

_LEAF = 16
_FANOUT = 4


def _bitmaps(sets: list[np.ndarray], bits: int) -> np.ndarray:
    maps = np.zeros((len(sets), bits // 8), dtype=np.uint8)
    for row, tokens in zip(maps, sets, strict=True):
        flags = np.zeros(bits, dtype=bool)
        flags[(tokens % np.uint64(bits)).astype(np.int64)] = True
        row[:] = np.packbits(flags)
    return maps.view(np.uint64)


def _ones(maps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(maps).sum(axis=-1, dtype=np.int64)


class SignatureTree:
    """Sets of 64-bit tokens, each sorted and without repeats."""

    def __init__(self, sets: list[np.ndarray]):
        self.order = np.argsort([len(s) for s in sets], kind="stable")
        self.sets = [sets[i] for i in self.order]
        sizes = np.array([len(s) for s in self.sets], dtype=np.int64)
        bits = 1 << max(8, min(15, int(4 * sizes.mean()).bit_length()))
        maps = _bitmaps(self.sets, bits)
        spare = sizes - _ones(maps)
        # levels[0] holds the sets themselves, every further level the nodes above it
        self.levels = [(maps, sizes, sizes, spare)]
        step = _LEAF
        while len(self.levels[-1][0]) > 1:
            maps, low, high, spare = self.levels[-1]
            at = np.arange(0, len(maps), step)
            self.levels.append((
                np.bitwise_or.reduceat(maps, at, axis=0), np.minimum.reduceat(low, at),
                np.maximum.reduceat(high, at), np.maximum.reduceat(spare, at),
            ))
            step = _FANOUT

    def _children(self, level: int, node: int) -> np.ndarray:
        step = _LEAF if level == 1 else _FANOUT
        return np.arange(node * step, min((node + 1) * step, len(self.levels[level - 1][0])))

    def _possible(self, level: int, left: np.ndarray, right: np.ndarray, share: float) -> np.ndarray:
        """Matrix of node pairs below which a pair could reach the Jaccard similarity ``share``.

        An intersection has at most as many tokens as common bits, plus the tokens that
        share a bit with another one, and no more than the smaller set.
        """
        maps, low, high, spare = self.levels[level]
        common = _ones(maps[left][:, None, :] & maps[right][None, :, :])
        common += np.minimum(spare[left][:, None], spare[right][None, :])
        most = np.minimum(common, np.minimum(high[left][:, None], high[right][None, :]))
        least = low[left][:, None] + low[right][None, :]
        larger = np.maximum(low[left][:, None], low[right][None, :])
        return (most * (1 + share) >= share * least - 1e-6) & (most >= share * larger - 1e-6)

    def groups(self, percent: int) -> np.ndarray:
        """Group number of every set, where sets of Jaccard similarity ``percent`` link.

        Pairs already in one group are not compared again. The numbers are positions of
        group members in the list the tree was built from.
        """
        group = np.arange(len(self.sets))
        top = len(self.levels) - 1
        open_pairs = [(top, 0, 0)] if top else []
        while open_pairs:
            level, a, b = open_pairs.pop()
            left, right = self._children(level, a), self._children(level, b)
            fits = self._possible(level - 1, left, right, percent / 100)
            if a == b:
                fits = np.triu(fits, k=1 if level == 1 else 0)
            if level > 1:
                open_pairs.extend((level - 1, int(left[i]), int(right[j])) for i, j in np.argwhere(fits))
                continue
            for i, j in np.argwhere(fits & (group[left][:, None] != group[right][None, :])):
                x, y = left[i], right[j]
                if group[x] != group[y] and _similar(self.sets[x], self.sets[y], percent):
                    group[group == group[y]] = group[x]
        found = np.empty(len(group), dtype=np.int64)
        found[self.order] = self.order[group]
        return found


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    both = np.concatenate((a, b))
    both.sort(kind="stable")
    shared = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * shared >= percent * (len(both) - shared)
