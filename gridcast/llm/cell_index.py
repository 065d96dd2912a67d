"""An inverted multi-index over vectors: exact search by inner product, best cells first."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np

_ROUNDS = 4
#: Rows that are scored together; smaller steps stop earlier but cost more calls.
_STEP = 1024


class _Codebook:
    """Centres of one half of the vectors, and how far their members lie from them."""

    def __init__(self, half: np.ndarray, size: int):
        self.centres = half[np.linspace(0, len(half) - 1, min(size, len(half))).astype(int)].copy()
        for _ in range(_ROUNDS):
            self.codes = self._nearest(half)
            counts = np.bincount(self.codes, minlength=len(self.centres))
            order = np.argsort(self.codes, kind="stable")
            used = np.flatnonzero(counts)
            begins = (np.cumsum(counts) - counts)[used]
            self.centres[used] = np.add.reduceat(half[order], begins, axis=0) / counts[used, None]
        self.codes = self._nearest(half)
        self.radii = np.zeros(len(self.centres))
        np.maximum.at(self.radii, self.codes, np.linalg.norm(half - self.centres[self.codes], axis=1))

    def _nearest(self, half: np.ndarray) -> np.ndarray:
        squares = (self.centres**2).sum(axis=1) / 2
        steps = range(0, len(half), 8192)
        return np.concatenate([np.argmax(half[i:i + 8192] @ self.centres.T - squares, axis=1) for i in steps])

    def bounds(self, query: np.ndarray) -> np.ndarray:
        """The largest inner product that a member of each centre can have with ``query``."""
        return self.centres @ query + np.linalg.norm(query) * self.radii


class CellIndex:
    """Vectors in cells, one per pair of centres of their two halves.

    Centres are fitted to the indexed rows themselves, so the index needs no training and
    every row is in it. ``ids`` and ``labels`` accompany the rows of ``vectors``.
    """

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, centres: int = 16):
        self._middle = vectors.shape[1] // 2
        self._books = [_Codebook(vectors[:, :self._middle], centres), _Codebook(vectors[:, self._middle:], centres)]
        cells = self._books[0].codes * centres + self._books[1].codes
        order = np.lexsort((ids, cells))
        self._centres, self._ends = centres, np.searchsorted(cells[order], np.arange(centres * centres + 1))
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        # sums of rounded products may pass a bound by this share of the vectors' lengths
        self._slack = 1e-12 * np.linalg.norm(vectors, axis=1).max(initial=0.0)

    def visit(self, query: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """Rows by falling bound of their cells: places, inner products, and a bound for all later rows.

        A heap merges the two halves' sorted bounds, so only the cells that are visited
        are ever ordered.
        """
        halves = [self._books[0].bounds(query[:self._middle]), self._books[1].bounds(query[self._middle:])]
        first, second = (np.argsort(-h, kind="stable") for h in halves)
        one, other = halves[0][first].tolist(), halves[1][second].tolist()
        first, second = (first * self._centres).tolist(), second.tolist()
        slack = self._slack * float(np.linalg.norm(query))
        heap, found, held = [(-one[0] - other[0], 0, 0)], [], 0
        while heap:
            _, a, b = heapq.heappop(heap)
            if b + 1 < len(other):
                heapq.heappush(heap, (-one[a] - other[b + 1], a, b + 1))
            if b == 0 and a + 1 < len(one):
                heapq.heappush(heap, (-one[a + 1] - other[0], a + 1, 0))
            cell = first[a] + second[b]
            begin, end = self._ends[cell], self._ends[cell + 1]
            if begin < end:
                found.append(np.arange(begin, end))
                held += end - begin
            if held >= _STEP or (held and not heap):
                places = np.concatenate(found)
                yield places, self.vectors[places] @ query, -heap[0][0] + slack if heap else -np.inf
                found, held = [], 0


class BestRows:
    """The ``size`` best rows with a score from ``lowest`` to ``highest``; ties go to the smaller id."""

    def __init__(self, size: int, lowest: float = -np.inf, highest: float = np.inf):
        self._size, self._lowest, self._highest = size, lowest, highest
        self.ids, self.scores = np.empty(0, np.int64), np.empty(0)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        fits = (scores >= self._least()) & (scores <= self._highest)
        if fits.any():
            ids, scores = np.concatenate((self.ids, ids[fits])), np.concatenate((self.scores, scores[fits]))
            best = np.lexsort((ids, -scores))[:self._size]
            self.ids, self.scores = ids[best], scores[best]

    def _least(self) -> float:
        return self.scores[-1] if len(self.scores) == self._size else self._lowest

    def certified(self, bound: float) -> bool:
        """Whether no row with a score of at most ``bound`` can change the result."""
        return self._lowest > self._highest or bound < self._least()
