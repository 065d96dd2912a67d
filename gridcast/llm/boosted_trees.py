"""Gradient-boosted trees for two classes on a small table of numbers."""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    """Log-odds as a sum of trees of fixed depth, grown on quantile bins by Newton steps."""

    def __init__(self, rows: np.ndarray, positive: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2, bins: int = 32):
        cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in rows.T]
        binned = np.stack([np.searchsorted(c, column, side="left") for c, column in zip(cuts, rows.T, strict=True)], axis=1)
        self._depth, self._trees = depth, []
        odds = np.zeros(len(rows))
        for _ in range(trees):
            chance = 1 / (1 + np.exp(-odds))
            slope, curve = positive - chance, chance * (1 - chance)
            node = np.zeros(len(rows), dtype=np.int64)
            columns, values = np.zeros((1 << depth) - 1, dtype=np.int64), np.full((1 << depth) - 1, np.inf)
            for level in range(depth):
                for own in range(1 << level):
                    at = node == own
                    place = (1 << level) - 1 + own
                    best = self._split(binned[at], slope[at], curve[at], cuts) if at.sum() > 1 else None
                    if best:
                        columns[place], values[place] = best[0], cuts[best[0]][best[1]]
                place = (1 << level) - 1 + node
                node = 2 * node + (rows[np.arange(len(rows)), columns[place]] > values[place])
            leaves = rate * np.bincount(node, slope, 1 << depth) / (np.bincount(node, curve, 1 << depth) + 1)
            self._trees.append((columns, values, leaves))
            odds += leaves[node]

    @staticmethod
    def _split(binned: np.ndarray, slope: np.ndarray, curve: np.ndarray, cuts: list[np.ndarray]) -> tuple[int, int] | None:
        best, found = 1e-6, None
        for column, at in enumerate(cuts):
            if not len(at):
                continue
            left = np.cumsum(np.bincount(binned[:, column], slope, len(at) + 1))
            mass = np.cumsum(np.bincount(binned[:, column], curve, len(at) + 1))
            gain = left**2 / (mass + 1) + (left[-1] - left) ** 2 / (mass[-1] - mass + 1) - left[-1] ** 2 / (mass[-1] + 1)
            place = int(gain[:-1].argmax())
            if gain[place] > best:
                best, found = gain[place], (column, place)
        return found

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        odds, every = np.zeros(len(rows)), np.arange(len(rows))
        for columns, values, leaves in self._trees:
            node = np.zeros(len(rows), dtype=np.int64)
            for level in range(self._depth):
                place = (1 << level) - 1 + node
                node = 2 * node + (rows[every, columns[place]] > values[place])
            odds += leaves[node]
        return odds
