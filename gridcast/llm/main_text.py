"""Main text of web pages: boosted trees score every element, one cut of the tree decides."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from gridcast.llm.boosted_trees import BoostedTrees
from gridcast.llm.html_tree import Element, PageTree
from gridcast.llm.training_pages import training_page

TRAINING_PAGES = 600
_TOGETHER = 100


class _TrainingTree(PageTree):
    """Also notes which elements belong to the main text or hold it."""

    def __init__(self, html: str):
        self.main: set[int] = {0}
        super().__init__(html)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        before = len(self.elements)
        super().handle_starttag(tag, attrs)
        if len(self.elements) > before and ("data-main", None) in attrs:
            self.main.add(before)


class MainTextModel:
    """Learns from labelled pages which elements belong to the main text."""

    def __init__(self, pages: int = TRAINING_PAGES, seed: int = 5):
        r = random.Random(seed)
        trees = [_TrainingTree(training_page(r)) for _ in range(pages)]
        seen: tuple[Counter[str], Counter[str]] = (Counter(), Counter())
        for tree in trees:
            for i, element in enumerate(tree.elements):
                seen[i in tree.main].update({f"<{element.tag}>", *element.names})
        self._weights = {t: float(np.log((seen[1][t] + 1) / (seen[0][t] + 1))) for t in seen[0] | seen[1]}
        rows = np.concatenate([self._features(t.elements) for t in trees])
        labels = np.concatenate([[i in t.main for i in range(len(t.elements))] for t in trees]).astype(float)
        self._trees = BoostedTrees(rows, labels)

    def _features(self, elements: list[Element]) -> np.ndarray:
        """Per element: tag and attribute weights, also of those above it; text and links of
        its subtree against its size; depth, and its share among its siblings."""
        own = np.array([[sum(len(" ".join("".join(b).split())) for b in e.blocks.values()), e.link_chars, 1, e.children] for e in elements], dtype=float)
        under = own.copy()
        for i in range(len(elements) - 1, 0, -1):
            under[elements[i].parent] += under[i]
        tag = np.array([self._weights.get(f"<{e.tag}>", 0.0) for e in elements])
        names = np.array([[min(w), max(w)] for w in ([0.0, *(self._weights.get(n, 0.0) for n in e.names)] for e in elements)])
        above = np.zeros((len(elements), 2))
        for i, e in enumerate(elements[1:], 1):
            above[i] = min(above[e.parent, 0], names[e.parent, 0]), min(above[e.parent, 1], tag[e.parent])
        parent = np.array([max(0, e.parent) for e in elements])
        text, links, size, _ = under.T
        return np.column_stack([
            tag, names, above, np.log1p(text), np.log1p(own[:, 0]), links / (text + 1), np.log1p(text / size), np.log1p(size),
            [e.depth for e in elements], text / (text[parent] + 1), np.log1p(own[parent, 3]), tag[parent],
        ])

    def extract(self, pages: list[str]) -> list[str]:
        trees = [PageTree(p).elements for p in pages]
        odds = self._trees.log_odds(np.concatenate([self._features(t) for t in trees]))
        ends = np.cumsum([len(t) for t in trees])
        return [_kept_text(t, odds[end - len(t): end]) for t, end in zip(trees, ends, strict=True)]


def _kept_text(elements: list[Element], odds: np.ndarray) -> str:
    """Text of the best cut of the tree.

    An element can only stay if all those around it do, so each subtree is worth the odds
    of its element and of what is worth keeping below, and goes as a whole if that is
    not positive.
    """
    worth = odds.copy()
    for i in range(len(elements) - 1, 0, -1):
        worth[elements[i].parent] += max(0.0, worth[i])
    kept = np.zeros(len(elements), dtype=bool)
    blocks: dict[int, str] = {}
    for i, e in enumerate(elements):
        kept[i] = i == 0 or (kept[e.parent] and worth[i] > 0)
        if kept[i]:
            blocks |= {at: " ".join("".join(parts).split()) for at, parts in e.blocks.items()}
    return "\n\n".join(blocks[at] for at in sorted(blocks) if blocks[at])


@lru_cache(maxsize=1)
def main_text_model() -> MainTextModel:
    """The model of this process; the same seed gives the same model everywhere."""
    return MainTextModel()


def main_text(html: Column | str) -> Column:
    """Main text of a page: its blocks, joined by an empty line.

    Character references are decoded and white space inside a block becomes one space.
    A missing or empty page gives an empty text.
    """
    model = main_text_model()

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            pages = [p or "" for p in batch]
            yield pd.Series([t for at in range(0, len(pages), _TOGETHER) for t in model.extract(pages[at: at + _TOGETHER])], dtype=object)

    return extract(html)
