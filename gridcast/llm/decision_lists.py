"""Decision lists learnt by sequential covering, with Spark counting every candidate test.

A list is an ordered set of rules; a rule is a conjunction of thresholds on numeric
columns. Learning reads only grouped counts, so all labelled rows take part and the
driver sees a few hundred numbers a step.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.llm.tables import store

MAX_RULES = 12
MAX_TESTS = 3
#: A rule is kept if so large a share of the rows it covers in the pruning part is positive.
MIN_PRECISION = 0.9
#: Thresholds tried for a column lie midway between its quantiles in either class.
_QUANTILES = [0.0, 0.01, *(q / 20 for q in range(1, 20)), 0.99, 1.0]


@dataclass(frozen=True)
class Threshold:
    """``column > value``, or ``column <= value`` where ``above`` is false."""

    column: str
    above: bool
    value: float

    def holds(self) -> Column:
        return F.col(self.column) > self.value if self.above else F.col(self.column) <= self.value

    def __str__(self) -> str:
        return f"{self.column} {'>' if self.above else '<='} {self.value:g}"


Rule = tuple[Threshold, ...]


def covers(rule: Rule) -> Column:
    """True where every threshold of the rule holds; false, never NULL, elsewhere."""
    held = F.lit(True)
    for test in rule:
        held = held & test.holds()
    return F.coalesce(held, F.lit(False))


def first_rule(rules: list[Rule]) -> Column:
    """The number, from 1, of the first rule that covers a row; 0 where none does."""
    found = F.lit(0)
    for number in range(len(rules), 0, -1):
        found = F.when(covers(rules[number - 1]), number).otherwise(found)
    return found.cast("int")


def learn_rules(rows: DataFrame, columns: list[str], positive: str, part: Column) -> list[Rule]:
    """Rules for the rows where the boolean column ``positive`` is true.

    Two thirds of the rows, by the hash of ``part``, grow rules and one third prunes
    them. A rule grows by the threshold of the largest information gain, loses its last
    thresholds where the pruning rows say so, and is kept while it is precise enough.
    Without positive rows, the list is empty.
    """
    rows = store(
        rows.where(F.col(positive).isNotNull()).select(
            *[F.col(c).cast("double").alias(c) for c in columns],
            F.col(positive).alias("positive"),
            (F.pmod(F.xxhash64(part), F.lit(3)) < 2).alias("grows"),
        ),
        "labelled-statistics",
    )
    cuts = _cuts(rows, columns)
    rules: list[Rule] = []
    left = rows
    while len(rules) < MAX_RULES:
        rule = _prune(left.where(~F.col("grows")), _grow(left.where("grows"), cuts))
        if not rule:
            break
        rules.append(rule)
        left = left.where(~covers(rule))
    return rules


def _cuts(rows: DataFrame, columns: list[str]) -> dict[str, list[float]]:
    found = rows.groupBy("positive").agg(*[F.percentile_approx(c, _QUANTILES, 1000).alias(c) for c in columns])
    cuts: dict[str, set[float]] = defaultdict(set)
    for row in found.collect():
        for column in columns:
            cuts[column].update(row[column] or [])
    ordered = {c: sorted(cuts[c]) for c in columns}
    return {c: [(a + b) / 2 for a, b in zip(at, at[1:])] for c, at in ordered.items() if len(at) > 1}


def _grow(rows: DataFrame, cuts: dict[str, list[float]]) -> Rule:
    rule: Rule = ()
    # the place of a value among its column's cuts, so that one grouping counts all thresholds
    places = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), _place(c, at).alias("place"))
        for c, at in cuts.items()
    ])) if cuts else None
    while places is not None and len(rule) < MAX_TESTS:
        counts: dict[str, list[list[int]]] = {c: [[0, 0] for _ in range(len(at) + 1)] for c, at in cuts.items()}
        for (column, place), yes, n in (
            rows.where(covers(rule)).select("positive", places.alias("p")).groupBy("p")
            .agg(F.count_if("positive"), F.count("*")).collect()
        ):
            counts[column][place] = [yes, n - yes]
        best = max(
            ((_gain(yes, no, sum(map(lambda x: x[0], at)), sum(map(lambda x: x[1], at))), Threshold(c, above, cuts[c][i]))
             for c, at in counts.items() for i in range(len(cuts[c])) for above in (True, False)
             for yes, no in [[sum(x[k] for x in (at[i + 1:] if above else at[: i + 1])) for k in (0, 1)]]),
            key=lambda x: (x[0], str(x[1])), default=(0.0, None),
        )
        if best[0] <= 0:
            break
        rule += (best[1],)
    return rule


def _place(column: str, cuts: list[float]) -> Column:
    """How many of the cuts lie below the value."""
    return F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut < F.col(column)))


def _gain(yes: int, no: int, all_yes: int, all_no: int) -> float:
    if not yes or not all_yes:
        return 0.0
    return yes * (math.log2(yes / (yes + no)) - math.log2(all_yes / (all_yes + all_no)))


def _prune(rows: DataFrame, rule: Rule) -> Rule:
    """The shortest prefix of the rule that serves the pruning rows best; empty if none is precise."""
    if not rule:
        return ()
    prefixes = [rule[:n] for n in range(1, len(rule) + 1)]
    counts = rows.agg(*[F.count_if(covers(p) & (F.col("positive") == yes)) for p in prefixes for yes in (True, False)]).first()
    scored = [(yes, no, p) for yes, no, p in zip(counts[::2], counts[1::2], prefixes, strict=True) if yes]
    if not scored:
        return ()
    yes, no, best = max(scored, key=lambda x: ((x[0] - x[1]) / (x[0] + x[1]), -len(x[2])))
    return best if yes >= MIN_PRECISION * (yes + no) else ()
