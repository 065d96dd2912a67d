"""What each of several filters removes, in every order in which they can be applied.

Rows are reduced to counts per set of failed filters, so the audit of any number of rows
works on at most 2^n counts per part. What the first steps of an order remove is the
removal of a coalition of filters; the difference of two coalitions is one step.
"""

from __future__ import annotations

import json
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def shapley_weights(n: int) -> list[list[int]]:
    """For each of ``n`` players the factor of every coalition's worth in n! times its Shapley value.

    The values are the least-squares fit of an additive game to the worth of all
    coalitions, each weighted by the Shapley kernel, that shares out the worth of the
    whole exactly. Its normal equations with one multiplier for that constraint are solved
    in rationals, for all worths at once. Coalitions are bit sets; the empty one is worth 0.
    """
    everyone = (1 << n) - 1
    rows = [[Fraction(0)] * (n + 1 + everyone + 1) for _ in range(n + 1)]
    for players in range(1, everyone):
        size = players.bit_count()
        weight = Fraction(n - 1, comb(n, size) * size * (n - size))
        members = [i for i in range(n) if players >> i & 1]
        for i in members:
            rows[i][n + 1 + players] += weight
            for j in members:
                rows[i][j] += weight
    for i in range(n):
        rows[i][n] = rows[n][i] = Fraction(1)
    rows[n][n + 1 + everyone] = Fraction(1)
    for i in range(n + 1):
        pivot = next(r for r in range(i, n + 1) if rows[r][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for r in range(n + 1):
            if r != i and rows[r][i]:
                rows[r] = [x - rows[r][i] * y for x, y in zip(rows[r], rows[i], strict=True)]
    return [[int(x * factorial(n)) for x in row[n + 1:]] for row in rows[:n]]


def audit_filters(
    failures: DataFrame, names: list[str], part: str = "part", failed: str = "failed", rows: str = "rows",
    marked: tuple[str, ...] = (),
) -> DataFrame:
    """Counts for every part, order of the filters and step.

    ``failures`` holds counted groups: ``part``; ``failed``, the set of filters that their
    rows fail, with bit i for ``names[i]``; ``rows``, how many they are; and for each column
    of ``marked`` how many of them carry that mark. Groups of the same part and set add up.

    Returns ``part``; ``filter_order``, the names in order; ``step`` from 1 and its
    ``filter``; ``kept`` after this step; ``removed`` by it; ``redundant``, rows that fail
    the filter but were removed before; ``unique_fails``, rows that fail this filter only;
    ``<mark>_lost`` for each mark; and ``shapley``, what the filter removes in all orders
    together. A part without rows has none here either.
    """
    coalitions = F.sequence(F.lit(0), F.lit((1 << len(names)) - 1))
    fails = F.col(failed).bitwiseAND(F.col("coalition")) != 0
    lost = [f"{mark}_lost" for mark in marked]
    worth = (
        failures.withColumn("coalition", F.explode(coalitions))
        .groupBy(F.col(part).alias("part"), "coalition")
        .agg(
            F.sum(rows).cast("long").alias("all_rows"),
            F.sum(F.when(fails, F.col(rows)).otherwise(0)).cast("long").alias("removed"),
            F.sum(F.when(F.col(failed) == F.col("coalition"), F.col(rows)).otherwise(0)).cast("long").alias("alone"),
            *[F.sum(F.when(fails, F.col(m)).otherwise(0)).cast("long").alias(c) for m, c in zip(marked, lost, strict=True)],
        )
    )
    # one row per part; coalition c stands at place c, as every group takes part in all of them
    parts = worth.groupBy("part").agg(
        F.sort_array(F.collect_list(F.struct("coalition", "all_rows", "removed", "alone", *lost))).alias("worth")
    )
    weights = F.from_json(F.lit(json.dumps(shapley_weights(len(names)))), "array<array<long>>")
    products = F.transform(weights, lambda w: F.zip_with(F.col("worth.removed"), w, lambda x, y: x * y))
    shares = F.transform(products, lambda p: F.aggregate(p, F.lit(0).cast("long"), lambda x, y: x + y))
    orders = [
        {"order": order, "coalitions": [sum(1 << names.index(n) for n in order[:k]) for k in range(len(names) + 1)]}
        for order in permutations(names)
    ]
    # one literal, as thousands of small ones take seconds to plan
    literal = F.from_json(F.lit(json.dumps(orders)), "array<struct<order: array<string>, coalitions: array<int>>>")
    steps = (
        parts.withColumn("shares", shares)
        .select("part", "worth", "shares", F.explode(literal).alias("o"))
        .select("part", "worth", "shares", "o", F.posexplode("o.order").alias("before", "filter"))
        .select(
            "part", "before", "filter", "shares", F.col("o.order").alias("filter_order"), F.col("worth").alias("w"),
            F.col("o.coalitions")[F.col("before")].alias("earlier"), F.col("o.coalitions")[F.col("before") + 1].alias("now"),
        )
        .select("*", F.col("w")[F.col("earlier")].alias("was"), F.col("w")[F.col("now")].alias("is"),
                F.col("w")[F.col("now") - F.col("earlier")].alias("own"))
    )
    index = F.array_position(F.lit(names), F.col("filter")).cast("int") - 1
    removed = F.col("is.removed") - F.col("was.removed")
    return steps.select(
        "part", "filter_order", (F.col("before") + 1).alias("step"), "filter",
        (F.col("is.all_rows") - F.col("is.removed")).alias("kept"),
        removed.alias("removed"),
        (F.col("own.removed") - removed).alias("redundant"),
        F.col("own.alone").alias("unique_fails"),
        *[(F.col("is")[c] - F.col("was")[c]).alias(c) for c in lost],
        F.col("shares")[index].alias("shapley"),
    )
