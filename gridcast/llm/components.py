"""Connected components of a graph given as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.tables import store


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links(a, b)`` with the smallest node it can reach.

    Returns ``node, component`` for each node of a link between two different nodes.
    Nodes are hooked to the smallest neighbour in turns: first the larger neighbours of
    each node, then its smaller ones, until every component is a star. The number of
    turns grows with the logarithm of the component size. Each turn is stored in the
    shared folder; the links themselves never leave the executors.
    """
    edges = _oriented(links.select("a", "b"))
    state, edges = None, store(edges, "links")
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            break
        state, edges = now, store(_small_star(_large_star(edges)), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct()
    )


def _oriented(links: DataFrame) -> DataFrame:
    """Distinct links from the larger to the smaller node."""
    return (
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return _oriented(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return _oriented(moved.union(least.select("a", F.col("m").alias("b"))))
