"""Connected components of an edge table that no single machine has to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.llm.common import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (columns a, b: long) with its component's least node.

    Returns ``node``, ``root`` for each node that is not its own root. Alternates
    the large-star and small-star steps until the edges no longer change; each
    round is saved to the shared folder. Loops and repeated edges are ignored,
    and an empty table gives an empty result.
    """
    edges = saved(_ordered(edges.select("a", "b")), "components")
    seen = _signature(edges)
    while True:
        edges = saved(_small_star(_large_star(edges)), "components")
        now = _signature(edges)
        if now == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = now


def _ordered(edges: DataFrame) -> DataFrame:
    """Each edge once, from the greater node to the lesser."""
    return (
        edges.where("a != b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's greater neighbours to the least node it knows."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return _ordered(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its lesser neighbours to the least of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return _ordered(moved.union(least.select("a", F.col("m").alias("b"))))


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())
