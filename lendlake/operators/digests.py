"""Finding where two tables differ without joining them: trees of digests over key ranges.

A leaf digests the rows of 2**10 neighbouring keys, a node above it those of 64
nodes below. Equal digests mean equal rows, so a comparison walks down from the
top and only opens nodes that differ. A system can keep its tree and hand that
over instead of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAF_BITS = 10
FANOUT_BITS = 6
LEVELS = 5


def key_range(key: str, level: int = 0) -> F.Column:
    """Number of the node that holds ``key`` at a level; leaves are level 0."""
    return F.shiftright(F.col(key).cast("long"), LEAF_BITS + level * FANOUT_BITS)


def digest_tree(rows: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Digests of ``key`` and ``columns``: ``level``, ``node``, ``rows`` and two checksums.

    Rows count as often as they occur, in any order. Rows with a null key are left out.
    """
    # A null leaves a hash as it is, so each column also tells whether it is null.
    parts = [part for c in (key, *columns) for part in (F.col(c), F.col(c).isNull())]
    code = F.xxhash64(*parts)
    leaves = rows.where(F.col(key).isNotNull()).groupBy(key_range(key).alias("_leaf")).agg(
        F.count("*").alias("_n"), F.sum(code.cast("decimal(20,0)")).alias("_sum"), F.bit_xor(code).alias("_xor")
    )
    nodes = F.array(
        *[F.struct(F.lit(i).alias("level"), F.shiftright("_leaf", i * FANOUT_BITS).alias("node")) for i in range(LEVELS)]
    )
    return leaves.withColumn("_at", F.explode(nodes)).groupBy("_at.level", "_at.node").agg(
        F.sum("_n").alias("rows"), F.sum("_sum").cast("decimal(38,0)").alias("total"), F.bit_xor("_xor").alias("mix")
    )


def differing_ranges(a: DataFrame, b: DataFrame) -> DataFrame:
    """Leaves (column ``leaf``) whose rows differ between two trees."""
    opened = None
    for level in reversed(range(LEVELS)):
        sides = []
        for tree in (a, b):
            nodes = tree.where(F.col("level") == level).select("node", F.struct("rows", "total", "mix").alias("digest"))
            if opened is not None:
                nodes = nodes.withColumn("_parent", F.shiftright("node", FANOUT_BITS)).join(opened, "_parent", "left_semi")
            sides.append(nodes)
        left, right = (s.select("node", F.col("digest").alias(name)) for s, name in zip(sides, ("_a", "_b")))
        opened = left.join(right, "node", "full").where(~F.col("_a").eqNullSafe(F.col("_b"))).select(
            F.col("node").alias("_parent")
        )
    return opened.withColumnRenamed("_parent", "leaf")
