"""Matching two queues of amounts, such as debts and payments, first come first served.

Laid end to end, the amounts of a queue cover a line; two queues of one key share
an amount where their entries overlap. The line is cut at every start and end,
and each cut takes the entries that cover it from the last start at or before it.
That search runs per stretch of the line and is carried across stretches, so a
key that holds a large share of all rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlake.operators.ledger import running_before
from lendlake.session import shared_dir


def _cuts(queue: DataFrame, keys: list[str], order_by: list[str], entry: str, chunk: Column) -> DataFrame:
    """Where each entry of a queue starts, and where it ends unless another one follows."""
    placed = running_before(queue, keys, order_by, chunk, {"_start": F.col("_amount")})
    start = F.struct(F.col("_start").cast("decimal(28,2)").alias("at"), F.struct(F.lit(1).alias("open"), F.col(entry).alias("id")).alias("entry"))
    end = F.struct(
        (F.col("_start") + F.col("_amount")).cast("decimal(28,2)").alias("at"),
        F.struct(F.lit(0).alias("open"), F.lit(None).cast(queue.schema[entry].dataType).alias("id")).alias("entry"),
    )
    return placed.select(*keys, F.explode(F.array(start, end)).alias("_cut")).select(*keys, "_cut.*")


def match_queues(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    left_entry: tuple[str, str, str],
    right_entry: tuple[str, str, str],
    stretch: int = 100_000,
) -> DataFrame:
    """Amounts that entries of two queues share: keys, both ids and ``amount``.

    An entry is named by its id, time and amount columns; amounts are positive.
    Entries queue by time, then id. What an entry has left over when the other
    queue is used up is one more row with the other id null. ``stretch`` is the
    length of line searched at a time.
    """
    sides = []
    for queue, (entry, time, amount) in ((left, left_entry), (right, right_entry)):
        rows = queue.select(*keys, entry, F.col(time).alias("_time"), F.col(amount).alias("_amount"))
        sides.append(_cuts(rows, keys, ["_time", entry], entry, F.to_date("_time")))
    blank = [F.lit(None).cast(side.schema["entry"].dataType) for side in sides]
    points = sides[0].select(*keys, "at", F.col("entry").alias("_l"), blank[1].alias("_r")).union(
        sides[1].select(*keys, "at", blank[0].alias("_l"), F.col("entry").alias("_r"))
    )
    points = points.groupBy(*keys, "at").agg(F.max("_l").alias("_l"), F.max("_r").alias("_r"))
    # Read twice below: by stretch and point by point.
    shared_dir(left.sparkSession)
    points = points.withColumn("_part", F.floor(F.col("at") / stretch)).checkpoint(eager=True)

    parts = points.groupBy(*keys, "_part").agg(
        F.min("at").alias("_first"), *[F.max_by(s, F.when(F.col(s).isNotNull(), F.col("at"))).alias(f"_last{s}") for s in ("_l", "_r")]
    )
    across = Window.partitionBy(*keys).orderBy("_part")
    before = across.rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        *keys, "_part", F.lead("_first").over(across).alias("_following"),
        *[F.last(f"_last{s}", ignorenulls=True).over(before).alias(f"_held{s}") for s in ("_l", "_r")],
    )
    inner = Window.partitionBy(*keys, "_part").orderBy("at")
    so_far = inner.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    held = {s: F.coalesce(F.last(s, ignorenulls=True).over(so_far), F.col(f"_held{s}")) for s in ("_l", "_r")}
    length = F.coalesce(F.lead("at").over(inner), F.col("_following")) - F.col("at")
    return points.join(parts, [*keys, "_part"]).select(
        *keys, held["_l"]["id"].alias(left_entry[0]), held["_r"]["id"].alias(right_entry[0]),
        length.cast("decimal(18,2)").alias("amount"),
    ).where(F.col("amount").isNotNull() & (F.col(left_entry[0]).isNotNull() | F.col(right_entry[0]).isNotNull()))
