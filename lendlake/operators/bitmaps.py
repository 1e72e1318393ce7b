"""Exact distinct counts that can be added up: one bitmap of ids per group.

Distinct counts of single days don't add up to that of a month, but their bitmaps
merge. Stored daily, they answer for any period and any subtotal without another
look at the ledger. An id sets one bit; ids that lie close together share a
bitmap of 4 KB, so this suits ids that are numbered without large gaps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def id_bitmaps(df: DataFrame, by: Sequence[str], id_col: str) -> DataFrame:
    """The distinct ids of each group, as rows of ``by``, ``bucket`` and ``ids``. Null ids don't count."""
    known = df.where(F.col(id_col).isNotNull())
    return known.groupBy(*by, F.bitmap_bucket_number(id_col).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(id_col)).alias("ids")
    )


def merge_bitmaps(bitmaps: DataFrame, by: Sequence[str]) -> DataFrame:
    """Bitmaps of fewer, larger groups."""
    return bitmaps.groupBy(*by, "bucket").agg(F.bitmap_or_agg("ids").alias("ids"))


def count_ids(bitmaps: DataFrame, by: Sequence[str], out: str = "ids") -> DataFrame:
    """Exact number of distinct ids per group of ``by``, whatever groups the bitmaps were built for."""
    merged = merge_bitmaps(bitmaps, by)
    return merged.groupBy(*by).agg(F.sum(F.bitmap_count("ids")).alias(out))


def rolling_counts(
    bitmaps: DataFrame, by: Sequence[str], day: str, periods: dict[str, int], first: F.Column, last: F.Column
) -> DataFrame:
    """Distinct ids of the last n days, for every day from ``first`` to ``last`` and group.

    ``periods`` names each count with its number of days. A window holds one bucket
    of one group, so at most one bitmap a day.
    """
    days = F.explode(F.sequence(first, last)).alias(day)
    grid = bitmaps.select(*by, "bucket").distinct().select(*by, "bucket", days)
    # Groups may be null, as a total's product is.
    same = [grid[c].eqNullSafe(bitmaps[c]) for c in (*by, "bucket", day)]
    dense = grid.join(bitmaps, same, "left").select(*[grid[c] for c in (*by, "bucket", day)], "ids")
    order = Window.partitionBy(*by, "bucket").orderBy(day)
    counts = {
        name: F.coalesce(F.bitmap_count(F.bitmap_or_agg("ids").over(order.rowsBetween(1 - n, 0))), F.lit(0))
        for name, n in periods.items()
    }
    return dense.withColumns(counts).groupBy(*by, day).agg(*[F.sum(name).alias(name) for name in periods])
