"""One-pass frequency sketch for heavy keys."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Keys holding at least ``min_share`` of the non-null rows of ``key``.

    Returns ``key`` and ``approx_rows``, which overcounts by at most a
    twentieth of ``min_share`` of the rows. Every key at or above
    ``min_share`` is reported; no key below 95% of it is. Each task keeps a
    frequent-items sketch whose size follows from ``min_share``, not from the
    data; Spark's largest sketch allows a ``min_share`` down to 0.00006.
    """
    tracked = math.ceil(60 / min_share)
    longest = math.ceil(1.1 / min_share)
    name = key.replace("`", "``")
    sketch = df.where(F.col(key).isNotNull()).agg(
        F.expr(f"approx_top_k(`{name}`, {longest}, {tracked})").alias("top"), F.count("*").alias("rows")
    )
    return (
        sketch.select("rows", F.explode("top").alias("top"))
        .where(F.col("top.count") >= F.col("rows") * F.lit(min_share))
        .select(F.col("top.item").alias(key), F.col("top.count").alias("approx_rows"))
    )
