"""Exact order statistics and modes that never gather a group in one task.

A group (a product, a stage, a month) may hold a large share of all rows, so
sorting each group in one window partition does not scale. ``exact_quantiles``
instead

1. counts each distinct value per group (a partial aggregation, so heavy
   repeats collapse map-side),
2. cuts each group's distinct values into balanced buckets using an
   approximate quantile sketch (bounded memory per group),
3. totals each bucket, which locates the bucket that holds each target rank,
4. ranks values exactly inside those buckets only.

The result is exact; the sketch only decides where the work is split.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlake.functions.text import micros_between
from lendlake.session import shared_dir


def value_counts(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Rows (``_n``) per group and distinct value, null included.

    Several aggregates read them; a reliable checkpoint in the shared folder
    computes the input once and cuts its lineage.
    """
    shared_dir(df.sparkSession)
    return df.groupBy(*group_cols, value_col).agg(F.count("*").alias("_n")).checkpoint(eager=True)


def distribution(
    df: DataFrame, group_cols: Sequence[str], value_col: str, percents: Mapping[str, int]
) -> DataFrame:
    """Per group: ``rows``, ``values`` (not null), ``mean``, ``largest`` and exact quantiles, from one pass over ``df``."""
    counted = value_counts(df, group_cols, value_col)
    v, n = F.col(value_col), F.col("_n")
    values = F.coalesce(F.sum(F.when(v.isNotNull(), n)), F.lit(0).cast("bigint"))
    base = counted.groupBy(*group_cols).agg(
        F.sum(n).alias("rows"), values.alias("values"), F.max(v).alias("largest"),
        F.try_divide(F.sum(v.cast("double") * n), F.nullif(values, F.lit(0)).cast("double")).alias("mean"),
    )
    return base.join(quantiles_of_counts(counted, group_cols, value_col, percents), list(group_cols), "left")


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percents: Mapping[str, int],
    buckets: int = 256,
) -> DataFrame:
    """``quantiles_of_counts`` of plain rows."""
    return quantiles_of_counts(value_counts(df, group_cols, value_col), group_cols, value_col, percents, buckets)


def quantiles_of_counts(
    counted: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percents: Mapping[str, int],
    buckets: int = 256,
) -> DataFrame:
    """Per group, for each ``name -> X``: the smallest value ``w`` such that at
    least X% of the group's non-null values are ``<= w``.

    That is the value of rank ``ceil(X * n / 100)`` in ascending order, with
    the rank computed in integer arithmetic. Groups without a non-null value
    produce no row.
    """
    g = list(group_cols)
    v = F.col(value_col)
    counted = counted.where(v.isNotNull())
    cut_points = [i / buckets for i in range(1, buckets)]
    totals = [F.sum("_n").alias("_total")]
    if cut_points:
        cuts = counted.groupBy(*g).agg(F.percentile_approx(value_col, cut_points, 10 * buckets).alias("_cuts"), *totals)
        bucket = F.size(F.filter("_cuts", lambda c: c < v))
    else:
        cuts = counted.groupBy(*g).agg(*totals)
        bucket = F.lit(0)
    bucketed = counted.join(cuts, g).withColumn("_bucket", bucket).drop("_cuts")

    per_bucket = bucketed.groupBy(*g, "_bucket", "_total").agg(F.sum("_n").alias("_bn"))
    before = Window.partitionBy(*g).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumn("_before", F.coalesce(F.sum("_bn").over(before), F.lit(0)))

    wanted = F.explode(
        F.array(*[F.struct(F.lit(name).alias("_name"), F.lit(int(x)).alias("_pct")) for name, x in percents.items()])
    )
    targets = (
        per_bucket.select(*g, "_bucket", "_bn", "_before", "_total", wanted.alias("_q"))
        .withColumn("_k", ((F.col("_q._pct") * F.col("_total") + 99) / 100).cast("bigint"))
        .where((F.col("_before") < F.col("_k")) & (F.col("_k") <= F.col("_before") + F.col("_bn")))
        .select(*g, "_bucket", "_before", F.col("_q._name").alias("_name"), "_k")
    )

    inside = bucketed.join(targets.select(*g, "_bucket").distinct(), [*g, "_bucket"], "left_semi")
    running = Window.partitionBy(*g, "_bucket").orderBy(value_col).rowsBetween(Window.unboundedPreceding, 0)
    ranked = inside.withColumn("_upto", F.sum("_n").over(running))
    hits = ranked.join(targets, [*g, "_bucket"]).where(F.col("_before") + F.col("_upto") >= F.col("_k"))
    return hits.groupBy(*g).agg(
        *[F.min(F.when(F.col("_name") == name, v)).alias(name) for name in percents]
    )


def most_frequent(df: DataFrame, group_cols: Sequence[str], value_col: str, out: str) -> DataFrame:
    """Per group, the most frequent non-null value, ties by the smaller value.

    Both steps are partial aggregations, so hot groups are combined map-side.
    """
    counts = (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(F.count("*").alias("_c"))
    )
    return counts.groupBy(*group_cols).agg(
        F.min_by(F.col(value_col), F.struct((-F.col("_c")).alias("c"), F.col(value_col).alias("v"))).alias(out)
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """(end - start) in seconds, with microseconds, as a double."""
    return micros_between(start, end).cast("double") / F.lit(1_000_000.0)
