"""Two-way reconciliation of one record type held in two systems.

Each side is first reduced to one row per key (row count, and status and
amount when the key has exactly one row); that aggregation is partial, so a
key repeated many times collapses map-side. The two per-key tables are then
full-outer joined on the key. Both inputs of the join are already hash
partitioned by the key, so the join adds no shuffle of its own.

Rows with a null key are never joined: each side's null-key rows become one
NULL_KEY row carrying their count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VERDICTS = ["NULL_KEY", "DUPLICATE_KEY", "ONLY_A", "ONLY_B", "STATUS_DIFF", "AMOUNT_DIFF", "MATCH"]


def side_summary(df: DataFrame, key: str, status: Column, amount: str, suffix: str) -> DataFrame:
    """Per key (null included): rows, single-row status and amount, first day."""
    rows = F.count("*")
    return (
        df.select(F.col(key), status.alias("_status"), F.col(amount).alias("_amount"), "biz_date")
        .groupBy(key)
        .agg(
            rows.alias(f"rows_{suffix}"),
            F.when(rows == 1, F.min("_status")).alias(f"status_{suffix}"),
            F.when(rows == 1, F.min("_amount")).alias(f"amount_{suffix}"),
            F.min("biz_date").alias(f"first_biz_date_{suffix}"),
        )
    )


def verdict(rows_a: Column, rows_b: Column, status_a: Column, status_b: Column, amount_a: Column,
            amount_b: Column) -> Column:
    """First match wins: duplicate, one-sided, status, amount, then match."""
    return (
        F.when((rows_a > 1) | (rows_b > 1), F.lit("DUPLICATE_KEY"))
        .when(rows_b == 0, F.lit("ONLY_A"))
        .when(rows_a == 0, F.lit("ONLY_B"))
        .when(~status_a.eqNullSafe(status_b), F.lit("STATUS_DIFF"))
        .when(~amount_a.eqNullSafe(amount_b), F.lit("AMOUNT_DIFF"))
        .otherwise(F.lit("MATCH"))
    )


def compare_sides(a: DataFrame, b: DataFrame, key: str) -> DataFrame:
    """Full outer join of two side summaries on non-null keys with verdicts.

    Keeps ``first_biz_date_a`` and ``first_biz_date_b`` for callers that date
    each key.
    """
    joined = a.where(F.col(key).isNotNull()).join(b.where(F.col(key).isNotNull()), key, "full")
    zero = F.lit(0).cast("bigint")
    joined = joined.withColumns(
        {"rows_a": F.coalesce(F.col("rows_a"), zero), "rows_b": F.coalesce(F.col("rows_b"), zero)}
    )
    return joined.withColumn(
        "verdict",
        verdict(
            F.col("rows_a"), F.col("rows_b"), F.col("status_a"), F.col("status_b"), F.col("amount_a"),
            F.col("amount_b"),
        ),
    )


def null_key_rows(a: DataFrame, b: DataFrame, key: str) -> DataFrame:
    """One NULL_KEY row per side that has rows with a null key."""
    zero = F.lit(0).cast("bigint")
    side_a = a.where(F.col(key).isNull()).select(F.col(key), F.col("rows_a"), zero.alias("rows_b"))
    side_b = b.where(F.col(key).isNull()).select(F.col(key), zero.alias("rows_a"), F.col("rows_b"))
    return side_a.unionByName(side_b).withColumn("verdict", F.lit("NULL_KEY"))


def verdict_table(a: DataFrame, b: DataFrame, key: str = "app_id") -> DataFrame:
    """Per-key verdicts plus NULL_KEY rows, in the published column order."""
    cols = [key, "verdict", "status_a", "status_b", "amount_a", "amount_b", "rows_a", "rows_b"]
    keyed = compare_sides(a, b, key).select(*cols)
    nulls = null_key_rows(a, b, key).select(
        key,
        "verdict",
        F.lit(None).cast("string").alias("status_a"),
        F.lit(None).cast("string").alias("status_b"),
        F.lit(None).cast(a.schema["amount_a"].dataType).alias("amount_a"),
        F.lit(None).cast(b.schema["amount_b"].dataType).alias("amount_b"),
        "rows_a",
        "rows_b",
    )
    return keyed.unionByName(nulls)


def pair_matrix(verdicts: DataFrame) -> DataFrame:
    """Keys per verdict and pair of statuses (null is its own value)."""
    return verdicts.groupBy("verdict", "status_a", "status_b").agg(F.count("*").alias("key_count"))


def daily_totals(a: DataFrame, b: DataFrame, amount_a: str, amount_b: str) -> DataFrame:
    """Row counts and exact amount totals per business day for both sides.

    The sides are tagged and unioned, then summed with conditional aggregates
    in one grouping, so each day is one partial-aggregation key.
    """
    tagged = a.select("biz_date", F.lit("A").alias("_side"), F.col(amount_a).alias("_amount")).unionByName(
        b.select("biz_date", F.lit("B").alias("_side"), F.col(amount_b).alias("_amount"))
    )
    zero = F.lit(0).cast("decimal(28,2)")
    out = tagged.groupBy("biz_date").agg(
        F.count_if(F.col("_side") == "A").alias("rows_a"),
        F.count_if(F.col("_side") == "B").alias("rows_b"),
        F.coalesce(F.sum(F.when(F.col("_side") == "A", F.col("_amount"))), zero).alias("amount_a"),
        F.coalesce(F.sum(F.when(F.col("_side") == "B", F.col("_amount"))), zero).alias("amount_b"),
    )
    return out.withColumns(
        {
            "amount_diff": F.col("amount_a") - F.col("amount_b"),
            "balanced": (F.col("rows_a") == F.col("rows_b")) & (F.col("amount_a") == F.col("amount_b")),
        }
    )
