"""Current versions of credit and drawdown records.

Both ledgers carry several rows per record: credit change rows (one per
version) and drawdown rows (a PROCESSING row and its final row, plus repeated
deliveries). Every report starts from the current row of each record.

The window is partitioned by the record key, whose groups hold a handful of
rows, and the ``row_number() == 1`` filter lets Spark insert a partial
window-group limit before the shuffle, so repeats are dropped map-side.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlake.functions.text import clean_code


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key under ``order_by``.

    ``order_by`` should end in a tie-breaker that is unique within a key, or
    the surviving row of a tie is only defined up to identical repeats.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def up_to(df: DataFrame, as_of: dt.date | None, date_col: str = "biz_date") -> DataFrame:
    """Rows dated on or before ``as_of``; all rows when it is None."""
    if as_of is None:
        return df
    return df.where(F.col(date_col) <= F.lit(as_of))


def current_credits(credit_apps: DataFrame, as_of: dt.date | None = None, clean: bool = True) -> DataFrame:
    """One row per app_id: its highest version, ties by later ``updated_at``.

    With ``clean`` the status is trimmed and upper-cased (empty stays empty).
    """
    cur = latest_per_key(
        up_to(credit_apps, as_of), ["app_id"], [F.col("version").desc(), F.col("updated_at").desc()]
    )
    if clean:
        cur = cur.withColumn("status", clean_code("status"))
    return cur


def draw_order() -> list[Column]:
    """Order of a draw's rows, current first: latest ``requested_at``, then
    later ``ingested_at``, then the smaller cleaned status. Repeated deliveries
    can still tie on all three while one copy lost a value; the remaining
    columns, smallest first and nulls last, prefer the copy that has one and fix
    the order completely, so reruns always keep the same row."""
    return [
        F.col("requested_at").desc(),
        F.col("ingested_at").desc(),
        F.col("status").asc(),
        F.col("amount").asc_nulls_last(),
        F.col("merchant_id").asc_nulls_last(),
        F.col("fail_reason").asc_nulls_last(),
        F.col("app_id").asc_nulls_last(),
        F.col("borrower_id").asc_nulls_last(),
        F.col("term_months").asc_nulls_last(),
        F.col("biz_date").asc_nulls_last(),
    ]


def current_draws(draw_requests: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """One row per draw_id, the first under ``draw_order``. The status is
    returned trimmed and upper-cased."""
    cleaned = up_to(draw_requests, as_of).withColumn("status", clean_code("status"))
    return latest_per_key(cleaned, ["draw_id"], draw_order())


def pending_as_one(status: Column) -> Column:
    """Count a draw that is still PROCESSING as PENDING."""
    return F.when(status == "PROCESSING", F.lit("PENDING")).otherwise(status)


def draw_totals(credits: DataFrame, draws: DataFrame) -> DataFrame:
    """Per app_id: count, exact amount and first time of the successful
    current draws made on or after the credit's decision.

    A few credit lines hold a large share of all draws, so draws are reduced
    to one row per credit and day before they meet the credits. The time of
    day matters only on the decision day, whose draws are compared one by one
    under the key (app_id, day). A null ``decided_at`` lets no draw qualify.
    """
    decided = credits.where(F.col("decided_at").isNotNull()).select(
        "app_id", "decided_at", F.to_date("decided_at").alias("_day")
    )
    success = draws.where(F.col("status") == "SUCCESS").select(
        "app_id", "amount", "requested_at", F.to_date("requested_at").alias("_day")
    )
    daily = (
        success.join(decided, ["app_id", "_day"], "left")
        .where(F.col("decided_at").isNull() | (F.col("requested_at") >= F.col("decided_at")))
        .groupBy("app_id", "_day")
        .agg(F.count("*").alias("_n"), F.sum("amount").alias("_amount"), F.min("requested_at").alias("_first"))
    )
    decision_days = decided.select("app_id", F.col("_day").alias("_decided_on"))
    return daily.join(decision_days, "app_id").where(F.col("_day") >= F.col("_decided_on")).groupBy("app_id").agg(
        F.sum("_n").alias("draws"),
        F.sum("_amount").cast("decimal(28,2)").alias("drawn_amount"),
        F.min("_first").alias("first_draw_at"),
    )


def with_draw_totals(credits: DataFrame, totals: DataFrame) -> DataFrame:
    """Left join per-credit draw totals; credits are never multiplied or dropped."""
    return (
        credits.join(totals, "app_id", "left")
        .withColumn("draws", F.coalesce(F.col("draws"), F.lit(0).cast("bigint")))
        .withColumn("drawn_amount", F.coalesce(F.col("drawn_amount"), F.lit(0).cast("decimal(28,2)")))
    )


def zero_money(col: Column) -> Column:
    """An exact sum that shows 0.00 instead of null when nothing was added."""
    return F.coalesce(col, F.lit(0).cast("decimal(28,2)"))


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double; null on a zero or null denominator."""
    return F.try_divide(num.cast("double"), F.nullif(den, F.lit(0)).cast("double"))


def previous_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: str,
    chunk: Column,
    out: str,
) -> DataFrame:
    """``lag(value)`` within ``keys`` ordered by ``order_by`` (which must be a
    unique order), computed without putting a whole key in one task.

    ``chunk`` must be monotone in the order (for example the day of the first
    order column). The lag is taken inside each (key, chunk); the first row of
    a chunk takes the last value of the key's previous non-empty chunk, found
    from a per-(key, chunk) summary whose size is bounded by the number of
    chunks, not of rows.
    """
    order = [F.col(c) for c in order_by]
    rows = df.withColumn("_chunk", chunk)
    inner = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    rows = rows.withColumns({"_prev": F.lag(value).over(inner), "_pos": F.row_number().over(inner)})
    last = rows.groupBy(*keys, "_chunk").agg(F.max_by(F.col(value), F.struct(*order)).alias("_last"))
    across = Window.partitionBy(*keys).orderBy("_chunk")
    carried = last.select(*keys, "_chunk", F.lag("_last").over(across).alias("_carried"))
    joined = rows.join(carried, [*keys, "_chunk"], "left")
    prev = F.when(F.col("_pos") == 1, F.col("_carried")).otherwise(F.col("_prev"))
    return joined.withColumn(out, prev).drop("_chunk", "_prev", "_pos", "_carried")


def running_before(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    chunk: Column,
    measures: dict[str, Column],
) -> DataFrame:
    """For each row, the sum of each measure over the earlier rows of its key
    (in ``order_by``, a unique order), without putting a whole key in one
    task: a running sum inside each (key, chunk) plus the totals of the key's
    earlier chunks, taken from a per-(key, chunk) summary. ``chunk`` must be
    monotone in the order."""
    order = [F.col(c) for c in order_by]
    rows = df.withColumn("_chunk", chunk).withColumns({f"_m_{n}": m for n, m in measures.items()})
    inner = Window.partitionBy(*keys, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumns({f"_in_{n}": F.coalesce(F.sum(f"_m_{n}").over(inner), F.lit(0)) for n in measures})
    totals = rows.groupBy(*keys, "_chunk").agg(*[F.sum(f"_m_{n}").alias(f"_t_{n}") for n in measures])
    earlier = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(
        *keys, "_chunk", *[F.coalesce(F.sum(f"_t_{n}").over(earlier), F.lit(0)).alias(f"_b_{n}") for n in measures]
    )
    out = rows.join(totals, [*keys, "_chunk"]).withColumns(
        {n: F.col(f"_in_{n}") + F.col(f"_b_{n}") for n in measures}
    )
    return out.drop("_chunk", *[f"_{p}_{n}" for p in ("m", "in", "b") for n in measures])


def carry_forward(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: str,
    chunk: Column,
    out: str,
) -> DataFrame:
    """For each row, the last non-null ``value`` among the earlier rows of its
    key (in ``order_by``, a unique order), computed per (key, chunk) and
    carried across chunks from a per-(key, chunk) summary, so no key is
    sorted in one task. ``chunk`` must be monotone in the order."""
    order = [F.col(c) for c in order_by]
    rows = df.withColumn("_chunk", chunk)
    inner = Window.partitionBy(*keys, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_in", F.last(value, ignorenulls=True).over(inner))
    last = rows.where(F.col(value).isNotNull()).groupBy(*keys, "_chunk").agg(
        F.max_by(F.col(value), F.struct(*order)).alias("_last")
    )
    chunks = rows.select(*keys, "_chunk").distinct().join(last, [*keys, "_chunk"], "left")
    earlier = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = chunks.select(*keys, "_chunk", F.last("_last", ignorenulls=True).over(earlier).alias("_carried"))
    joined = rows.join(carried, [*keys, "_chunk"])
    return joined.withColumn(out, F.coalesce(F.col("_in"), F.col("_carried"))).drop("_chunk", "_in", "_carried")
