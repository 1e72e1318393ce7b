"""Streaming drawdown state and running daily totals.

Drawdown rows arrive in ingestion order; a draw's current row is the one
with the latest ``requested_at`` seen so far (ties: later ``ingested_at``,
then the smaller cleaned status). ``current_rows`` keeps that row per draw in
the streaming state store. The daily totals also need the row a new one
replaces, so ``current_row_changes`` keeps the different rows of each draw (a
few status changes) and emits the replaced row (sign -1) and the new one
(sign +1). Both are JVM aggregations. Exact repeats and older rows change
nothing, so the final state does not depend on arrival order or batch
boundaries.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendlake.functions.text import clean_code, descending_text
from lendlake.schemas import DRAW_REQUESTS
from lendlake.streaming.common import (
    batch_log_writer,
    latest_per_key_in_log,
    read_batch_log,
    read_landing,
    run_until_caught_up,
)

STATE_COLUMNS = [
    "draw_id", "app_id", "borrower_id", "amount", "term_months", "status", "requested_at", "biz_date",
    "ingested_at",
]
STATE_SCHEMA = T.StructType([DRAW_REQUESTS[c] for c in STATE_COLUMNS])


def _draw_order() -> list[Column]:
    """Order key of a draw's rows with cleaned status: its maximum is the first
    row of the batch draw order (columns where smaller wins are negated or
    reversed)."""
    return [
        F.col("requested_at"),
        F.col("ingested_at"),
        descending_text("status").alias("_status"),
        (-F.col("amount")).alias("_amount"),
        descending_text("merchant_id", null_wins=False).alias("_merchant"),
        descending_text("fail_reason", null_wins=False).alias("_reason"),
        (-F.col("app_id")).alias("_app"),
        (-F.col("borrower_id")).alias("_borrower"),
        (-F.col("term_months")).alias("_term"),
        (-F.unix_date("biz_date")).alias("_day"),
    ]


def current_row_changes(rows: DataFrame) -> DataFrame:
    """Stream of (sign, row) changes of each draw's current row.

    Every row is kept with the time of its micro-batch, which a replayed batch
    keeps. Without the rows of the running batch, the largest is the row that
    was current before; of equal rows the one that came first is the largest,
    so a repeat is no change."""
    batch = -F.unix_micros(F.current_timestamp())
    seen = F.collect_set(F.struct(*_draw_order(), "_batch", "status"))
    cleaned = rows.withColumn("status", clean_code("status")).withColumn("_batch", batch)
    draws = cleaned.groupBy("draw_id").agg(seen.alias("_seen"))
    latest = draws.select(
        "draw_id",
        F.array_max("_seen").alias("_new"),
        F.array_max(F.filter("_seen", lambda r: r["_batch"] != batch)).alias("_old"),
    ).where(F.col("_new._batch") == batch)
    signed = F.array(F.struct(F.lit(-1).alias("sign"), F.col("_old").alias("row")),
                     F.struct(F.lit(1).alias("sign"), F.col("_new").alias("row")))
    changes = latest.select("draw_id", F.inline(signed)).where("row is not null")
    return changes.select(
        "sign",
        "draw_id",
        (-F.col("row._app")).alias("app_id"),
        (-F.col("row._borrower")).alias("borrower_id"),
        (-F.col("row._amount")).alias("amount"),
        (-F.col("row._term")).alias("term_months"),
        "row.status",
        "row.requested_at",
        F.date_from_unix_date(-F.col("row._day")).alias("biz_date"),
        "row.ingested_at",
    )


def current_rows(rows: DataFrame) -> DataFrame:
    """Streaming aggregation keeping each draw's current row in the state
    store, entirely inside the JVM. In update mode every micro-batch emits the
    current row of each draw it touched."""
    cleaned = rows.withColumn("status", clean_code("status"))
    latest = F.max_by(F.struct(*[c for c in STATE_COLUMNS if c != "draw_id"]), F.struct(*_draw_order()))
    return cleaned.groupBy("draw_id").agg(latest.alias("_row")).select("draw_id", "_row.*")


def stream_draw_state(
    spark: SparkSession, source_dir: str, work_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Maintain the table of each draw's current row from the files landing in
    ``source_dir``; ``work_dir`` holds the checkpoint and the change log.
    Returns the table after everything available has been processed."""
    changes = current_rows(read_landing(spark, source_dir, DRAW_REQUESTS, files_per_batch))
    log = os.path.join(work_dir, "changes")
    run_until_caught_up(changes, batch_log_writer(log), os.path.join(work_dir, "checkpoint"))
    return current_draw_table(spark, work_dir)


def current_draw_table(spark: SparkSession, work_dir: str) -> DataFrame:
    """The maintained table: the latest logged row of each draw."""
    log = read_batch_log(spark, os.path.join(work_dir, "changes"))
    if log is None:
        return spark.createDataFrame([], STATE_SCHEMA)
    return latest_per_key_in_log(log, ["draw_id"]).select(*STATE_COLUMNS)


def day_deltas(changes: DataFrame) -> DataFrame:
    """Per business day, what a batch of current-row changes adds to the day
    totals (a replaced row subtracts from its old day)."""
    success = F.col("status") == "SUCCESS"
    return changes.groupBy("biz_date").agg(
        F.sum("sign").cast("bigint").alias("requests"),
        F.sum(F.when(success, F.col("sign")).otherwise(0)).cast("bigint").alias("successes"),
        F.sum(F.when(success & F.col("amount").isNotNull(), F.col("amount") * F.col("sign"))).alias("drawn_amount"),
    )


def stream_daily_draw_totals(
    spark: SparkSession, source_dir: str, work_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Running per-day totals of current draws, updated after each batch.

    Each batch adds its day deltas to the totals that the batch before it left
    and stores the sums under its own batch id, so a replayed batch adds nothing
    twice and no batch reads more than one row a day. The totals of the days it
    touched are emitted beside them.
    """
    totals_root = os.path.join(work_dir, "totals")
    emitted_root = os.path.join(work_dir, "updated_totals")

    def sink(batch: DataFrame, batch_id: int) -> None:
        days = day_deltas(batch).withColumn("touched", F.lit(True))
        if batch_id:
            before = spark.read.parquet(os.path.join(totals_root, f"batch_id={batch_id - 1}"))
            days = days.unionByName(before.withColumn("touched", F.lit(False)))
        batch_log_writer(totals_root)(sum_deltas(days), batch_id)
        totals = spark.read.parquet(os.path.join(totals_root, f"batch_id={batch_id}"))
        batch_log_writer(emitted_root, lambda t: t.where("touched and requests > 0").drop("touched"))(totals, batch_id)

    changes = current_row_changes(read_landing(spark, source_dir, DRAW_REQUESTS, files_per_batch))
    run_until_caught_up(changes, sink, os.path.join(work_dir, "checkpoint"))
    log = read_batch_log(spark, totals_root)
    if log is None:
        return spark.createDataFrame([], "biz_date date, requests bigint, successes bigint, drawn_amount decimal(28,2)")
    last = log.agg(F.max("batch_id")).first()[0]
    return log.where(F.col("batch_id") == last).where("requests > 0").drop("batch_id", "touched")


def sum_deltas(days: DataFrame) -> DataFrame:
    """Day totals from earlier totals and new deltas, and whether a delta touched the day."""
    return days.groupBy("biz_date").agg(
        F.sum("requests").cast("bigint").alias("requests"),
        F.sum("successes").cast("bigint").alias("successes"),
        F.coalesce(F.sum("drawn_amount"), F.lit(0)).cast("decimal(28,2)").alias("drawn_amount"),
        F.bool_or("touched").alias("touched"),
    )
