"""Streaming process-event jobs: hourly stage counts and the late-event
quarantine."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions.text import clean_code, micros_between
from lendlake.schemas import FLOW_EVENTS
from lendlake.streaming.common import (
    batch_log_writer,
    latest_per_key_in_log,
    read_batch_log,
    read_landing,
    run_until_caught_up,
)


def hourly_stage_counts(events: DataFrame) -> DataFrame:
    """Distinct event_ids per one-hour event-time window and stage.

    Streaming deduplication on (event_id, stage, window) drops redeliveries.
    Events always update their own window, however late they arrive, so the
    state keeps every window and key it has seen.
    """
    windowed = events.select("event_id", clean_code("stage").alias("stage"), "event_at").withColumn(
        "window_start", F.window("event_at", "1 hour").start
    )
    distinct = windowed.dropDuplicates(["event_id", "stage", "window_start"])
    return distinct.groupBy("window_start", "stage").agg(F.count("*").alias("events"))


def stream_stage_counts_hourly(
    spark: SparkSession, source_dir: str, work_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Maintain hourly stage counts from event files landing in ``source_dir``;
    each batch logs the windows it updated. Returns the current counts."""
    counts = hourly_stage_counts(read_landing(spark, source_dir, FLOW_EVENTS, files_per_batch))
    log_root = os.path.join(work_dir, "updated_windows")
    run_until_caught_up(counts, batch_log_writer(log_root), os.path.join(work_dir, "checkpoint"))
    log = read_batch_log(spark, log_root)
    if log is None:
        return spark.createDataFrame([], "window_start timestamp_ntz, stage string, events bigint")
    return latest_per_key_in_log(log, ["window_start", "stage"]).select(
        F.col("window_start").cast("timestamp_ntz"), "stage", "events"
    )


def late_deliveries(events: DataFrame, max_delay_hours: float = 1.0) -> DataFrame:
    """Deliveries that arrived more than ``max_delay_hours`` after the event."""
    delay = micros_between("event_at", "ingested_at") / F.lit(3.6e9)
    return events.select(
        "event_id", clean_code("stage").alias("stage"), "event_at", "ingested_at", delay.alias("delay_hours")
    ).where(F.col("delay_hours") > F.lit(max_delay_hours))


def stream_late_event_quarantine(
    spark: SparkSession,
    source_dir: str,
    work_dir: str,
    files_per_batch: int | None = None,
    max_delay_hours: float = 1.0,
) -> DataFrame:
    """Divert late deliveries to a quarantine table and pass on-time ones to
    the main event table. Returns the quarantine."""
    quarantine_root = os.path.join(work_dir, "quarantine")
    main_root = os.path.join(work_dir, "events")
    delay = micros_between("event_at", "ingested_at") / F.lit(3.6e9)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch_log_writer(quarantine_root)(late_deliveries(batch, max_delay_hours), batch_id)
        batch_log_writer(main_root)(batch.where(~(delay > F.lit(max_delay_hours))), batch_id)

    events = read_landing(spark, source_dir, FLOW_EVENTS, files_per_batch)
    run_until_caught_up(events, sink, os.path.join(work_dir, "checkpoint"), output_mode="append")
    log = read_batch_log(spark, quarantine_root)
    if log is None:
        return spark.createDataFrame(
            [], "event_id bigint, stage string, event_at timestamp_ntz, ingested_at timestamp_ntz, delay_hours double"
        )
    return log.drop("batch_id")
