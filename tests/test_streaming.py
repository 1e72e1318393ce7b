"""Stream jobs over landing folders the tests fill: out-of-order arrival,
repeats, late rows and restarts converge to the batch answer."""

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from lendlake.operators.ledger import current_draws
from lendlake.schemas import DRAW_REQUESTS, FLOW_EVENTS
from lendlake.streaming import draws, events
from tests.oracle import rows_of_spark

T0 = dt.datetime(2026, 3, 1, 9, 0, 0)
H = dt.timedelta(hours=1)


def draw(draw_id, status, req, ing, amount="10.00", day=None):
    return (draw_id, 1, 7, Decimal(amount) if amount else None, 6, status, None, "M-1", req, day or req.date(), ing)


def land(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


DRAW_FILES = [
    [draw("a", "PROCESSING", T0, T0), draw("b", "SUCCESS", T0, T0), draw("b", "SUCCESS", T0, T0)],
    # the final row of "a" moves it to the next business day; "c" arrives late
    [draw("a", " success", T0 + 30 * H, T0 + 30 * H), draw("c", "FAILED", T0 - 48 * H, T0 + 31 * H)],
    # an older row of "a" arriving last changes nothing
    [draw("a", "FAILED", T0 - H, T0 + 40 * H), draw("d", "SUCCESS", T0, T0 + 41 * H, amount=None)],
]


def batch_current(spark, rows):
    frame = spark.createDataFrame([r for f in rows for r in f], DRAW_REQUESTS)
    return current_draws(frame).select(*draws.STATE_COLUMNS)


def test_draw_state_survives_restart_and_matches_batch(spark, scratch):
    landing, work = os.path.join(scratch, "landing"), os.path.join(scratch, "work")
    for i, rows in enumerate(DRAW_FILES[:2]):
        land(spark, landing, f"f{i}", rows, DRAW_REQUESTS)
    first = draws.stream_draw_state(spark, landing, work)
    assert rows_of_spark(first) == rows_of_spark(batch_current(spark, DRAW_FILES[:2]))
    land(spark, landing, "f2", DRAW_FILES[2], DRAW_REQUESTS)
    after_restart = draws.stream_draw_state(spark, landing, work)
    assert rows_of_spark(after_restart) == rows_of_spark(batch_current(spark, DRAW_FILES))
    rerun = draws.stream_draw_state(spark, landing, work)
    assert rows_of_spark(rerun) == rows_of_spark(after_restart)


def test_daily_totals_move_draws_between_days_without_double_counting(spark, scratch):
    landing, work = os.path.join(scratch, "landing"), os.path.join(scratch, "work")
    for i, rows in enumerate(DRAW_FILES[:2]):
        land(spark, landing, f"f{i}", rows, DRAW_REQUESTS)
    draws.stream_daily_draw_totals(spark, landing, work)
    land(spark, landing, "f2", DRAW_FILES[2], DRAW_REQUESTS)
    totals = draws.stream_daily_draw_totals(spark, landing, work)
    expected = (
        batch_current(spark, DRAW_FILES)
        .groupBy("biz_date")
        .agg(
            F.count("*").alias("requests"),
            F.count_if(F.col("status") == "SUCCESS").alias("successes"),
            F.coalesce(F.sum(F.when(F.col("status") == "SUCCESS", F.col("amount"))), F.lit(0))
            .cast("decimal(28,2)").alias("drawn_amount"),
        )
    )
    assert rows_of_spark(totals.select("biz_date", "requests", "successes", "drawn_amount")) == rows_of_spark(expected)
    day1 = {r.biz_date: (r.requests, r.successes) for r in totals.collect()}
    assert day1[T0.date()] == (2, 2)


def test_each_batch_emits_the_totals_of_the_days_it_changed(spark, scratch, capsys):
    landing, work = os.path.join(scratch, "landing"), os.path.join(scratch, "work")
    # after the usual files: a repeat of the current row of "b", then a newer one in which "b" has failed
    files = [[], *DRAW_FILES, [DRAW_FILES[0][1]], [draw("b", "FAILED", T0 + H, T0 + 50 * H)]]
    for i, rows in enumerate(files):
        land(spark, landing, f"f{i}", rows, DRAW_REQUESTS)
        draws.stream_daily_draw_totals(spark, landing, work, files_per_batch=1)
    day, before, after = T0.date(), (T0 - 48 * H).date(), (T0 + 30 * H).date()
    emitted = {}
    for r in spark.read.parquet(os.path.join(work, "updated_totals")).collect():
        emitted.setdefault(r.batch_id, {})[r.biz_date] = (r.requests, r.successes, r.drawn_amount)
    ten, none = Decimal("10.00"), Decimal("0.00")
    assert emitted == {
        1: {day: (2, 1, ten)},
        2: {day: (1, 1, ten), before: (1, 0, none), after: (1, 1, ten)},
        3: {day: (2, 2, ten)},
        5: {day: (2, 1, none)},
    }
    draws.current_row_changes(spark.createDataFrame(DRAW_FILES[0], DRAW_REQUESTS)).explain()
    plan = capsys.readouterr().out
    assert "Aggregate" in plan and "Pandas" not in plan  # a Python call a draw would take milliseconds each


def event(event_id, stage, at, ingested):
    return (event_id, 1, 7, stage, "gw-a1", at, ingested, None, None)


def test_hourly_stage_counts_count_late_events_and_redeliveries_once(spark, scratch):
    landing, work = os.path.join(scratch, "landing"), os.path.join(scratch, "work")
    land(spark, landing, "f0", [event(1, "APPLY", T0, T0), event(2, "apply ", T0 + dt.timedelta(minutes=5), T0)],
         FLOW_EVENTS)
    events.stream_stage_counts_hourly(spark, landing, work)
    # made-up redelivery of event 1 and an event arriving two days late
    land(spark, landing, "f1", [event(1, "APPLY", T0, T0 + 5 * H), event(3, "REVIEW", T0, T0 + 48 * H)], FLOW_EVENTS)
    got = {(r.window_start, r.stage): r.events for r in events.stream_stage_counts_hourly(spark, landing, work).collect()}
    assert got == {(T0, "APPLY"): 2, (T0, "REVIEW"): 1}


def test_late_events_go_to_quarantine_and_on_time_ones_pass(spark, scratch):
    landing, work = os.path.join(scratch, "landing"), os.path.join(scratch, "work")
    rows = [event(1, "APPLY", T0, T0 + dt.timedelta(minutes=59)), event(2, "DRAW", T0, T0 + 2 * H),
            event(2, "DRAW", T0, T0 + 3 * H), event(3, "REVIEW", T0, T0 + H)]
    land(spark, landing, "f0", rows, FLOW_EVENTS)
    quarantine = events.stream_late_event_quarantine(spark, landing, work)
    assert sorted((r.event_id, r.delay_hours) for r in quarantine.collect()) == [(2, 2.0), (2, 3.0)]
    main = spark.read.parquet(os.path.join(work, "events"))
    assert sorted(r.event_id for r in main.collect()) == [1, 3]


def test_events_count_however_late_and_whatever_the_batches(spark, scratch):
    files = [
        [event(1, "APPLY", T0, T0)],
        [event(2, "APPLY", T0 + 10 * H, T0 + 10 * H)],
        [event(4, "APPLY", T0 + 11 * H, T0 + 11 * H)],
        # made-up event two days late
        [event(3, "APPLY", T0, T0 + 48 * H)],
    ]
    for per_batch in (None, 1):
        landing, work = os.path.join(scratch, f"l{per_batch}"), os.path.join(scratch, f"w{per_batch}")
        for i, rows in enumerate(files):
            land(spark, landing, f"f{i}", rows, FLOW_EVENTS)
        got = events.stream_stage_counts_hourly(spark, landing, work, files_per_batch=per_batch)
        counts = {(r.window_start, r.stage): r.events for r in got.collect()}
        assert counts == {(T0, "APPLY"): 2, (T0 + 10 * H, "APPLY"): 1, (T0 + 11 * H, "APPLY"): 1}
