"""Jobs that write: reruns replace only their own output, resumes pick up
where a stop left off, and the gate withholds the report on failure."""

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from lendlake.plans import publishing
from lendlake.schemas import CREDIT_APPS, DRAW_REQUESTS, STATUS_CODES, STATUS_CORE, STATUS_MIRROR, TABLES
from lendlake.sources.sinks import complete_snapshots
from lendlake.sources.tables import read_table
from tests.oracle import assert_same, duck


def test_backfill_skips_complete_days_and_redoes_a_half_written_one(spark, sf_small, scratch):
    con = duck(sf_small)
    start, end = dt.date(2026, 6, 28), dt.date(2026, 7, 1)
    snapshots = os.path.join(scratch, "daily_risk_report")
    publishing.report_backfill(spark, sf_small, start, dt.date(2026, 6, 29), scratch)
    kept = os.path.getmtime(os.path.join(snapshots, "as_of=2026-06-28", "_SUCCESS"))
    # a stopped run: the folder of 2026-06-29 exists without its commit marker
    half = os.path.join(snapshots, "as_of=2026-06-29")
    os.makedirs(half)
    with open(os.path.join(half, "part-00000.parquet"), "wb") as handle:
        handle.write(b"not parquet")
    got = publishing.report_backfill(spark, sf_small, start, end, scratch)
    assert os.path.getmtime(os.path.join(snapshots, "as_of=2026-06-28", "_SUCCESS")) == kept
    assert complete_snapshots(spark, snapshots, "as_of") == ["2026-06-28", "2026-06-29", "2026-06-30"]
    last = "(SELECT max(biz_date) FROM credit_apps)"
    sql = publishing.REPORT_BACKFILL_SQL.replace(last, "DATE '2026-06-30'")
    assert_same(got, con, sql)


def write_tables(spark, folder, tables):
    for name, rows in tables.items():
        spark.createDataFrame(rows, TABLES[name]).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))


def clean_tables(day):
    at = dt.datetime.combine(day, dt.time(9))
    codes = [("core", "APPROVED", "APPROVED", "granted"), ("mirror", "20", "APPROVED", "授信通过")]
    credits = [(1, 11, "CASHLINE", "APPROVED", Decimal("100.00"), Decimal("100.00"), Decimal("0.100000"), at, at,
                day, 1, at)]
    draws = [("D1", 1, 11, Decimal("50.00"), 3, "SUCCESS", None, None, at, day, at)]
    core = [(1, day, "APPROVED", Decimal("100.00"), at)]
    mirror = [(1, day, "20", Decimal("100.00"), at)]
    borrowers = [(11, "王*", "150****0000", "N-01", 1, "salaried", Decimal("5000.00"), "app", at, at)]
    bands = [("C", 0, 3000, "medium"), ("B", 3000, None, "low")]
    return {"credit_apps": credits, "draw_requests": draws, "status_core": core, "status_mirror": mirror,
            "status_codes": codes, "borrowers": borrowers, "risk_bands": bands}


def test_gate_publishes_only_when_every_check_passes(spark, scratch):
    day = dt.date(2026, 3, 2)
    data = os.path.join(scratch, "data")
    tables = clean_tables(day)
    write_tables(spark, data, tables)
    checks = publishing.report_publication_gate(spark, data, day, os.path.join(scratch, "ok"))
    assert {(r.check_name, r.violations, r.passed) for r in checks.collect()} == {
        (name, 0, True) for name in publishing.GATE_CHECKS
    }
    assert complete_snapshots(spark, os.path.join(scratch, "ok", "daily_risk_report"), "as_of") == [day.isoformat()]

    faulty = dict(tables)
    faulty["draw_requests"] = tables["draw_requests"] * 2
    write_tables(spark, data, faulty)
    checks = publishing.report_publication_gate(spark, data, day, os.path.join(scratch, "bad"))
    failed = {r.check_name: r.violations for r in checks.where(~F.col("passed")).collect()}
    assert failed == {"repeated_draw_rows": 1}
    assert complete_snapshots(spark, os.path.join(scratch, "bad", "consistency_checks"), "as_of") == [day.isoformat()]
    assert complete_snapshots(spark, os.path.join(scratch, "bad", "daily_risk_report"), "as_of") == []


def test_daily_batch_publishes_a_clean_day(spark, scratch):
    day = dt.date(2026, 3, 2)
    at = dt.datetime.combine(day, dt.time(9))
    data, out = os.path.join(scratch, "data"), os.path.join(scratch, "out")
    more = {
        "rate_quotes": [(1, 11, "CASHLINE", Decimal("0.100000"), at, "app")],
        "flow_events": [(1, 1, 11, "APPLY", "n1", at, at, None, None)],
        "target_lists": [(11, "WL_REPEAT", day, None)],
    }
    write_tables(spark, data, clean_tables(day) | more)
    log = {r.step: (r.outcome, r.rows) for r in publishing.daily_batch_run(spark, data, day, out).collect()}
    assert log["publication_gate"] == ("passed", 0) and log["daily_risk_report"] == ("published", 1)
    assert log["monitors"] == ("published", 5) and log["whitelist_conversion"] == ("published", 1)
    assert complete_snapshots(spark, os.path.join(out, "reports", "whitelist_conversion"), "as_of") == [day.isoformat()]


def test_daily_batch_withholds_on_the_seeded_faults(spark, sf_tiny, scratch):
    log = {r.step: r.outcome for r in publishing.daily_batch_run(spark, sf_tiny, None, scratch).collect()}
    assert log["publication_gate"].startswith("failed")
    assert log["daily_risk_report"] == "withheld"


def test_schemas_match_the_extracts(spark, sf_tiny):
    for name, schema in TABLES.items():
        stored = spark.read.parquet(os.path.join(sf_tiny, f"{name}.parquet")).schema
        assert [(f.name, f.dataType) for f in stored] == [(f.name, f.dataType) for f in schema], name
    assert CREDIT_APPS is TABLES["credit_apps"] and DRAW_REQUESTS is TABLES["draw_requests"]
    assert STATUS_CORE and STATUS_MIRROR and STATUS_CODES
