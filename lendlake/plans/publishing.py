"""Publishing: report snapshots, the consistency gate, backfills, the report
workbook and the daily batch that ties them together.

Published tables live below a report root as ``<root>/<table>/as_of=<day>``.
A snapshot counts as published only once Spark's commit protocol has left its
``_SUCCESS`` marker, so a run that stops halfway never exposes part of a day.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions.presentation import format_percent, percent_text
from lendlake.operators.funnel import stage_counts, stage_reach_times
from lendlake.operators.ledger import current_credits, ratio
from lendlake.operators.lookups import map_status
from lendlake.operators.reconcile import compare_sides, pair_matrix
from lendlake.operators.relational import orphan_rows
from lendlake.plans import ingest, monitors, reconciliation
from lendlake.plans.common_sql import clean_sql
from lendlake.plans.quality import validation_summary
from lendlake.plans.ledger import latest_value
from lendlake.plans.profiles import column_width_profile
from lendlake.plans.reconciliation import VERDICTS_SQL
from lendlake.plans.reports import risk_report, risk_report_sql, whitelist_conversion
from lendlake.sources.sinks import (
    complete_snapshots,
    is_complete,
    new_edition,
    read_snapshots,
    snapshot_path,
    write_snapshot,
)
from lendlake.sources.tables import Extracts
from lendlake.session import run_folder


def publish_daily_risk_report(
    spark: SparkSession, data_dir: str, as_of: dt.date, report_root: str
) -> DataFrame:
    """Write the whole daily risk report as of ``as_of`` as one snapshot; a
    rerun with the same as_of replaces that snapshot only."""
    x = Extracts(spark, data_dir)
    report = risk_report(x.credit_apps, x.draw_requests, x.borrowers, x.risk_bands, as_of)
    path = write_snapshot(report, os.path.join(report_root, "daily_risk_report"), "as_of", as_of.isoformat())
    return spark.read.parquet(path)


def risk_report_snapshot(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = None, report_root: str | None = None
) -> DataFrame:
    """Publish the daily risk report under ``as_of`` (default: the latest
    business day of either ledger) and return the stored snapshot."""
    x = Extracts(spark, data_dir)
    as_of = as_of or max(latest_value(x.credit_apps, "biz_date"), latest_value(x.draw_requests, "biz_date"))
    return publish_daily_risk_report(spark, data_dir, as_of, report_root or run_folder(spark, "risk_reports"))


# Names of the consistency checks, in reporting order.
GATE_CHECKS = ["recon_not_matched", "orphan_draws", "unknown_credit_status", "repeated_draw_rows"]


def consistency_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per named check with its violation count and pass flag.

    Each check is a single aggregation over its own violation set; the four
    one-row results are unioned, so only four rows ever reach the driver.
    """
    x = Extracts(spark, data_dir)
    verdicts = reconciliation.reconcile_verdicts(spark, data_dir)
    recon = verdicts.agg(F.count_if(F.col("verdict") != "MATCH").alias("violations"))
    orphans = orphan_rows(x.draw_requests.select("draw_id", "app_id"), x.credit_apps, ["app_id"]).agg(
        F.count_distinct("draw_id").alias("violations")
    )
    credits = map_status(current_credits(x.credit_apps), F.col("status"), x.status_codes, "core")
    unknown = credits.agg(F.count_if(F.col("std_status").isNull()).alias("violations"))
    # Failure texts can be long; their digest tells repeats apart just as well.
    draws = x.draw_requests.withColumn("fail_reason", F.sha2("fail_reason", 256))
    repeated = draws.agg(F.count("*").alias("_n")).select(
        (F.col("_n") - draws.distinct().agg(F.count("*")).scalar()).alias("violations")
    )
    parts = [recon, orphans, unknown, repeated]
    table = None
    for name, part in zip(GATE_CHECKS, parts):
        row = part.select(F.lit(name).alias("check_name"), F.col("violations").cast("bigint"))
        table = row if table is None else table.unionByName(row)
    return table.withColumn("passed", F.coalesce(F.col("violations") == 0, F.lit(False)))


def report_publication_gate(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = None, report_root: str | None = None
) -> DataFrame:
    """Run the consistency checks, always write the check table, and publish
    the daily risk report for ``as_of`` (default: the latest business day)
    only when every check passed. If an earlier run for the day published a
    report and this one fails, that report is emptied. Returns the stored
    check table."""
    as_of = as_of or latest_value(Extracts(spark, data_dir).credit_apps, "biz_date")
    root = report_root or run_folder(spark, "reports")
    path = write_snapshot(
        consistency_checks(spark, data_dir), os.path.join(root, "consistency_checks"), "as_of", as_of.isoformat()
    )
    checks = spark.read.parquet(path)
    if all(row.passed for row in checks.select("passed").collect()):
        publish_daily_risk_report(spark, data_dir, as_of, root)
        return checks
    reports = os.path.join(root, "daily_risk_report")
    earlier = snapshot_path(reports, "as_of", as_of.isoformat())
    if is_complete(spark, earlier):
        nothing = spark.createDataFrame([], spark.read.parquet(earlier).schema)
        write_snapshot(nothing, reports, "as_of", as_of.isoformat())
    return checks


REPORT_PUBLICATION_GATE_SQL = VERDICTS_SQL + f"""
, cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY app_id ORDER BY version DESC, updated_at DESC) AS rn
                         FROM credit_apps) WHERE rn = 1),
checks AS (
  SELECT 'recon_not_matched' AS check_name, (SELECT count(*) FROM vt WHERE verdict <> 'MATCH') AS violations
  UNION ALL SELECT 'orphan_draws', (SELECT count(DISTINCT draw_id) FROM draw_requests
                                    WHERE app_id NOT IN (SELECT app_id FROM credit_apps WHERE app_id IS NOT NULL))
  UNION ALL SELECT 'unknown_credit_status', (SELECT count(*) FROM cur WHERE {clean_sql('status')} IS NULL
      OR {clean_sql('status')} NOT IN (SELECT code FROM status_codes WHERE src_system = 'core'))
  UNION ALL SELECT 'repeated_draw_rows', (SELECT count(*) FROM draw_requests)
                                        - (SELECT count(*) FROM (SELECT DISTINCT * FROM draw_requests)))
SELECT check_name, violations::BIGINT AS violations, violations = 0 AS passed FROM checks"""


def _report_days(spark: SparkSession, data_dir: str, start: dt.date | None, end: dt.date | None):
    if end is None:
        end = latest_value(Extracts(spark, data_dir).credit_apps, "biz_date") + dt.timedelta(days=1)
    if start is None:
        start = end - dt.timedelta(days=3)
    if not start < end:
        raise ValueError("start must be before end")
    return [start + dt.timedelta(days=i) for i in range((end - start).days)]


def report_backfill(
    spark: SparkSession,
    data_dir: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
    report_root: str | None = None,
) -> DataFrame:
    """Rebuild daily risk report snapshots for every as_of in [start, end)
    (default: the last three business days), resuming after a stop at the
    first day without a complete snapshot, and return all of them together.

    Each day is its own job writing its own snapshot directory, so a stop
    loses at most the day in flight, and that day is invisible until its
    commit marker exists.
    """
    days = _report_days(spark, data_dir, start, end)
    root = report_root or run_folder(spark, "reports")
    snapshots = os.path.join(root, "daily_risk_report")
    done = set(complete_snapshots(spark, snapshots, "as_of"))
    for day in days:
        if day.isoformat() not in done:
            publish_daily_risk_report(spark, data_dir, day, root)
    wanted = [day.isoformat() for day in days]
    stored = read_snapshots(spark, snapshots, "as_of")
    return (
        stored.withColumn("as_of", F.col("as_of").cast("date"))
        .where(F.col("as_of").cast("string").isin(wanted))
        .select(
            "as_of", "biz_date", "product", "risk_tier", "applications", "approved", "drawn", "approved_amount",
            "drawn_amount", "approval_rate", "drawdown_rate",
        )
    )


def _backfill_sql(offsets: range) -> str:
    last = "(SELECT max(biz_date) FROM credit_apps)"
    parts = []
    for k in offsets:
        day = f"CAST({last} - INTERVAL {k} DAY AS DATE)"
        parts.append(
            "(" + risk_report_sql(
                where_credit=f"WHERE biz_date <= {day}", where_draw=f"WHERE biz_date <= {day}",
                extra_cols=f"{day} AS as_of, ",
            ) + ")"
        )
    return "\nUNION ALL\n".join(parts)


REPORT_BACKFILL_SQL = _backfill_sql(range(0, 3))


def with_percent_text(df: DataFrame, rates: dict[str, tuple[str, str]]) -> DataFrame:
    """Add ``<rate>_pct`` text beside each rate, computed exactly from the
    rate's numerator and denominator columns."""
    return df.withColumns({f"{rate}_pct": percent_text(F.col(num), F.col(den)) for rate, (num, den) in rates.items()})


def workbook_sheets(spark: SparkSession, data_dir: str, as_of: dt.date) -> dict[str, DataFrame]:
    """The sheets of the day's report workbook. The reconciliation sheets cover
    the day's rows, and the keys that either system first saw on it."""
    x = Extracts(spark, data_dir)
    risk = with_percent_text(
        risk_report(x.credit_apps, x.draw_requests, x.borrowers, x.risk_bands, as_of),
        {"approval_rate": ("approved", "applications"), "drawdown_rate": ("drawn", "approved")},
    )
    first_day = F.least("first_biz_date_a", "first_biz_date_b")
    keyed = compare_sides(*reconciliation.summaries(x.status_core, x.status_mirror, x.status_codes), "app_id")
    pairs = pair_matrix(keyed.where(first_day == F.lit(as_of)))
    totals = reconciliation.reconcile_daily_totals(spark, data_dir).where(F.col("biz_date") == F.lit(as_of))
    quotes = monitors.quote_changes(x.rate_quotes).where(F.to_date("quoted_at") == F.lit(as_of))
    per_direction = quotes.groupBy("product", "direction").agg(F.count("*").alias("quotes"))
    per_product = quotes.groupBy("product").agg(F.count("*").alias("_product_quotes"))
    price = with_percent_text(
        per_direction.join(per_product, "product").withColumn(
            "quote_share", ratio(F.col("quotes"), F.col("_product_quotes"))
        ),
        {"quote_share": ("quotes", "_product_quotes")},
    ).drop("_product_quotes")
    reach = stage_reach_times(x.flow_events)
    process = format_percent(
        stage_counts(
            reach.withColumn("biz_date", F.to_date("apply_at")).where(F.col("biz_date") == F.lit(as_of)),
            ["biz_date"],
        ),
        ["step_rate"],
    )
    return {
        "risk_report": risk,
        "status_pairs": pairs,
        "daily_totals": totals,
        "price_monitor": price,
        "process_monitor": process,
    }


def daily_report_workbook(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = None, report_root: str | None = None
) -> DataFrame:
    """Publish the day's report sheets together as one edition, each with
    percentage text beside its rates, plus the computed display width of
    every column of every sheet (sheet ``column_widths``, which is returned). A
    rerun publishes a new edition of the day; until it is complete, readers
    (``read_edition``) keep the one before."""
    as_of = as_of or latest_value(Extracts(spark, data_dir).credit_apps, "biz_date")
    root = os.path.join(report_root or run_folder(spark, "reports"), "workbook")
    sheets = workbook_sheets(spark, data_dir, as_of)
    with new_edition(spark, root, as_of.isoformat()) as write:
        widths = None
        for name, sheet in sheets.items():
            stored = write(name, sheet)
            text = stored.select([F.col(c).cast("string").alias(c) for c in stored.columns])
            w = column_width_profile(text, stored.columns).select(F.lit(name).alias("sheet"), "column_name", "width")
            widths = w if widths is None else widths.unionByName(w)
        return write("column_widths", widths)


def daily_batch_run(
    spark: SparkSession, data_dir: str, day: dt.date | None = None, work_dir: str | None = None
) -> DataFrame:
    """One business day end to end: ingest both ledgers, write the
    data-quality table, reconcile the two status systems, run the gate, then
    publish the report and the monitors, or withhold them when a check fails.
    Returns one row per step with its outcome and the number of rows,
    failing rules or violations it produced."""
    day = day or latest_value(Extracts(spark, data_dir).credit_apps, "biz_date")
    root = work_dir or run_folder(spark, "daily_batch")
    steps: list[tuple[str, str, int]] = []

    credits = ingest.credit_ledger_ingest(spark, data_dir, day, os.path.join(root, "ledger"))
    steps.append(("credit_ledger_ingest", "done", credits.count()))
    draws = ingest.drawdown_ledger_ingest(spark, data_dir, day, os.path.join(root, "ledger"))
    steps.append(("drawdown_ledger_ingest", "done", draws.count()))
    quality_path = write_snapshot(
        validation_summary(spark, data_dir), os.path.join(root, "quality"), "as_of", day.isoformat()
    )
    failing_rules = spark.read.parquet(quality_path).agg(F.count_if(F.col("failures") > 0)).first()[0]
    steps.append(("validation_summary", "written", int(failing_rules)))
    verdicts = reconciliation.status_reconciliation_job(spark, data_dir, None, os.path.join(root, "reconciliation"))
    steps.append(("status_reconciliation", "done", verdicts.count()))

    reports = os.path.join(root, "reports")
    checks = report_publication_gate(spark, data_dir, day, reports)
    failed = [r.check_name for r in checks.where(~F.col("passed")).select("check_name").collect()]
    violations = checks.agg(F.sum("violations")).first()[0] or 0
    steps.append(("publication_gate", "passed" if not failed else "failed: " + ",".join(failed), int(violations)))
    if failed:
        steps.append(("daily_risk_report", "withheld", 0))
        steps.extend((name, "withheld", 0) for name in ("monitors", "whitelist_conversion"))
    else:
        published = spark.read.parquet(snapshot_path(os.path.join(reports, "daily_risk_report"), "as_of", day.isoformat()))
        steps.append(("daily_risk_report", "published", published.count()))
        price = monitors.price_increase_monitor(spark, data_dir, day, os.path.join(reports, "price_monitor"))
        process = monitors.process_monitor(spark, data_dir, day, os.path.join(reports, "process_monitor"))
        steps.append(("monitors", "published", price.count() + process.count()))
        lists = write_snapshot(
            whitelist_conversion(spark, data_dir), os.path.join(reports, "whitelist_conversion"), "as_of", day.isoformat()
        )
        steps.append(("whitelist_conversion", "published", spark.read.parquet(lists).count()))
    return spark.createDataFrame(steps, "step string, outcome string, rows bigint").withColumn(
        "business_day", F.lit(day)
    )

