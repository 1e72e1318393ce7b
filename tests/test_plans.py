"""Physical plans: filters and column pruning reach the Parquet scan, report
queries stay in the JVM, and results do not depend on partitioning."""

import datetime as dt

from lendlake.plans import drawdowns, ledger, monitors, reconciliation, reports
from tests.oracle import rows_of_spark


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_range_filter_is_pushed_to_the_scan(spark, sf_small):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        plan = plan_of(ledger.daily_slice(spark, sf_small, dt.date(2026, 3, 1), dt.date(2026, 3, 8), ["CASHLINE"]))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = plan[plan.index("PushedFilters:"):].split("]")[0]
    assert "GreaterThanOrEqual(biz_date,2026-03-01)" in pushed and "LessThan(biz_date,2026-03-08)" in pushed
    assert "EqualTo(product,CASHLINE)" in pushed or "In(product" in pushed


def test_scans_read_only_the_columns_they_need(spark, sf_small):
    plan = plan_of(drawdowns.late_arrival_report(spark, sf_small))
    schema = plan[plan.index("ReadSchema:"):].split("\n")[0]
    assert "fail_reason" not in schema and "merchant_id" not in schema
    assert "ingested_at" in schema and "requested_at" in schema


def test_report_queries_run_without_python(spark, sf_small):
    for query in (reports.daily_risk_report, reports.conversion_rates, ledger.days_to_first_draw,
                  monitors.price_change_draw_response, monitors.stage_durations,
                  reconciliation.status_pair_matrix, drawdowns.daily_volume_anomalies):
        plan = plan_of(query(spark, sf_small))
        for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
            assert python_node not in plan, (query.__name__, python_node)


def test_no_whole_table_single_partition_window(spark, sf_small):
    for query in (reports.daily_risk_report, ledger.daily_volume_trend, drawdowns.daily_volume_anomalies,
                  ledger.decision_latency, monitors.process_monitor):
        plan = plan_of(query(spark, sf_small))
        assert "Exchange SinglePartition" not in plan or "Window" not in plan.split("Exchange SinglePartition")[0], \
            query.__name__


def test_results_do_not_depend_on_shuffle_partitions(spark, odd_dir):
    queries = (reports.daily_risk_report, reconciliation.reconcile_verdicts, monitors.process_funnel_by_product,
               ledger.decision_latency, monitors.price_changes, drawdowns.approx_heavy_credit_lines)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = [rows_of_spark(q(spark, odd_dir)) for q in queries]
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = [rows_of_spark(q(spark, odd_dir)) for q in queries]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many


def test_funnel_counts_never_rise(spark, sf_small):
    rows = monitors.process_funnel_by_product(spark, sf_small).collect()
    order = {"APPLY": 0, "REVIEW": 1, "APPROVE": 2, "DRAW": 3}
    by_product = {}
    for r in rows:
        by_product.setdefault(r.product, []).append((order[r.stage], r.cases))
    for stages in by_product.values():
        counts = [c for _, c in sorted(stages)]
        assert len(counts) == 4 and counts == sorted(counts, reverse=True)


def test_results_do_not_depend_on_the_session_time_zone(spark, sf_small):
    from lendlake.plans import drawdowns as dd

    queries = (monitors.stuck_cases, dd.late_arrival_report, ledger.decision_latency, ledger.snapshot_extract,
               ledger.approval_cohort_draw_curve)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = {}
        for zone in ("UTC", "Asia/Shanghai", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results[zone] = [rows_of_spark(q(spark, sf_small)) for q in queries]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results["UTC"] == results["Asia/Shanghai"] == results["America/New_York"]
