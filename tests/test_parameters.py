"""Queries called with explicit parameters, against SQL with the same values."""

import datetime as dt
import os

import pytest

from lendlake.plans import ledger, monitors, reports
from lendlake.sources.sinks import complete_snapshots
from tests.oracle import assert_same, duck, rows_of_spark


@pytest.fixture(scope="module")
def con(sf_small):
    return duck(sf_small)


def test_daily_slice_range_and_products(spark, sf_small, con):
    start, end = dt.date(2026, 3, 1), dt.date(2026, 3, 15)
    got = ledger.daily_slice(spark, sf_small, start, end, ["CASHLINE", "SHOPLINE "])
    assert_same(got, con, f"""SELECT * FROM credit_apps WHERE biz_date >= DATE '{start}' AND biz_date < DATE '{end}'
                               AND product IN ('CASHLINE', 'SHOPLINE ')""")
    assert ledger.daily_slice(spark, sf_small, start, end, []).count() == 0
    with pytest.raises(ValueError):
        ledger.daily_slice(spark, sf_small, end, start)


def test_daily_risk_report_as_of_cuts_both_ledgers(spark, sf_small, con):
    day = dt.date(2026, 4, 15)
    got = reports.daily_risk_report(spark, sf_small, as_of=day)
    where = f"WHERE biz_date <= DATE '{day}'"
    assert_same(got, con, reports.risk_report_sql(where_credit=where, where_draw=where))


def test_link_drawdowns_as_of_limits_draw_days_only(spark, sf_small, con):
    day = dt.date(2026, 3, 31)
    got = ledger.link_drawdowns(spark, sf_small, as_of=day)
    sql = ledger.LINK_DRAWDOWNS_SQL.replace(
        "WHERE d.status = 'SUCCESS' AND", f"WHERE d.status = 'SUCCESS' AND d.biz_date <= DATE '{day}' AND"
    )
    assert_same(got, con, sql)


def test_price_monitor_rerun_replaces_only_its_day(spark, sf_small, scratch):
    d1, d2 = dt.date(2026, 5, 4), dt.date(2026, 5, 5)
    first = rows_of_spark(monitors.price_increase_monitor(spark, sf_small, d1, scratch))
    monitors.price_increase_monitor(spark, sf_small, d2, scratch)
    again = rows_of_spark(monitors.price_increase_monitor(spark, sf_small, d1, scratch))
    assert first == again and first
    assert complete_snapshots(spark, scratch, "day") == [d1.isoformat(), d2.isoformat()]
    assert os.path.isdir(os.path.join(scratch, f"day={d2}"))


def test_stuck_cases_at_an_earlier_cutoff(spark, sf_small, con):
    cutoff = dt.datetime(2026, 3, 1, 12, 0, 0)
    got = monitors.stuck_cases(spark, sf_small, cutoff)
    sql = monitors.STUCK_CASES_SQL.replace(
        "WITH T AS (SELECT max(updated_at) AS t FROM credit_apps)", f"WITH T AS (SELECT TIMESTAMP '{cutoff}' AS t)"
    )
    assert_same(got, con, sql)
