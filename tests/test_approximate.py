"""Approximate queries stay within their stated error bounds of the exact answer."""

import math

import pytest

from lendlake.plans import drawdowns
from lendlake.plans.common_sql import CURRENT_DRAWS_SQL, with_ctes
from tests.oracle import duck


@pytest.fixture(scope="module")
def con(sf_small):
    return duck(sf_small)


def test_approx_daily_applicants_within_bounds(spark, sf_small, con):
    got = {(r.biz_date, r.product): r.approx_applicants
           for r in drawdowns.approx_daily_applicants(spark, sf_small).collect()}
    exact = {(d, p): n for d, p, n in con.sql(
        "SELECT CAST(applied_at AS DATE), product, count(DISTINCT borrower_id) FROM credit_apps GROUP BY ALL"
    ).fetchall()}
    assert got.keys() == exact.keys()
    for key, n in exact.items():
        est = got[key]
        assert abs(est - n) <= (2 if n < 40 else 0.05 * n), (key, est, n)


def test_approx_draw_quantiles_are_actual_amounts_near_rank(spark, sf_small, con):
    sql = with_ctes(CURRENT_DRAWS_SQL) + """
    SELECT term_months, list(amount ORDER BY amount) FROM cd
    WHERE status = 'SUCCESS' AND amount IS NOT NULL GROUP BY term_months"""
    exact = dict(con.sql(sql).fetchall())
    rows = drawdowns.approx_draw_amount_quantiles(spark, sf_small).collect()
    assert {r.term_months for r in rows} == exact.keys()
    for r in rows:
        values = exact[r.term_months]
        n = len(values)
        assert r.draws == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, (r.term_months, q, got)
            assert min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_heavy_credit_lines_meet_share_bounds(spark, sf_small, con):
    total = con.sql("SELECT count(*) FROM draw_requests WHERE app_id IS NOT NULL").fetchall()[0][0]
    exact = dict(con.sql("SELECT app_id, count(*) FROM draw_requests WHERE app_id IS NOT NULL GROUP BY 1").fetchall())
    got = {r.app_id: r.approx_rows for r in drawdowns.approx_heavy_credit_lines(spark, sf_small).collect()}
    for key, n in exact.items():
        if n >= 0.01 * total:
            assert key in got
        if n < 0.009 * total:
            assert key not in got
    for key, est in got.items():
        assert abs(est - exact[key]) <= 0.001 * total
