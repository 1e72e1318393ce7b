"""SQL fragments that state, independently of the DataFrame code, what the
shared building blocks compute. The SQL statement of each query (written for DuckDB over
the extracts registered as views under their table names) composes these."""

# Trim white space (ASCII and ideographic) at both ends of text.
TRIM = "regexp_replace({0}, '^[\\s　]+|[\\s　]+$', '', 'g')"


def trim_sql(expr: str) -> str:
    return TRIM.format(expr)


def clean_sql(expr: str) -> str:
    return f"upper({trim_sql(expr)})"


# Current credit: per app_id the highest version, ties by later updated_at;
# status trimmed and upper-cased.
CURRENT_CREDITS_SQL = f"""
cc AS (
  SELECT app_id, borrower_id, product, {clean_sql('status')} AS status, apply_amount,
         credit_limit, annual_rate, applied_at, decided_at, biz_date, version, updated_at
  FROM (SELECT *, row_number() OVER (PARTITION BY app_id ORDER BY version DESC, updated_at DESC) AS rn
        FROM credit_apps {{where}})
  WHERE rn = 1
)"""

# Current draw: per draw_id the latest requested_at, then later ingested_at,
# then the smaller cleaned status, then the other columns, smallest first and
# nulls last; status trimmed and upper-cased.
CURRENT_DRAWS_SQL = f"""
cd AS (
  SELECT * EXCLUDE (rn)
  FROM (SELECT draw_id, app_id, borrower_id, amount, term_months, {clean_sql('status')} AS status,
               fail_reason, merchant_id, requested_at, biz_date, ingested_at,
               row_number() OVER (PARTITION BY draw_id
                                  ORDER BY requested_at DESC, ingested_at DESC, {clean_sql('status')} ASC,
                                           amount ASC NULLS LAST, merchant_id ASC NULLS LAST,
                                           fail_reason ASC NULLS LAST, app_id ASC NULLS LAST,
                                           borrower_id ASC NULLS LAST, term_months ASC NULLS LAST,
                                           biz_date ASC NULLS LAST) AS rn
        FROM draw_requests {{where}})
  WHERE rn = 1
)"""

# Borrower risk tier: band lo <= score < hi with open null bounds.
TIERS_SQL = """
tiers AS (
  SELECT b.borrower_id, b.risk_score, coalesce(r.risk_tier, 'UNKNOWN') AS risk_tier
  FROM borrowers b
  LEFT JOIN risk_bands r
    ON b.risk_score IS NOT NULL
   AND (r.lo IS NULL OR b.risk_score >= r.lo)
   AND (r.hi IS NULL OR b.risk_score < r.hi)
)"""

# Qualifying draws: current SUCCESS draws on APPROVED current credits, at or
# after the decision.
QUALIFYING_SQL = """
qd AS (
  SELECT d.app_id, count(*) AS n, sum(d.amount) AS amt, min(d.requested_at) AS first_at
  FROM cd d JOIN cc c ON d.app_id = c.app_id
  WHERE c.status = 'APPROVED' AND d.status = 'SUCCESS'
    AND c.decided_at IS NOT NULL AND d.requested_at >= c.decided_at
  GROUP BY d.app_id
)"""


def with_ctes(*ctes: str, where_credit: str = "", where_draw: str = "") -> str:
    parts = []
    for cte in ctes:
        if cte is CURRENT_CREDITS_SQL:
            cte = cte.format(where=where_credit)
        elif cte is CURRENT_DRAWS_SQL:
            cte = cte.format(where=where_draw)
        parts.append(cte.strip())
    return "WITH " + ",\n".join(parts)
