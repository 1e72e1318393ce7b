"""Credit and conversion reports: the daily risk report and its relatives.

Each public query takes ``(spark, data_dir, ...)``, reads the extracts below
``data_dir`` and returns a DataFrame. The ``*_SQL`` constants state the same
result in plain SQL over the extracts; the test suite compares the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions.text import clean_code
from lendlake.operators.ledger import (
    current_credits,
    current_draws,
    draw_totals,
    ratio,
    with_draw_totals,
    zero_money,
)
from lendlake.operators.profiles import active_on, assign_tier, attach_profile
from lendlake.plans.common_sql import (
    CURRENT_CREDITS_SQL,
    CURRENT_DRAWS_SQL,
    QUALIFYING_SQL,
    TIERS_SQL,
    clean_sql,
    with_ctes,
)
from lendlake.sources.tables import Extracts


def is_approved() -> Column:
    """Current credit status is APPROVED."""
    return F.col("status") == "APPROVED"


def linked_credits(credit_apps: DataFrame, draw_requests: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Current credits with their qualifying draw totals (approved credits only
    can have draws counted)."""
    credits = current_credits(credit_apps, as_of)
    draws = current_draws(draw_requests, as_of)
    return with_draw_totals(credits, draw_totals(credits.where(is_approved()), draws))


def risk_report(
    credit_apps: DataFrame,
    draw_requests: DataFrame,
    borrowers: DataFrame,
    risk_bands: DataFrame,
    as_of: dt.date | None = None,
) -> DataFrame:
    """Applications, approvals, drawn credits, amounts and rates by
    application day, product and risk tier, counting rows dated up to as_of."""
    linked = linked_credits(credit_apps, draw_requests, as_of)
    tiered = assign_tier(borrowers.select("borrower_id", "risk_score"), risk_bands)
    rows = attach_profile(linked, tiered, [], tier_col="risk_tier")
    report = rows.groupBy(F.to_date("applied_at").alias("biz_date"), "product", "risk_tier").agg(
        F.count("*").alias("applications"),
        F.count_if(is_approved()).alias("approved"),
        F.count_if(is_approved() & (F.col("draws") > 0)).alias("drawn"),
        zero_money(F.sum(F.when(is_approved(), F.col("credit_limit")))).alias("approved_amount"),
        zero_money(F.sum(F.when(is_approved(), F.col("drawn_amount")))).alias("drawn_amount"),
    )
    return report.withColumns(
        {
            "approval_rate": ratio(F.col("approved"), F.col("applications")),
            "drawdown_rate": ratio(F.col("drawn"), F.col("approved")),
        }
    )


def daily_risk_report(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """The daily risk report as of ``as_of`` (all rows when None)."""
    x = Extracts(spark, data_dir)
    return risk_report(x.credit_apps, x.draw_requests, x.borrowers, x.risk_bands, as_of)


def risk_report_sql(where_credit: str = "", where_draw: str = "", extra_cols: str = "") -> str:
    return with_ctes(
        CURRENT_CREDITS_SQL, CURRENT_DRAWS_SQL, TIERS_SQL, QUALIFYING_SQL,
        where_credit=where_credit, where_draw=where_draw,
    ) + f"""
SELECT {extra_cols}CAST(c.applied_at AS DATE) AS biz_date, c.product, coalesce(t.risk_tier, 'UNKNOWN') AS risk_tier,
       count(*)::BIGINT AS applications,
       count(*) FILTER (WHERE c.status = 'APPROVED')::BIGINT AS approved,
       count(*) FILTER (WHERE c.status = 'APPROVED' AND q.n > 0)::BIGINT AS drawn,
       CAST(coalesce(sum(c.credit_limit) FILTER (WHERE c.status = 'APPROVED'), 0) AS DECIMAL(28,2)) AS approved_amount,
       CAST(coalesce(sum(q.amt) FILTER (WHERE c.status = 'APPROVED'), 0) AS DECIMAL(28,2)) AS drawn_amount,
       (count(*) FILTER (WHERE c.status = 'APPROVED'))::DOUBLE / nullif(count(*), 0) AS approval_rate,
       (count(*) FILTER (WHERE c.status = 'APPROVED' AND q.n > 0))::DOUBLE
         / nullif(count(*) FILTER (WHERE c.status = 'APPROVED'), 0) AS drawdown_rate
FROM cc c LEFT JOIN tiers t ON c.borrower_id = t.borrower_id LEFT JOIN qd q ON c.app_id = q.app_id
GROUP BY ALL"""


DAILY_RISK_REPORT_SQL = risk_report_sql()


def credit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications, distinct applicants, approvals and amounts per
    application day and product."""
    credits = current_credits(Extracts(spark, data_dir).credit_apps)
    return credits.groupBy(F.to_date("applied_at").alias("biz_date"), "product").agg(
        F.count("*").alias("applications"),
        F.count_distinct("borrower_id").alias("applicants"),
        F.count_if(is_approved()).alias("approved"),
        zero_money(F.sum(F.when(is_approved(), F.col("credit_limit")))).alias("approved_amount"),
        zero_money(F.sum("apply_amount")).alias("applied_amount"),
    )


CREDIT_SUMMARY_SQL = with_ctes(CURRENT_CREDITS_SQL) + """
SELECT CAST(applied_at AS DATE) AS biz_date, product, count(*)::BIGINT AS applications,
       count(DISTINCT borrower_id)::BIGINT AS applicants,
       count(*) FILTER (WHERE status = 'APPROVED')::BIGINT AS approved,
       CAST(coalesce(sum(credit_limit) FILTER (WHERE status = 'APPROVED'), 0) AS DECIMAL(28,2)) AS approved_amount,
       CAST(coalesce(sum(apply_amount), 0) AS DECIMAL(28,2)) AS applied_amount
FROM cc GROUP BY ALL"""


def conversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approval rate, drawdown rate and limit utilisation per product and
    acquisition channel."""
    x = Extracts(spark, data_dir)
    rows = attach_profile(linked_credits(x.credit_apps, x.draw_requests), x.borrowers, ["channel"], tier_col=None)
    out = rows.groupBy("product", "channel").agg(
        F.count("*").alias("applications"),
        F.count_if(is_approved()).alias("approved"),
        F.count_if(is_approved() & (F.col("draws") > 0)).alias("drawn"),
        zero_money(F.sum(F.when(is_approved(), F.col("credit_limit")))).alias("approved_amount"),
        zero_money(F.sum(F.when(is_approved(), F.col("drawn_amount")))).alias("drawn_amount"),
    )
    return out.withColumns(
        {
            "approval_rate": ratio(F.col("approved"), F.col("applications")),
            "drawdown_rate": ratio(F.col("drawn"), F.col("approved")),
            "utilisation": ratio(F.col("drawn_amount"), F.col("approved_amount")),
        }
    )


CONVERSION_RATES_SQL = with_ctes(CURRENT_CREDITS_SQL, CURRENT_DRAWS_SQL, QUALIFYING_SQL) + """
, agg AS (
  SELECT c.product, b.channel, count(*)::BIGINT AS applications,
         count(*) FILTER (WHERE c.status = 'APPROVED')::BIGINT AS approved,
         count(*) FILTER (WHERE c.status = 'APPROVED' AND q.n > 0)::BIGINT AS drawn,
         CAST(coalesce(sum(c.credit_limit) FILTER (WHERE c.status = 'APPROVED'), 0) AS DECIMAL(28,2)) AS approved_amount,
         CAST(coalesce(sum(q.amt) FILTER (WHERE c.status = 'APPROVED'), 0) AS DECIMAL(28,2)) AS drawn_amount
  FROM cc c LEFT JOIN borrowers b ON c.borrower_id = b.borrower_id LEFT JOIN qd q ON c.app_id = q.app_id
  GROUP BY ALL)
SELECT *, approved::DOUBLE / nullif(applications, 0) AS approval_rate,
       drawn::DOUBLE / nullif(approved, 0) AS drawdown_rate,
       drawn_amount::DOUBLE / nullif(approved_amount::DOUBLE, 0) AS utilisation
FROM agg"""


def asset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disbursed volume and amount-weighted annual rate per product and tier."""
    x = Extracts(spark, data_dir)
    credits = current_credits(x.credit_apps).where(is_approved())
    tiered = assign_tier(x.borrowers.select("borrower_id", "risk_score"), x.risk_bands)
    credits = attach_profile(credits, tiered, [], tier_col="risk_tier")
    draws = (
        current_draws(x.draw_requests)
        .where((F.col("status") == "SUCCESS") & F.col("amount").isNotNull())
        .select("app_id", "borrower_id", "amount", "requested_at")
    )
    joined = draws.join(
        credits.select("app_id", "product", "risk_tier", "decided_at", F.col("annual_rate").alias("credit_rate")),
        "app_id",
    ).where(F.col("requested_at") >= F.col("decided_at"))
    rated = F.col("credit_rate").isNotNull()
    out = joined.groupBy("product", "risk_tier").agg(
        F.count("*").alias("draws"),
        F.count_distinct("borrower_id").alias("borrowers"),
        F.sum("amount").alias("drawn_amount"),
        F.sum(F.when(rated, F.col("amount") * F.col("credit_rate"))).alias("_weighted"),
        F.sum(F.when(rated, F.col("amount"))).alias("_rated_amount"),
    )
    return out.withColumn("weighted_rate", ratio(F.col("_weighted"), F.col("_rated_amount"))).drop(
        "_weighted", "_rated_amount"
    )


ASSET_SUMMARY_SQL = with_ctes(CURRENT_CREDITS_SQL, CURRENT_DRAWS_SQL, TIERS_SQL) + """
, j AS (
  SELECT c.product, coalesce(t.risk_tier, 'UNKNOWN') AS risk_tier, d.borrower_id, d.amount, c.annual_rate
  FROM cd d JOIN cc c ON d.app_id = c.app_id LEFT JOIN tiers t ON c.borrower_id = t.borrower_id
  WHERE c.status = 'APPROVED' AND d.status = 'SUCCESS' AND d.amount IS NOT NULL
    AND c.decided_at IS NOT NULL AND d.requested_at >= c.decided_at)
SELECT product, risk_tier, count(*)::BIGINT AS draws, count(DISTINCT borrower_id)::BIGINT AS borrowers,
       CAST(sum(amount) AS DECIMAL(28,2)) AS drawn_amount,
       (sum(amount * annual_rate) FILTER (WHERE annual_rate IS NOT NULL))::DOUBLE
         / nullif((sum(amount) FILTER (WHERE annual_rate IS NOT NULL))::DOUBLE, 0) AS weighted_rate
FROM j GROUP BY ALL"""


def _success_totals_any_time(credits: DataFrame, draw_requests: DataFrame) -> DataFrame:
    """Per approved credit: its current SUCCESS draws at any time (no decision
    condition), counted and summed; pre-aggregated per app_id before joining."""
    draws = current_draws(draw_requests).where(F.col("status") == "SUCCESS")
    totals = draws.groupBy("app_id").agg(
        F.count("*").alias("draws"), F.sum("amount").alias("drawn_amount")
    )
    return with_draw_totals(credits, totals)


def borrower_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per borrower: approved credits, granted limits, successful drawn amount
    and utilisation across all their approved credits."""
    x = Extracts(spark, data_dir)
    approved = current_credits(x.credit_apps).where(is_approved()).select("app_id", "borrower_id", "credit_limit")
    per_credit = _success_totals_any_time(approved, x.draw_requests)
    out = per_credit.groupBy("borrower_id").agg(
        F.count("*").alias("credits"),
        zero_money(F.sum("credit_limit")).alias("approved_limit"),
        zero_money(F.sum("drawn_amount")).alias("drawn_amount"),
        F.sum("draws").alias("draws"),
    )
    return out.withColumn("utilisation", ratio(F.col("drawn_amount"), F.col("approved_limit")))


BORROWER_EXPOSURE_SQL = with_ctes(CURRENT_CREDITS_SQL, CURRENT_DRAWS_SQL) + """
, s AS (SELECT app_id, count(*) AS n, sum(amount) AS amt FROM cd WHERE status = 'SUCCESS' GROUP BY app_id),
agg AS (
  SELECT c.borrower_id, count(*)::BIGINT AS credits,
         CAST(coalesce(sum(c.credit_limit), 0) AS DECIMAL(28,2)) AS approved_limit,
         CAST(coalesce(sum(s.amt), 0) AS DECIMAL(28,2)) AS drawn_amount,
         coalesce(sum(s.n), 0)::BIGINT AS draws
  FROM cc c LEFT JOIN s ON c.app_id = s.app_id WHERE c.status = 'APPROVED' GROUP BY c.borrower_id)
SELECT *, drawn_amount::DOUBLE / nullif(approved_limit::DOUBLE, 0) AS utilisation FROM agg"""


def over_limit_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approved credits whose successful draws add up to more than the limit."""
    x = Extracts(spark, data_dir)
    approved = (
        current_credits(x.credit_apps)
        .where(is_approved() & F.col("credit_limit").isNotNull())
        .select("app_id", "borrower_id", "credit_limit")
    )
    per_credit = _success_totals_any_time(approved, x.draw_requests)
    return (
        per_credit.where(F.col("drawn_amount") > F.col("credit_limit"))
        .withColumn("excess", F.col("drawn_amount") - F.col("credit_limit"))
        .select("app_id", "borrower_id", "credit_limit", "drawn_amount", "excess")
    )


OVER_LIMIT_CREDITS_SQL = with_ctes(CURRENT_CREDITS_SQL, CURRENT_DRAWS_SQL) + """
, s AS (SELECT app_id, sum(amount) AS amt FROM cd WHERE status = 'SUCCESS' GROUP BY app_id)
SELECT c.app_id, c.borrower_id, c.credit_limit, CAST(coalesce(s.amt, 0) AS DECIMAL(28,2)) AS drawn_amount,
       CAST(coalesce(s.amt, 0) - c.credit_limit AS DECIMAL(29,2)) AS excess
FROM cc c LEFT JOIN s ON c.app_id = s.app_id
WHERE c.status = 'APPROVED' AND c.credit_limit IS NOT NULL AND coalesce(s.amt, 0) > c.credit_limit"""


def whitelist_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approval and drawdown conversion of whitelisted applicants against
    others, per product. Membership is judged on each credit's application day."""
    x = Extracts(spark, data_dir)
    linked = linked_credits(x.credit_apps, x.draw_requests)
    apps = linked.select("app_id", "borrower_id", F.to_date("applied_at").alias("_day"))
    # One row per listed credit: memberships are matched per borrower and day,
    # then made distinct by app_id so repeated memberships never multiply.
    listed = (
        apps.join(x.target_lists.select("borrower_id", "added_on", "removed_on"), "borrower_id")
        .where(active_on(F.col("_day")))
        .select("app_id")
        .distinct()
        .withColumn("listed", F.lit(True))
    )
    rows = linked.join(listed, "app_id", "left").withColumn("listed", F.coalesce(F.col("listed"), F.lit(False)))
    out = rows.groupBy("product", "listed").agg(
        F.count("*").alias("applications"),
        F.count_if(is_approved()).alias("approved"),
        F.count_if(is_approved() & (F.col("draws") > 0)).alias("drawn"),
    )
    return out.withColumns(
        {
            "approval_rate": ratio(F.col("approved"), F.col("applications")),
            "drawdown_rate": ratio(F.col("drawn"), F.col("approved")),
        }
    )


WHITELIST_CONVERSION_SQL = with_ctes(CURRENT_CREDITS_SQL, CURRENT_DRAWS_SQL, QUALIFYING_SQL) + """
, l AS (
  SELECT DISTINCT c.app_id FROM cc c JOIN target_lists t ON c.borrower_id = t.borrower_id
  WHERE t.added_on <= CAST(c.applied_at AS DATE)
    AND (t.removed_on IS NULL OR t.removed_on > CAST(c.applied_at AS DATE))),
agg AS (
  SELECT c.product, (l.app_id IS NOT NULL) AS listed, count(*)::BIGINT AS applications,
         count(*) FILTER (WHERE c.status = 'APPROVED')::BIGINT AS approved,
         count(*) FILTER (WHERE c.status = 'APPROVED' AND q.n > 0)::BIGINT AS drawn
  FROM cc c LEFT JOIN l ON c.app_id = l.app_id LEFT JOIN qd q ON c.app_id = q.app_id GROUP BY ALL)
SELECT *, approved::DOUBLE / nullif(applications, 0) AS approval_rate,
       drawn::DOUBLE / nullif(approved, 0) AS drawdown_rate FROM agg"""


def list_campaign_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per target list (id trimmed, upper-cased): the borrowers' current
    credits applied for while they were on the list, against the same
    borrowers' credits applied for before they were first added, with the
    approval rate of each. A borrower listed twice counts each credit once
    per list."""
    x = Extracts(spark, data_dir)
    credits = current_credits(x.credit_apps).select(
        "app_id", "borrower_id", "status", F.to_date("applied_at").alias("_day")
    )
    memberships = x.target_lists.select(
        "borrower_id", clean_code("list_id").alias("list_id"), "added_on", "removed_on"
    ).distinct()
    first_added = memberships.groupBy("borrower_id", "list_id").agg(F.min("added_on").alias("_first"))
    pairs = credits.join(memberships, "borrower_id")
    during = (
        pairs.where((F.col("added_on") <= F.col("_day")) & (F.col("removed_on").isNull() | (F.col("removed_on") > F.col("_day"))))
        .select("list_id", "app_id", "status")
        .distinct()
        .withColumn("period", F.lit("listed"))
    )
    before = (
        credits.join(first_added, "borrower_id")
        .where(F.col("_day") < F.col("_first"))
        .select("list_id", "app_id", "status")
        .withColumn("period", F.lit("before"))
    )
    both = during.unionByName(before)
    out = both.groupBy("list_id").agg(
        F.count_if(F.col("period") == "listed").alias("listed_applications"),
        F.count_if((F.col("period") == "listed") & is_approved()).alias("listed_approved"),
        F.count_if(F.col("period") == "before").alias("before_applications"),
        F.count_if((F.col("period") == "before") & is_approved()).alias("before_approved"),
    )
    return out.withColumns(
        {
            "listed_approval_rate": ratio(F.col("listed_approved"), F.col("listed_applications")),
            "before_approval_rate": ratio(F.col("before_approved"), F.col("before_applications")),
        }
    )


LIST_CAMPAIGN_LIFT_SQL = with_ctes(CURRENT_CREDITS_SQL) + f"""
, m AS (SELECT DISTINCT borrower_id, {clean_sql('list_id')} AS list_id, added_on, removed_on FROM target_lists),
f AS (SELECT borrower_id, list_id, min(added_on) AS first_added FROM m GROUP BY ALL),
d AS (SELECT DISTINCT m.list_id, c.app_id, c.status FROM cc c JOIN m ON c.borrower_id = m.borrower_id
      WHERE m.added_on <= CAST(c.applied_at AS DATE)
        AND (m.removed_on IS NULL OR m.removed_on > CAST(c.applied_at AS DATE))),
b AS (SELECT f.list_id, c.app_id, c.status FROM cc c JOIN f ON c.borrower_id = f.borrower_id
      WHERE CAST(c.applied_at AS DATE) < f.first_added),
a AS (SELECT list_id, 'listed' AS period, status FROM d UNION ALL SELECT list_id, 'before', status FROM b)
SELECT list_id, count(*) FILTER (WHERE period = 'listed')::BIGINT AS listed_applications,
       count(*) FILTER (WHERE period = 'listed' AND status = 'APPROVED')::BIGINT AS listed_approved,
       count(*) FILTER (WHERE period = 'before')::BIGINT AS before_applications,
       count(*) FILTER (WHERE period = 'before' AND status = 'APPROVED')::BIGINT AS before_approved,
       (count(*) FILTER (WHERE period = 'listed' AND status = 'APPROVED'))::DOUBLE
         / nullif(count(*) FILTER (WHERE period = 'listed'), 0) AS listed_approval_rate,
       (count(*) FILTER (WHERE period = 'before' AND status = 'APPROVED'))::DOUBLE
         / nullif(count(*) FILTER (WHERE period = 'before'), 0) AS before_approval_rate
FROM a GROUP BY list_id"""
