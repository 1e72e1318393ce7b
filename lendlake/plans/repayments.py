"""Repayment performance: how credits move between overdue buckets, how each
vintage falls behind with age, and what the book still owes.

A bill is one distinct repayments row. It counts as paid on a day when its
status is PAID and it was paid on or before that day.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendlake.functions.text import clean_code
from lendlake.operators.ledger import current_credits, current_draws, ratio, zero_money
from lendlake.operators.profiles import assign_tier, attach_profile
from lendlake.operators.queues import match_queues
from lendlake.plans.common_sql import CURRENT_CREDITS_SQL, CURRENT_DRAWS_SQL, TIERS_SQL, clean_sql, with_ctes
from lendlake.plans.ledger import latest_value
from lendlake.session import run_folder, shared_dir
from lendlake.sources.sinks import replace_table, write_snapshot
from lendlake.sources.tables import Extracts


def overdue_bucket(days: Column) -> Column:
    """Bucket of the days that a credit is behind; null and 0 are CURRENT."""
    return (
        F.when(days > 90, F.lit("D91_PLUS")).when(days > 60, F.lit("D61_90")).when(days > 30, F.lit("D31_60"))
        .when(days > 0, F.lit("D1_30")).otherwise(F.lit("CURRENT"))
    )


def bills(repayments: DataFrame) -> DataFrame:
    """Distinct repayments with ``paid_on``, the day of payment (null while unpaid)."""
    paid_on = F.when(clean_code("status") == "PAID", F.to_date("paid_at"))
    return repayments.distinct().withColumn("paid_on", paid_on)


def last_month_end(day: Column) -> Column:
    """The latest month end on or before ``day``."""
    return F.last_day(F.add_months(F.date_add(day, 1), -1))


def closed_month(x: Extracts) -> dt.date:
    """The latest month end that the credit ledger has reached."""
    return (latest_value(x.credit_apps, "biz_date") + dt.timedelta(days=1)).replace(day=1) - dt.timedelta(days=1)


def month_ends(first: Column, last: Column) -> Column:
    """Array of the month ends from ``first`` to ``last``; empty when there is none."""
    months = F.sequence(F.trunc(first, "month"), F.trunc(last, "month"), F.expr("INTERVAL 1 MONTH"))
    return F.when(first <= last, F.transform(months, F.last_day)).otherwise(F.array().cast("array<date>"))


def delinquency_roll_rates(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Credits moving from each overdue bucket at one month end to each bucket
    at the next, up to ``as_of`` (default: the last closed month's end)."""
    x = Extracts(spark, data_dir)
    end = last_month_end(F.lit(as_of or closed_month(x)))
    rows = bills(x.repayments).select("app_id", "due_date", "paid_on")
    # A bill is open at the month ends from its due date to the last one before its payment.
    closed = F.least(F.last_day(F.add_months("paid_on", -1)), end)
    overdue = (
        rows.select("app_id", "due_date", F.explode(month_ends(F.last_day("due_date"), closed)).alias("month_end"))
        .groupBy("app_id", "month_end").agg(F.min("due_date").alias("oldest"))
    )
    seen = rows.groupBy("app_id").agg(F.min("due_date").alias("first_due"))
    seen = seen.select("app_id", F.explode(month_ends(F.last_day("first_due"), end)).alias("month_end"))
    states = seen.join(overdue, ["app_id", "month_end"], "left").select(
        "app_id", "month_end", overdue_bucket(F.date_diff("month_end", "oldest")).alias("bucket")
    )
    before = Window.partitionBy("app_id").orderBy("month_end")
    moves = states.withColumn("from_bucket", F.lag("bucket").over(before)).where(F.col("from_bucket").isNotNull())
    counts = moves.groupBy("month_end", "from_bucket", F.col("bucket").alias("to_bucket")).agg(
        F.count("*").alias("credits")
    )
    total = F.sum("credits").over(Window.partitionBy("month_end", "from_bucket"))
    return counts.withColumn("share", ratio(F.col("credits"), total))


DELINQUENCY_ROLL_RATES_SQL = """
WITH a AS (SELECT last_day(CAST(max(biz_date) + 1 - INTERVAL 1 MONTH AS DATE)) AS day FROM credit_apps),
b AS (SELECT DISTINCT * FROM repayments),
m AS (SELECT DISTINCT last_day(CAST(d AS DATE)) AS m FROM (
        SELECT unnest(generate_series((SELECT min(due_date) FROM b), (SELECT day FROM a), INTERVAL 1 DAY)) AS d)
      WHERE last_day(CAST(d AS DATE)) <= (SELECT day FROM a)),
s AS (SELECT b.app_id, m.m,
             m.m - min(b.due_date) FILTER (WHERE NOT coalesce(upper(trim(b.status)) = 'PAID'
                                                              AND CAST(b.paid_at AS DATE) <= m.m, false)) AS late
      FROM b JOIN m ON b.due_date <= m.m GROUP BY b.app_id, m.m),
k AS (SELECT app_id, m, CASE WHEN late > 90 THEN 'D91_PLUS' WHEN late > 60 THEN 'D61_90' WHEN late > 30 THEN 'D31_60'
                             WHEN late > 0 THEN 'D1_30' ELSE 'CURRENT' END AS bucket FROM s),
c AS (SELECT n.m AS month_end, k.bucket AS from_bucket, n.bucket AS to_bucket, count(*)::BIGINT AS credits
      FROM k JOIN k n ON k.app_id = n.app_id AND n.m = last_day(CAST(k.m + 1 AS DATE)) GROUP BY ALL)
SELECT *, credits::DOUBLE / sum(credits) OVER (PARTITION BY month_end, from_bucket) AS share FROM c"""


def vintage_delinquency_curves(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Per month of first bill, product and age in months, the share of
    credits that have ever had a bill 30 days late, for every age complete by
    ``as_of`` (default: the last closed month's end)."""
    x = Extracts(spark, data_dir)
    day = F.lit(as_of or closed_month(x))
    late_on = F.date_add("due_date", 30)
    per_credit = bills(x.repayments).where(F.col("due_date") <= day).groupBy("app_id").agg(
        F.trunc(F.min("due_date"), "month").alias("vintage"),
        F.min(F.when(F.coalesce(F.col("paid_on") >= late_on, F.lit(True)), late_on)).alias("_late_on"),
    )

    def age(on: Column) -> Column:
        return F.months_between(F.trunc(on, "month"), "vintage").cast("int")

    credits = current_credits(x.credit_apps, clean=False).select("app_id", "product")
    groups = per_credit.join(credits, "app_id").groupBy("vintage", "product", age(F.col("_late_on")).alias("_late_age")).agg(
        F.count("*").alias("_n")
    )
    oldest = age(last_month_end(day))
    ages = F.when(oldest >= 0, F.sequence(F.lit(0), F.greatest(oldest, F.lit(0))))
    out = groups.withColumn("age", F.explode(ages)).groupBy("vintage", "product", "age").agg(
        F.sum("_n").alias("credits"),
        F.sum(F.when(F.col("_late_age") <= F.col("age"), F.col("_n")).otherwise(0)).alias("late_credits"),
    )
    return out.withColumn("late_share", ratio(F.col("late_credits"), F.col("credits")))


VINTAGE_DELINQUENCY_CURVES_SQL = with_ctes(CURRENT_CREDITS_SQL) + """
, a AS (SELECT last_day(CAST(max(biz_date) + 1 - INTERVAL 1 MONTH AS DATE)) AS day FROM credit_apps),
b AS (SELECT DISTINCT * FROM repayments WHERE due_date <= (SELECT day FROM a)),
v AS (SELECT b.app_id, any_value(cc.product) AS product, CAST(date_trunc('month', min(due_date)) AS DATE) AS vintage,
             min(due_date + 30) FILTER (WHERE NOT coalesce(upper(trim(b.status)) = 'PAID'
                                                           AND CAST(paid_at AS DATE) < due_date + 30, false)) AS late_on
      FROM b JOIN cc ON b.app_id = cc.app_id GROUP BY b.app_id),
g AS (SELECT v.*, CAST(unnest(range(0, 600)) AS INT) AS age FROM v)
SELECT vintage, product, age, count(*)::BIGINT AS credits,
       count(*) FILTER (WHERE late_on <= last_day(CAST(vintage + to_months(age) AS DATE)))::BIGINT AS late_credits,
       (count(*) FILTER (WHERE late_on <= last_day(CAST(vintage + to_months(age) AS DATE))))::DOUBLE / count(*) AS late_share
FROM g WHERE last_day(CAST(vintage + to_months(age) AS DATE)) <= (SELECT day FROM a) GROUP BY ALL"""


def credit_balances(x: Extracts, as_of: dt.date) -> DataFrame:
    """Current credits that still owe on ``as_of``: balance, overdue principal and days behind."""
    day = F.lit(as_of)
    drawn = current_draws(x.draw_requests, as_of).where(F.col("status") == "SUCCESS").groupBy("app_id").agg(
        F.sum("amount").alias("_drawn")
    )
    paid = F.coalesce(F.col("paid_on") <= day, F.lit(False))
    billed = bills(x.repayments).groupBy("app_id").agg(
        F.sum(F.when(paid, F.col("principal"))).alias("_repaid"),
        zero_money(F.sum(F.when(~paid & (F.col("due_date") < day), F.col("principal")))).alias("_overdue"),
        F.min(F.when(~paid & (F.col("due_date") <= day), F.col("due_date"))).alias("_oldest"),
    )
    credits = current_credits(x.credit_apps, as_of).select("app_id", "borrower_id", "product")
    tiered = assign_tier(x.borrowers.select("borrower_id", "risk_score"), x.risk_bands)
    rows = attach_profile(credits.join(drawn, "app_id").join(billed, "app_id", "left"), tiered, [], tier_col="risk_tier")
    return rows.select(
        "app_id", "product", "risk_tier",
        (zero_money(F.col("_drawn")) - zero_money(F.col("_repaid"))).cast("decimal(28,2)").alias("balance"),
        zero_money(F.col("_overdue")).alias("overdue_principal"),
        F.coalesce(F.date_diff(day, "_oldest"), F.lit(0)).alias("days_behind"),
    ).where(F.col("balance") > 0)


def asset_quality_report(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = None, report_root: str | None = None
) -> DataFrame:
    """What borrowers owe on ``as_of`` (default: the last closed month's end) and
    how far they are behind, per product, risk tier and overdue bucket. The
    balance of each credit and the report are stored under ``as_of``; a rerun
    replaces that day only."""
    x = Extracts(spark, data_dir)
    as_of = as_of or closed_month(x)
    root = report_root or run_folder(spark, "asset_quality")
    stored = write_snapshot(credit_balances(x, as_of), os.path.join(root, "credit_balances"), "as_of", as_of.isoformat())
    report = spark.read.parquet(stored).groupBy(
        "product", "risk_tier", overdue_bucket(F.col("days_behind")).alias("bucket")
    ).agg(
        F.count("*").alias("credits"),
        F.sum("balance").cast("decimal(28,2)").alias("balance"),
        F.sum("overdue_principal").cast("decimal(28,2)").alias("overdue_principal"),
    )
    total = F.sum("balance").over(Window.partitionBy("product", "risk_tier"))
    report = report.withColumn("balance_share", ratio(F.col("balance"), total))
    return spark.read.parquet(write_snapshot(report, os.path.join(root, "report"), "as_of", as_of.isoformat()))


_UP_TO_THE_DAY = "WHERE biz_date <= (SELECT last_day(CAST(max(biz_date) + 1 - INTERVAL 1 MONTH AS DATE)) FROM credit_apps)"
ASSET_QUALITY_REPORT_SQL = with_ctes(
    CURRENT_CREDITS_SQL, CURRENT_DRAWS_SQL, TIERS_SQL, where_credit=_UP_TO_THE_DAY, where_draw=_UP_TO_THE_DAY
) + f"""
, a AS (SELECT last_day(CAST(max(biz_date) + 1 - INTERVAL 1 MONTH AS DATE)) AS day FROM credit_apps),
b AS (SELECT r.*, coalesce({clean_sql('r.status')} = 'PAID' AND CAST(r.paid_at AS DATE) <= a.day, false) AS paid, a.day
      FROM (SELECT DISTINCT * FROM repayments) r, a),
p AS (SELECT app_id, sum(principal) FILTER (WHERE paid) AS repaid,
             sum(principal) FILTER (WHERE NOT paid AND due_date < day) AS overdue,
             any_value(day) - min(due_date) FILTER (WHERE NOT paid AND due_date <= day) AS late FROM b GROUP BY app_id),
d AS (SELECT app_id, sum(amount) AS drawn FROM cd WHERE status = 'SUCCESS' GROUP BY app_id),
k AS (SELECT c.product, coalesce(t.risk_tier, 'UNKNOWN') AS risk_tier, coalesce(d.drawn, 0) - coalesce(p.repaid, 0) AS bal,
             coalesce(p.overdue, 0) AS overdue,
             CASE WHEN late > 90 THEN 'D91_PLUS' WHEN late > 60 THEN 'D61_90' WHEN late > 30 THEN 'D31_60'
                  WHEN late > 0 THEN 'D1_30' ELSE 'CURRENT' END AS bucket
      FROM cc c LEFT JOIN d ON c.app_id = d.app_id LEFT JOIN p ON c.app_id = p.app_id
      LEFT JOIN tiers t ON c.borrower_id = t.borrower_id),
g AS (SELECT product, risk_tier, bucket, count(*)::BIGINT AS credits, CAST(sum(bal) AS DECIMAL(28,2)) AS balance,
             CAST(sum(overdue) AS DECIMAL(28,2)) AS overdue_principal FROM k WHERE bal > 0 GROUP BY ALL)
SELECT *, balance::DOUBLE / (sum(balance) OVER (PARTITION BY product, risk_tier))::DOUBLE AS balance_share FROM g"""


def repayment_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every repaid cent of a credit to its successful draws, oldest
    first. What a draw still owes has no repayment_id; what was paid beyond all
    draws has no draw_id."""
    x = Extracts(spark, data_dir)
    draws = current_draws(x.draw_requests).where((F.col("status") == "SUCCESS") & (F.col("amount") > 0))
    paid = (clean_code("status") == "PAID") & F.col("paid_at").isNotNull() & (F.col("principal") > 0)
    return match_queues(
        draws, x.repayments.distinct().where(paid), ["app_id"],
        ("draw_id", "requested_at", "amount"), ("repayment_id", "paid_at", "principal"),
    )


REPAYMENT_ALLOCATION_SQL = with_ctes(CURRENT_DRAWS_SQL) + f"""
, d AS (SELECT app_id, draw_id, amount, sum(amount) OVER (PARTITION BY app_id ORDER BY requested_at, draw_id) AS d_end
        FROM cd WHERE status = 'SUCCESS' AND amount > 0),
p AS (SELECT app_id, repayment_id, principal,
             sum(principal) OVER (PARTITION BY app_id ORDER BY paid_at, repayment_id ROWS UNBOUNDED PRECEDING) AS p_end
      FROM (SELECT DISTINCT * FROM repayments)
      WHERE {clean_sql('status')} = 'PAID' AND paid_at IS NOT NULL AND principal > 0),
dt AS (SELECT app_id, sum(amount) AS total FROM d GROUP BY 1), pt AS (SELECT app_id, sum(principal) AS total FROM p GROUP BY 1)
SELECT d.app_id, draw_id, repayment_id,
       CAST(least(d_end, p_end) - greatest(d_end - amount, p_end - principal) AS DECIMAL(18,2)) AS amount
FROM d JOIN p ON d.app_id = p.app_id AND d_end > p_end - principal AND p_end > d_end - amount
UNION ALL SELECT d.app_id, draw_id, NULL, CAST(least(amount, d_end - coalesce(total, 0)) AS DECIMAL(18,2))
FROM d LEFT JOIN pt ON d.app_id = pt.app_id WHERE d_end > coalesce(total, 0)
UNION ALL SELECT p.app_id, NULL, repayment_id, CAST(least(principal, p_end - coalesce(total, 0)) AS DECIMAL(18,2))
FROM p LEFT JOIN dt ON p.app_id = dt.app_id WHERE p_end > coalesce(total, 0)"""


def pricing_tier_backtest(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2026, 6, 30)) -> DataFrame:
    """Does the price of each product and risk tier cover its credit losses?
    Bills count once they have been due for 30 days; what has not been paid by
    ``as_of`` is lost. Bills without a credit are left out."""
    x = Extracts(spark, data_dir)
    day = F.lit(as_of)
    received = F.coalesce(F.col("paid_on") <= day, F.lit(False))
    # One row per credit, so a line with very many bills joins as one.
    billed = bills(x.repayments).where(F.date_add("due_date", 30) <= day).groupBy("app_id").agg(
        F.sum("principal").alias("_due"),
        F.sum(F.when(received, F.col("interest"))).alias("_interest"),
        F.sum(F.when(~received, F.col("principal"))).alias("_lost"),
    )
    credits = current_credits(x.credit_apps, clean=False).select("app_id", "borrower_id", "product", "annual_rate")
    tiered = assign_tier(x.borrowers.select("borrower_id", "risk_score"), x.risk_bands)
    rows = attach_profile(credits.join(billed, "app_id"), tiered, [], tier_col="risk_tier")
    money = {"principal_due": "_due", "interest_received": "_interest", "principal_lost": "_lost"}
    out = rows.groupBy("product", "risk_tier").agg(
        F.count("*").alias("credits"),
        F.avg(F.col("annual_rate").cast("double")).alias("mean_rate"),
        *[zero_money(F.sum(c).cast("decimal(28,2)")).alias(name) for name, c in money.items()],
    )
    return out.withColumns(
        {
            "loss_rate": ratio(F.col("principal_lost"), F.col("principal_due")),
            "margin": F.col("interest_received") - F.col("principal_lost"),
        }
    )


PRICING_TIER_BACKTEST_SQL = with_ctes(CURRENT_CREDITS_SQL, TIERS_SQL) + f"""
, b AS (SELECT *, coalesce({clean_sql('status')} = 'PAID' AND CAST(paid_at AS DATE) <= DATE '2026-06-30', false) AS received
        FROM (SELECT DISTINCT * FROM repayments) WHERE due_date + 30 <= DATE '2026-06-30'),
c AS (SELECT app_id, borrower_id, product, annual_rate FROM cc WHERE app_id IN (SELECT app_id FROM b)),
r AS (SELECT c.product, coalesce(t.risk_tier, 'UNKNOWN') AS risk_tier, count(*)::BIGINT AS credits,
             avg(annual_rate::DOUBLE) AS mean_rate
      FROM c LEFT JOIN tiers t ON c.borrower_id = t.borrower_id GROUP BY ALL),
m AS (SELECT c.product, coalesce(t.risk_tier, 'UNKNOWN') AS risk_tier,
             CAST(coalesce(sum(principal), 0) AS DECIMAL(28,2)) AS principal_due,
             CAST(coalesce(sum(interest) FILTER (WHERE received), 0) AS DECIMAL(28,2)) AS interest_received,
             CAST(coalesce(sum(principal) FILTER (WHERE NOT received), 0) AS DECIMAL(28,2)) AS principal_lost
      FROM b JOIN c ON b.app_id = c.app_id LEFT JOIN tiers t ON c.borrower_id = t.borrower_id GROUP BY ALL)
SELECT r.*, principal_due, interest_received, principal_lost,
       principal_lost::DOUBLE / nullif(principal_due, 0)::DOUBLE AS loss_rate,
       CAST(interest_received - principal_lost AS DECIMAL(29,2)) AS margin
FROM r JOIN m ON r.product IS NOT DISTINCT FROM m.product AND r.risk_tier = m.risk_tier"""


def asset_rollforward(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The outstanding principal of each product day by day: opening balance,
    drawn, repaid and closing balance, stored as a table that a rerun replaces."""
    x = Extracts(spark, data_dir)
    zero = F.lit(0).cast("decimal(28,2)")
    draws = current_draws(x.draw_requests).where(F.col("status") == "SUCCESS")
    paid = bills(x.repayments).where(F.col("paid_on").isNotNull())
    # One row per credit and day before the join, so a busy credit line is spread over its days.
    moves = (
        draws.select("app_id", "biz_date", F.col("amount").alias("_drawn"), zero.alias("_repaid"))
        .union(paid.select("app_id", F.col("paid_on"), zero, "principal"))
        .groupBy("app_id", "biz_date").agg(F.sum("_drawn").alias("_drawn"), F.sum("_repaid").alias("_repaid"))
    )
    products = current_credits(x.credit_apps, clean=False).select("app_id", "product")
    daily = moves.join(products, "app_id", "left").groupBy("product", "biz_date").agg(
        zero_money(F.sum("_drawn").cast("decimal(28,2)")).alias("drawn"),
        zero_money(F.sum("_repaid").cast("decimal(28,2)")).alias("repaid"),
    )
    shared_dir(spark)
    daily = daily.checkpoint(eager=True)
    first, last = (daily.agg(f("biz_date")).scalar() for f in (F.min, F.max))
    grid = daily.select("product").distinct().select(F.col("product").alias("_p"), F.explode(F.sequence(first, last)).alias("_d"))
    rows = grid.join(daily, F.col("_p").eqNullSafe(F.col("product")) & (F.col("_d") == F.col("biz_date")), "left")
    so_far = Window.partitionBy("_p").orderBy("_d")
    change = F.coalesce("drawn", zero) - F.coalesce("repaid", zero)
    closing = F.sum(change).over(so_far).cast("decimal(28,2)")
    table = rows.select(
        F.col("_p").alias("product"), F.col("_d").alias("biz_date"),
        (closing - change).cast("decimal(28,2)").alias("opening"),
        zero_money(F.col("drawn")).alias("drawn"), zero_money(F.col("repaid")).alias("repaid"), closing.alias("closing"),
    )
    path = out_dir or run_folder(spark, "asset_rollforward")
    replace_table(table, path)
    return spark.read.schema(table.schema).parquet(path)


ASSET_ROLLFORWARD_SQL = with_ctes(CURRENT_CREDITS_SQL, CURRENT_DRAWS_SQL) + f"""
, m AS (SELECT app_id, biz_date AS day, amount AS drawn, 0 AS repaid FROM cd WHERE status = 'SUCCESS'
        UNION ALL SELECT app_id, CAST(paid_at AS DATE), 0, principal FROM (SELECT DISTINCT * FROM repayments)
        WHERE {clean_sql('status')} = 'PAID' AND paid_at IS NOT NULL),
p AS (SELECT cc.product, m.* FROM m LEFT JOIN cc ON m.app_id = cc.app_id),
g AS (SELECT k.product, d.day FROM (SELECT DISTINCT product FROM p) k,
             (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM p) d),
s AS (SELECT g.product, g.day, coalesce(sum(drawn), 0) AS drawn, coalesce(sum(repaid), 0) AS repaid
      FROM g LEFT JOIN p ON g.product IS NOT DISTINCT FROM p.product AND g.day = p.day GROUP BY ALL),
t AS (SELECT *, sum(drawn - repaid) OVER (PARTITION BY product ORDER BY day) AS closing FROM s)
SELECT product, day AS biz_date, CAST(closing - drawn + repaid AS DECIMAL(28,2)) AS opening,
       CAST(drawn AS DECIMAL(28,2)) AS drawn, CAST(repaid AS DECIMAL(28,2)) AS repaid,
       CAST(closing AS DECIMAL(28,2)) AS closing FROM t"""
