"""Ledger-level queries: current versions, status history, draw linkage,
orphan and out-of-order draws, cohort and latency statistics, daily slices."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendlake.functions.text import clean_code, micros_between, wall_clock
from lendlake.operators.current_table import CurrentTable
from lendlake.operators.ledger import (
    current_credits,
    current_draws,
    draw_totals,
    ratio,
    with_draw_totals,
    zero_money,
)
from lendlake.operators.relational import orphan_rows, outer_join, spread_join
from lendlake.operators.stats import distribution, seconds_between
from lendlake.plans.common_sql import CURRENT_CREDITS_SQL, CURRENT_DRAWS_SQL, clean_sql, with_ctes
from lendlake.schemas import TABLES
from lendlake.session import run_folder
from lendlake.sources.sinks import complete_snapshots, replace_table
from lendlake.sources.tables import Extracts, read_table

CREDIT_COLUMNS = [
    "app_id", "borrower_id", "product", "status", "apply_amount", "credit_limit", "annual_rate",
    "applied_at", "decided_at", "biz_date", "version", "updated_at",
]


def latest_value(df: DataFrame, col: str):
    """The largest value of one column (a single scalar to the driver)."""
    return df.agg(F.max(col)).first()[0]


def latest_credit_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest version of each credit record, all columns unchanged."""
    return current_credits(Extracts(spark, data_dir).credit_apps, clean=False).select(*CREDIT_COLUMNS)


LATEST_CREDIT_VERSION_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY app_id ORDER BY version DESC, updated_at DESC) AS rn FROM credit_apps)
WHERE rn = 1"""


def _versions(credit_apps: DataFrame) -> DataFrame:
    """One row per (app_id, version); rows equal in both are identical copies."""
    return credit_apps.dropDuplicates(["app_id", "version"]).withColumn(
        "status", clean_code("status", empty_as_null=True)
    )


def credit_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity interval of every credit version: from its updated_at to the
    next higher version's updated_at (open for the current version)."""
    versions = _versions(Extracts(spark, data_dir).credit_apps)
    w = Window.partitionBy("app_id").orderBy("version")
    return versions.select(
        "app_id",
        "version",
        "status",
        "credit_limit",
        "annual_rate",
        F.col("updated_at").alias("valid_from"),
        F.lead("updated_at").over(w).alias("valid_to"),
        F.lead("version").over(w).isNull().alias("is_current"),
    )


CREDIT_STATUS_HISTORY_SQL = f"""
WITH v AS (SELECT DISTINCT ON (app_id, version) * FROM credit_apps)
SELECT app_id, version, nullif({clean_sql('status')}, '') AS status, credit_limit, annual_rate,
       updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY app_id ORDER BY version) AS valid_to,
       lead(version) OVER (PARTITION BY app_id ORDER BY version) IS NULL AS is_current
FROM v"""


def status_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status transitions between consecutive versions, per month of the
    later version's updated_at."""
    versions = _versions(Extracts(spark, data_dir).credit_apps)
    w = Window.partitionBy("app_id").orderBy("version")
    steps = versions.select(
        F.trunc("updated_at", "month").alias("month"),
        F.lag("status").over(w).alias("from_status"),
        F.col("status").alias("to_status"),
        F.row_number().over(w).alias("_pos"),
    ).where(F.col("_pos") > 1)
    return steps.groupBy("month", "from_status", "to_status").agg(F.count("*").alias("transitions"))


STATUS_TRANSITION_COUNTS_SQL = f"""
WITH v AS (SELECT DISTINCT ON (app_id, version) app_id, version, updated_at,
                  nullif({clean_sql('status')}, '') AS status FROM credit_apps),
s AS (SELECT CAST(date_trunc('month', updated_at) AS DATE) AS month,
             lag(status) OVER (PARTITION BY app_id ORDER BY version) AS from_status, status AS to_status,
             row_number() OVER (PARTITION BY app_id ORDER BY version) AS pos FROM v)
SELECT month, from_status, to_status, count(*)::BIGINT AS transitions FROM s WHERE pos > 1 GROUP BY ALL"""


def slice_days(
    df: DataFrame, start: dt.date, end: dt.date, products: Sequence[str] | None = None, date_col: str = "biz_date"
) -> DataFrame:
    """Rows with start <= date < end and, when given, a product in ``products``
    (compared exactly). An empty product list keeps nothing."""
    if not start < end:
        raise ValueError("start must be before end")
    out = df.where((F.col(date_col) >= F.lit(start)) & (F.col(date_col) < F.lit(end)))
    if products is not None:
        out = out.where(F.col("product").isin(list(products)) if products else F.lit(False))
    return out


def daily_slice(
    spark: SparkSession,
    data_dir: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
    products: Sequence[str] | None = None,
) -> DataFrame:
    """Credit rows of a business-day range for chosen products.

    Without dates, the range is the last seven business days of the extract.
    """
    credits = Extracts(spark, data_dir).credit_apps
    if end is None:
        end = latest_value(credits, "biz_date") + dt.timedelta(days=1)
    if start is None:
        start = end - dt.timedelta(days=7)
    return slice_days(credits, start, end, products)


DAILY_SLICE_SQL = """
SELECT * FROM credit_apps
WHERE biz_date >= (SELECT max(biz_date) FROM credit_apps) - INTERVAL 6 DAY
  AND biz_date < (SELECT max(biz_date) FROM credit_apps) + INTERVAL 1 DAY"""


def link_drawdowns(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Per current credit: successful draws on or after its decision and dated
    up to ``as_of`` (all when None), their exact amount and first time."""
    x = Extracts(spark, data_dir)
    credits = current_credits(x.credit_apps, clean=False)
    draws = current_draws(x.draw_requests)
    if as_of is not None:
        draws = draws.where(F.col("biz_date") <= F.lit(as_of))
    return with_draw_totals(credits, draw_totals(credits, draws)).select(
        "app_id", "status", "credit_limit", "draws", "drawn_amount", "first_draw_at"
    )


LINK_DRAWDOWNS_SQL = with_ctes(CURRENT_DRAWS_SQL) + """
, c AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY app_id ORDER BY version DESC,
                updated_at DESC) AS rn FROM credit_apps) WHERE rn = 1),
q AS (SELECT d.app_id, count(*) AS n, sum(d.amount) AS amt, min(d.requested_at) AS first_at
      FROM cd d JOIN c ON d.app_id = c.app_id
      WHERE d.status = 'SUCCESS' AND c.decided_at IS NOT NULL AND d.requested_at >= c.decided_at
      GROUP BY d.app_id)
SELECT c.app_id, c.status, c.credit_limit, coalesce(q.n, 0)::BIGINT AS draws,
       CAST(coalesce(q.amt, 0) AS DECIMAL(28,2)) AS drawn_amount, q.first_at AS first_draw_at
FROM c LEFT JOIN q ON c.app_id = q.app_id"""


def credit_success_draw_outer_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current credit with its successful draws, keeping credits that
    have none. The SUCCESS test sits in the join condition, so it restricts
    matches and never removes a credit. Draws are heavily skewed toward a few
    credit lines, which sit on the optional side, so the join runs in its
    skew-splittable form."""
    x = Extracts(spark, data_dir)
    credits = current_credits(x.credit_apps, clean=False).select(
        "app_id", "product", F.col("status").alias("credit_status")
    )
    draws = current_draws(x.draw_requests).select("app_id", "draw_id", F.col("amount").alias("draw_amount"), "status")
    joined = outer_join(
        credits, draws, ["app_id"], "left", draws["status"] == F.lit("SUCCESS"), skewed_optional_side=True
    )
    return joined.select("app_id", "product", "credit_status", "draw_id", "draw_amount")


CREDIT_SUCCESS_DRAW_OUTER_JOIN_SQL = with_ctes(CURRENT_DRAWS_SQL) + """
, c AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY app_id ORDER BY version DESC,
                updated_at DESC) AS rn FROM credit_apps) WHERE rn = 1)
SELECT c.app_id, c.product, c.status AS credit_status, d.draw_id, d.amount AS draw_amount
FROM c LEFT JOIN cd d ON c.app_id = d.app_id AND d.status = 'SUCCESS'"""


def draws_before_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current draws stamped before their credit's decision, or on a credit
    not yet decided."""
    x = Extracts(spark, data_dir)
    credits = current_credits(x.credit_apps, clean=False).select("app_id", "decided_at")
    draws = current_draws(x.draw_requests).select("draw_id", "app_id", "requested_at")
    joined = spread_join(draws, credits, ["app_id"]).where(
        F.col("decided_at").isNull() | (F.col("requested_at") < F.col("decided_at"))
    )
    return joined.select(
        "draw_id",
        "app_id",
        "requested_at",
        "decided_at",
        (micros_between("requested_at", "decided_at") / F.lit(1_000_000)).cast("bigint").alias("lead_seconds"),
    )


DRAWS_BEFORE_DECISION_SQL = with_ctes(CURRENT_CREDITS_SQL, CURRENT_DRAWS_SQL) + """
SELECT d.draw_id, d.app_id, d.requested_at, c.decided_at,
       CAST(trunc((epoch_us(c.decided_at) - epoch_us(d.requested_at)) / 1000000) AS BIGINT) AS lead_seconds
FROM cd d JOIN cc c ON d.app_id = c.app_id
WHERE c.decided_at IS NULL OR d.requested_at < c.decided_at"""


def orphan_drawdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current draws whose app_id occurs in no credit ledger row."""
    x = Extracts(spark, data_dir)
    draws = current_draws(x.draw_requests).select("draw_id", "app_id", "status", "amount", "biz_date")
    return orphan_rows(draws, x.credit_apps, ["app_id"]).select(*draws.columns)


ORPHAN_DRAWDOWNS_SQL = with_ctes(CURRENT_DRAWS_SQL) + """
SELECT draw_id, app_id, status, amount, biz_date FROM cd
WHERE app_id NOT IN (SELECT app_id FROM credit_apps WHERE app_id IS NOT NULL)"""


def new_vs_repeat_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per application day: credits, first-time applicants and returning ones."""
    credits = current_credits(Extracts(spark, data_dir).credit_apps).select(
        "borrower_id", F.to_date("applied_at").alias("biz_date")
    )
    first = credits.groupBy("borrower_id").agg(F.min("biz_date").alias("_first"))
    rows = credits.join(first, "borrower_id")
    return rows.groupBy("biz_date").agg(
        F.count("*").alias("applications"),
        F.count_distinct(F.when(F.col("biz_date") == F.col("_first"), F.col("borrower_id"))).alias("new_applicants"),
        F.count_distinct(F.when(F.col("biz_date") > F.col("_first"), F.col("borrower_id"))).alias(
            "repeat_applicants"
        ),
    )


NEW_VS_REPEAT_APPLICANTS_SQL = with_ctes(CURRENT_CREDITS_SQL) + """
, r AS (SELECT borrower_id, CAST(applied_at AS DATE) AS d,
               min(CAST(applied_at AS DATE)) OVER (PARTITION BY borrower_id) AS first_d FROM cc)
SELECT d AS biz_date, count(*)::BIGINT AS applications,
       count(DISTINCT borrower_id) FILTER (WHERE d = first_d)::BIGINT AS new_applicants,
       count(DISTINCT borrower_id) FILTER (WHERE d > first_d)::BIGINT AS repeat_applicants
FROM r GROUP BY d"""


def _first_success_after_decision(x: Extracts) -> DataFrame:
    """APPROVED current credits with the time of their first current SUCCESS
    draw at or after the decision (null when none)."""
    credits = current_credits(x.credit_apps).where(F.col("status") == "APPROVED")
    totals = draw_totals(credits, current_draws(x.draw_requests))
    return credits.join(totals.select("app_id", "first_draw_at"), "app_id", "left")


def days_to_first_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: approved credits, drawn ones, and the mean, median and
    90th percentile of days from decision to first successful draw."""
    credits = _first_success_after_decision(Extracts(spark, data_dir)).withColumn(
        "wait_days", seconds_between("decided_at", "first_draw_at") / F.lit(86400.0)
    )
    # A drawn credit was decided, so it always has a wait.
    waits = distribution(credits, ["product"], "wait_days", {"p50_days": 50, "p90_days": 90})
    return waits.select(
        "product", F.col("rows").alias("approved"), F.col("values").alias("drawn"), F.col("mean").alias("mean_days"),
        "p50_days", "p90_days",
    )


def _quantile_sql(table: str, group: str, value: str, names: dict[str, int]) -> str:
    """SQL for the smallest value with at least X% of the group at or below it."""
    picks = ", ".join(
        f"min({value}) FILTER (WHERE rk >= ({pct} * cnt + 99) // 100) AS {name}" for name, pct in names.items()
    )
    return f"""SELECT {group}, {picks} FROM (
      SELECT {group}, {value}, row_number() OVER (PARTITION BY {group} ORDER BY {value}) AS rk,
             count(*) OVER (PARTITION BY {group}) AS cnt FROM {table} WHERE {value} IS NOT NULL)
    GROUP BY {group}"""


DAYS_TO_FIRST_DRAW_SQL = with_ctes(CURRENT_CREDITS_SQL, CURRENT_DRAWS_SQL) + f"""
, q AS (SELECT d.app_id, min(d.requested_at) AS first_at FROM cd d JOIN cc c ON d.app_id = c.app_id
        WHERE c.status = 'APPROVED' AND d.status = 'SUCCESS' AND c.decided_at IS NOT NULL
          AND d.requested_at >= c.decided_at GROUP BY d.app_id),
w AS (SELECT c.product, (epoch_us(q.first_at) - epoch_us(c.decided_at)) / 1e6 / 86400.0 AS wait_days
      FROM cc c LEFT JOIN q ON c.app_id = q.app_id WHERE c.status = 'APPROVED'),
p AS ({_quantile_sql('w', 'product', 'wait_days', {'p50_days': 50, 'p90_days': 90})})
SELECT w.product, count(*)::BIGINT AS approved, count(wait_days)::BIGINT AS drawn, avg(wait_days) AS mean_days,
       any_value(p.p50_days) AS p50_days, any_value(p.p90_days) AS p90_days
FROM w LEFT JOIN p ON w.product = p.product GROUP BY w.product"""


def approval_cohort_draw_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per weekly approval cohort (Monday of the decision date) and product,
    the share of approved credits drawn within one, seven and thirty days."""
    credits = _first_success_after_decision(Extracts(spark, data_dir)).where(F.col("decided_at").isNotNull())

    def within(days: int) -> Column:
        return F.col("first_draw_at") <= F.col("decided_at") + F.make_interval(days=F.lit(days))

    out = credits.groupBy(
        F.to_date(F.date_trunc("week", "decided_at")).alias("week"), "product"
    ).agg(
        F.count("*").alias("approved"),
        F.count_if(within(1)).alias("drawn_1d"),
        F.count_if(within(7)).alias("drawn_7d"),
        F.count_if(within(30)).alias("drawn_30d"),
    )
    return out.withColumns(
        {f"share_{n}d": ratio(F.col(f"drawn_{n}d"), F.col("approved")) for n in (1, 7, 30)}
    )


APPROVAL_COHORT_DRAW_CURVE_SQL = with_ctes(CURRENT_CREDITS_SQL, CURRENT_DRAWS_SQL) + """
, q AS (SELECT d.app_id, min(d.requested_at) AS first_at FROM cd d JOIN cc c ON d.app_id = c.app_id
        WHERE c.status = 'APPROVED' AND d.status = 'SUCCESS' AND c.decided_at IS NOT NULL
          AND d.requested_at >= c.decided_at GROUP BY d.app_id),
a AS (SELECT CAST(date_trunc('week', c.decided_at) AS DATE) AS week, c.product,
             count(*)::BIGINT AS approved,
             count(*) FILTER (WHERE q.first_at <= c.decided_at + INTERVAL 1 DAY)::BIGINT AS drawn_1d,
             count(*) FILTER (WHERE q.first_at <= c.decided_at + INTERVAL 7 DAY)::BIGINT AS drawn_7d,
             count(*) FILTER (WHERE q.first_at <= c.decided_at + INTERVAL 30 DAY)::BIGINT AS drawn_30d
      FROM cc c LEFT JOIN q ON c.app_id = q.app_id
      WHERE c.status = 'APPROVED' AND c.decided_at IS NOT NULL GROUP BY ALL)
SELECT *, drawn_1d::DOUBLE / approved AS share_1d, drawn_7d::DOUBLE / approved AS share_7d,
       drawn_30d::DOUBLE / approved AS share_30d FROM a"""


def daily_calendar_counts(daily: DataFrame, date_col: str, count_col: str) -> DataFrame:
    """Fill every calendar day between the first and last day with a count,
    0 where the input has none. The day range is one row exploded into a
    sequence, so its size is the number of days, not of input rows."""
    span = daily.agg(F.min(date_col).alias("_lo"), F.max(date_col).alias("_hi"))
    days = span.select(F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 DAY"))).alias(date_col))
    return days.join(daily, date_col, "left").withColumn(
        count_col, F.coalesce(F.col(count_col), F.lit(0).cast("bigint"))
    )


def trailing_sums(series: DataFrame, date_col: str, value_col: str, offsets: range, prefix: str) -> DataFrame:
    """For each day d, the sum, sum of squares and number of days over the
    days d - k for k in ``offsets``. Each day's value is sent to the days it
    contributes to and regrouped, so no window spans the whole calendar."""
    sent = series.select(
        F.explode(F.array(*[F.date_add(F.col(date_col), k) for k in offsets])).alias(date_col),
        F.col(value_col).cast("double").alias("_x"),
    )
    return sent.groupBy(date_col).agg(
        F.sum("_x").alias(f"{prefix}_sum"),
        F.sum(F.col("_x") * F.col("_x")).alias(f"{prefix}_sumsq"),
        F.count("*").alias(f"{prefix}_days"),
    )


def daily_volume_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily applications with a seven-day trailing average and day-over-day
    change, for every calendar day of the period."""
    credits = current_credits(Extracts(spark, data_dir).credit_apps)
    daily = credits.groupBy(F.to_date("applied_at").alias("biz_date")).agg(F.count("*").alias("applications"))
    series = daily_calendar_counts(daily, "biz_date", "applications")
    week = trailing_sums(series, "biz_date", "applications", range(0, 7), "_w")
    prev = series.select(F.date_add("biz_date", 1).alias("biz_date"), F.col("applications").alias("_prev"))
    return (
        series.join(week, "biz_date", "left")
        .join(prev, "biz_date", "left")
        .select(
            "biz_date",
            "applications",
            (F.col("_w_sum") / F.lit(7.0)).alias("avg_7d"),
            (F.col("applications") - F.col("_prev")).alias("change_1d"),
        )
    )


DAILY_VOLUME_TREND_SQL = with_ctes(CURRENT_CREDITS_SQL) + """
, d AS (SELECT CAST(applied_at AS DATE) AS biz_date, count(*) AS n FROM cc GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(min(biz_date), max(biz_date), INTERVAL 1 DAY)) AS DATE) AS biz_date FROM d),
s AS (SELECT cal.biz_date, coalesce(d.n, 0)::BIGINT AS applications FROM cal LEFT JOIN d USING (biz_date))
SELECT biz_date, applications,
       sum(applications) OVER (ORDER BY biz_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) / 7.0 AS avg_7d,
       (applications - lag(applications) OVER (ORDER BY biz_date))::BIGINT AS change_1d
FROM s"""


def decision_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds from application to decision per decision day and product:
    count, mean, maximum and exact median."""
    credits = current_credits(Extracts(spark, data_dir).credit_apps).where(F.col("decided_at").isNotNull())
    rows = credits.select(
        F.to_date("decided_at").alias("biz_date"),
        "product",
        seconds_between("applied_at", "decided_at").alias("latency"),
    )
    return distribution(rows, ["biz_date", "product"], "latency", {"p50_seconds": 50}).select(
        "biz_date", "product", F.col("rows").alias("decisions"), F.col("mean").alias("mean_seconds"),
        F.col("largest").alias("max_seconds"), "p50_seconds",
    )


DECISION_LATENCY_SQL = with_ctes(CURRENT_CREDITS_SQL) + f"""
, l AS (SELECT CAST(decided_at AS DATE) AS biz_date, product,
               (epoch_us(decided_at) - epoch_us(applied_at)) / 1e6 AS latency
        FROM cc WHERE decided_at IS NOT NULL),
r AS (SELECT biz_date, product, latency, row_number() OVER (PARTITION BY biz_date, product ORDER BY latency) AS rk,
             count(*) OVER (PARTITION BY biz_date, product) AS cnt FROM l)
SELECT biz_date, product, count(*)::BIGINT AS decisions, avg(latency) AS mean_seconds,
       max(latency) AS max_seconds, min(latency) FILTER (WHERE rk >= (50 * cnt + 99) // 100) AS p50_seconds
FROM r GROUP BY ALL"""


def snapshot_rows(credit_apps: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Credit rows changed strictly before ``cutoff``, repeats kept."""
    return credit_apps.where(F.col("updated_at") < wall_clock(cutoff))


def snapshot_extract(
    spark: SparkSession,
    data_dir: str,
    cutoff: dt.datetime | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Save the core credit ledger as of ``cutoff`` (exclusive; default: just
    after the latest change, so every row) partitioned by biz_date, and return the saved copy
    so every later comparison reads the same rows."""
    credits = read_table(spark, data_dir, "credit_apps")
    if cutoff is None:
        cutoff = latest_value(credits, "updated_at") + dt.timedelta(microseconds=1)
    target = out_dir or run_folder(spark, "snapshot_extract")
    replace_table(snapshot_rows(credits, cutoff), target, ["biz_date"])
    return spark.read.schema(credits.schema).parquet(target).select(*CREDIT_COLUMNS)


SNAPSHOT_EXTRACT_SQL = "SELECT * FROM credit_apps WHERE updated_at IS NOT NULL"


def credit_book(root: str, buckets: int = 64) -> CurrentTable:
    """The stored table of current credits below ``root``."""
    return CurrentTable(root, TABLES["credit_apps"], "app_id", lambda rows: current_credits(rows, clean=False), buckets)


def credit_book_report(
    spark: SparkSession, data_dir: str, day: dt.date | None = None, root: str | None = None, buckets: int = 64
) -> DataFrame:
    """Merge the credit rows up to ``day`` (default: the latest) into the stored
    book of current credits, and report credits, limits and drawn amounts per
    product and status from it.

    A book that exists already only takes in the rows of the day itself. The book
    is joined by app_id without a shuffle of its own.
    """
    x = Extracts(spark, data_dir)
    day = day or latest_value(x.credit_apps, "biz_date")
    book = credit_book(root or run_folder(spark, "credit_book"), buckets)
    dated = F.col("biz_date")
    if not complete_snapshots(spark, book.root, "merge"):
        book.merge(x.credit_apps.where(dated < F.lit(day)))
    book.merge(x.credit_apps.where(dated == F.lit(day)))
    drawn = current_draws(x.draw_requests, day).where(F.col("status") == "SUCCESS").groupBy("app_id").agg(
        F.sum("amount").alias("_drawn")
    )
    credits = book.read(spark).withColumn("status", clean_code("status"))
    return credits.join(drawn, "app_id", "left").groupBy("product", "status").agg(
        F.count("*").alias("credits"),
        zero_money(F.sum("credit_limit").cast("decimal(28,2)")).alias("credit_limit"),
        zero_money(F.sum("_drawn").cast("decimal(28,2)")).alias("drawn_amount"),
    )


CREDIT_BOOK_REPORT_SQL = with_ctes(
    CURRENT_CREDITS_SQL, CURRENT_DRAWS_SQL, where_draw="WHERE biz_date <= (SELECT max(biz_date) FROM credit_apps)"
) + """
, d AS (SELECT app_id, sum(amount) AS drawn FROM cd WHERE status = 'SUCCESS' GROUP BY app_id)
SELECT product, status, count(*)::BIGINT AS credits, CAST(coalesce(sum(credit_limit), 0) AS DECIMAL(28,2)) AS credit_limit,
       CAST(coalesce(sum(drawn), 0) AS DECIMAL(28,2)) AS drawn_amount
FROM cc LEFT JOIN d ON cc.app_id = d.app_id GROUP BY ALL"""
