"""Drawdown-ledger summaries, arrival monitoring and approximate statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendlake.functions.text import clean_code, micros_between, strip_space
from lendlake.operators.bitmaps import id_bitmaps, merge_bitmaps, rolling_counts
from lendlake.operators.ledger import (
    current_credits,
    current_draws,
    draw_order,
    latest_per_key,
    pending_as_one,
    previous_in_order,
    ratio,
    zero_money,
)
from lendlake.operators.sketches import heavy_hitters
from lendlake.plans.common_sql import CURRENT_CREDITS_SQL, CURRENT_DRAWS_SQL, clean_sql, trim_sql, with_ctes
from lendlake.plans.ledger import daily_calendar_counts
from lendlake.session import run_folder, shared_dir
from lendlake.sources.sinks import replace_table
from lendlake.sources.tables import Extracts


def _status_is(name: str):
    return F.col("status") == name


def drawdown_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, successes, failures, pending and drawn amount per business
    day and term, PROCESSING counted as PENDING."""
    draws = current_draws(Extracts(spark, data_dir).draw_requests).withColumn("status", pending_as_one(F.col("status")))
    out = draws.groupBy("biz_date", "term_months").agg(
        F.count("*").alias("requests"),
        F.count_if(_status_is("SUCCESS")).alias("successes"),
        F.count_if(_status_is("FAILED")).alias("failures"),
        F.count_if(_status_is("PENDING")).alias("pending"),
        zero_money(F.sum(F.when(_status_is("SUCCESS"), F.col("amount")))).alias("drawn_amount"),
    )
    return out.withColumn("success_rate", ratio(F.col("successes"), F.col("requests")))


DRAWDOWN_SUMMARY_SQL = with_ctes(CURRENT_DRAWS_SQL) + """
, a AS (SELECT biz_date, term_months, count(*)::BIGINT AS requests,
               count(*) FILTER (WHERE status = 'SUCCESS')::BIGINT AS successes,
               count(*) FILTER (WHERE status = 'FAILED')::BIGINT AS failures,
               count(*) FILTER (WHERE status IN ('PENDING', 'PROCESSING'))::BIGINT AS pending,
               CAST(coalesce(sum(amount) FILTER (WHERE status = 'SUCCESS'), 0) AS DECIMAL(28,2)) AS drawn_amount
        FROM cd GROUP BY ALL)
SELECT *, successes::DOUBLE / requests AS success_rate FROM a"""


def merchant_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful draws per merchant (a missing merchant is its own group) and
    month, with each merchant's share of the month's drawn amount."""
    draws = current_draws(Extracts(spark, data_dir).draw_requests).where(_status_is("SUCCESS"))
    per = draws.groupBy(F.trunc("biz_date", "month").alias("month"), "merchant_id").agg(
        F.count("*").alias("draws"),
        F.count_distinct("borrower_id").alias("borrowers"),
        zero_money(F.sum("amount")).alias("drawn_amount"),
    )
    month_total = per.groupBy("month").agg(F.sum("drawn_amount").alias("_month_amount"))
    return per.join(month_total, "month").withColumn(
        "share", ratio(F.col("drawn_amount"), F.col("_month_amount"))
    ).drop("_month_amount")


MERCHANT_SUMMARY_SQL = with_ctes(CURRENT_DRAWS_SQL) + """
, a AS (SELECT CAST(date_trunc('month', biz_date) AS DATE) AS month, merchant_id, count(*)::BIGINT AS draws,
               count(DISTINCT borrower_id)::BIGINT AS borrowers,
               CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS drawn_amount
        FROM cd WHERE status = 'SUCCESS' GROUP BY ALL)
SELECT *, drawn_amount::DOUBLE / nullif(sum(drawn_amount) OVER (PARTITION BY month), 0)::DOUBLE AS share FROM a"""


def reason_code(fail_reason) -> F.Column:
    """Leading code of a failure text: trimmed, cut at the first white space
    or '|', upper-cased; null or empty gives UNKNOWN. The rest of the text,
    however long, is not parsed."""
    head = F.upper(F.regexp_extract(strip_space(fail_reason), r"^[^\s|]*", 0))
    return F.coalesce(F.nullif(head, F.lit("")), F.lit("UNKNOWN"))


def fail_reason_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed draws per month and failure reason code."""
    draws = current_draws(Extracts(spark, data_dir).draw_requests).where(_status_is("FAILED"))
    return draws.groupBy(
        F.trunc("biz_date", "month").alias("month"), reason_code(F.col("fail_reason")).alias("reason_code")
    ).agg(F.count("*").alias("draws"), zero_money(F.sum("amount")).alias("amount"))


FAIL_REASON_SUMMARY_SQL = with_ctes(CURRENT_DRAWS_SQL) + f"""
SELECT CAST(date_trunc('month', biz_date) AS DATE) AS month,
       coalesce(nullif(upper(regexp_extract({trim_sql('fail_reason')}, '^[^\\s|]*', 0)), ''), 'UNKNOWN') AS reason_code,
       count(*)::BIGINT AS draws, CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS amount
FROM cd WHERE status = 'FAILED' GROUP BY ALL"""


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per business day: rows, rows that reached the warehouse from the second
    midnight after their business day on, and the worst delay in hours."""
    rows = Extracts(spark, data_dir).draw_requests
    late = F.col("ingested_at") >= F.date_add("biz_date", 2).cast("timestamp_ntz")
    delay_hours = micros_between("requested_at", "ingested_at") / F.lit(3.6e9)
    out = rows.groupBy("biz_date").agg(
        F.count("*").alias("row_count"),
        F.count_if(late).alias("late_rows"),
        F.max(delay_hours).alias("max_delay_hours"),
    )
    return out.withColumn("late_share", ratio(F.col("late_rows"), F.col("row_count"))).select(
        "biz_date", "row_count", "late_rows", "late_share", "max_delay_hours"
    )


LATE_ARRIVAL_REPORT_SQL = """
SELECT biz_date, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE ingested_at >= biz_date + INTERVAL 2 DAY)::BIGINT AS late_rows,
       (count(*) FILTER (WHERE ingested_at >= biz_date + INTERVAL 2 DAY))::DOUBLE / count(*) AS late_share,
       max((epoch_us(ingested_at) - epoch_us(requested_at)) / 3.6e9) AS max_delay_hours
FROM draw_requests GROUP BY biz_date"""


def top_borrowers_by_drawn(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` borrowers by successful drawn amount, ties by smaller id.

    The limit is the feature. Per-borrower totals are partial aggregates, and
    ordering with a limit plans as a per-task top-k merged at the end, so only
    ``top`` rows per task move.
    """
    draws = current_draws(Extracts(spark, data_dir).draw_requests).where(_status_is("SUCCESS"))
    totals = draws.groupBy("borrower_id").agg(
        zero_money(F.sum("amount")).alias("drawn_amount"), F.count("*").alias("draws")
    )
    best = totals.orderBy(F.col("drawn_amount").desc(), F.col("borrower_id").asc()).limit(top)
    w = Window.orderBy(F.col("drawn_amount").desc(), F.col("borrower_id").asc())
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "borrower_id", "drawn_amount", "draws")


TOP_BORROWERS_BY_DRAWN_SQL = with_ctes(CURRENT_DRAWS_SQL) + """
, t AS (SELECT borrower_id, CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS drawn_amount, count(*)::BIGINT AS draws
        FROM cd WHERE status = 'SUCCESS' GROUP BY borrower_id)
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY drawn_amount DESC, borrower_id ASC) AS INTEGER) AS rank,
                      borrower_id, drawn_amount, draws FROM t) WHERE rank <= 20"""


def daily_volume_anomalies(spark: SparkSession, data_dir: str, lookback: int = 28, sigmas: int = 3) -> DataFrame:
    """Days whose successful draw count departs from the mean of the previous
    ``lookback`` days by more than ``sigmas`` population standard deviations.

    Each day's count is sent to the ``lookback`` days that follow it and summed
    there, so the trailing statistics need no window over the calendar. Sums
    are exact integers, and the test |n x - s| > k sqrt(n q - s^2) is decided in
    integer arithmetic.
    """
    draws = current_draws(Extracts(spark, data_dir).draw_requests)
    daily = draws.groupBy("biz_date").agg(F.count_if(_status_is("SUCCESS")).alias("successes"))
    series = daily_calendar_counts(daily, "biz_date", "successes")
    start = series.agg(F.min("biz_date")).scalar()
    sent = series.select(
        F.explode(F.array(*[F.date_add("biz_date", k) for k in range(1, lookback + 1)])).alias("biz_date"),
        F.col("successes").alias("_x"),
    )
    trail = sent.groupBy("biz_date").agg(
        F.sum("_x").alias("_s"), F.sum(F.col("_x") * F.col("_x")).alias("_q")
    )
    n = F.lit(lookback).cast("bigint")
    var_num = n * F.col("_q") - F.col("_s") * F.col("_s")
    dev = n * F.col("successes") - F.col("_s")
    return (
        series.where(F.col("biz_date") >= F.date_add(start, lookback))
        .join(trail, "biz_date")
        .select(
            "biz_date",
            "successes",
            (F.col("_s") / F.lit(float(lookback))).alias("mean_28"),
            (F.sqrt(var_num.cast("double")) / F.lit(float(lookback))).alias("std_28"),
            ((dev * dev) > F.lit(sigmas * sigmas) * var_num).alias("anomaly"),
        )
    )


DAILY_VOLUME_ANOMALIES_SQL = with_ctes(CURRENT_DRAWS_SQL) + """
, d AS (SELECT biz_date, count(*) FILTER (WHERE status = 'SUCCESS') AS n FROM cd GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(min(biz_date), max(biz_date), INTERVAL 1 DAY)) AS DATE) AS biz_date FROM d),
s AS (SELECT cal.biz_date, coalesce(d.n, 0)::BIGINT AS successes FROM cal LEFT JOIN d USING (biz_date)),
w AS (SELECT biz_date, successes,
             avg(successes) OVER (ORDER BY biz_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS mean_28,
             stddev_pop(successes) OVER (ORDER BY biz_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS std_28,
             row_number() OVER (ORDER BY biz_date) AS pos FROM s)
SELECT biz_date, successes, mean_28, std_28, abs(successes - mean_28) > 3 * std_28 AS anomaly FROM w WHERE pos > 28"""


def approx_daily_applicants(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct applicants per application day and product, with
    HyperLogLog++ sketches (relative standard deviation ``rsd``)."""
    rows = Extracts(spark, data_dir).credit_apps
    return rows.groupBy(F.to_date("applied_at").alias("biz_date"), "product").agg(
        F.approx_count_distinct("borrower_id", rsd).alias("approx_applicants")
    )


def approx_draw_amount_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of successful draw amounts
    per loan term, from bounded-memory quantile sketches (rank error at most
    draws / ``accuracy``); each value is an actual amount of the group."""
    draws = current_draws(Extracts(spark, data_dir).draw_requests).where(
        _status_is("SUCCESS") & F.col("amount").isNotNull()
    )
    out = draws.groupBy("term_months").agg(
        F.count("*").alias("draws"),
        F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return out.select(
        "term_months", "draws", *[F.col("_q")[i].cast("decimal(18,2)").alias(n) for i, n in enumerate(["p50", "p90", "p99"])]
    )


def approx_heavy_credit_lines(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Credit lines holding at least ``min_share`` of all drawdown rows, found
    in one pass with per-task frequency sketches."""
    rows = Extracts(spark, data_dir).draw_requests.select("app_id")
    return heavy_hitters(rows, "app_id", min_share)




def borrower_draw_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per borrower and month of the draw: successful current draws, their
    exact amount, and the mean and longest gap in hours since the borrower's
    previous successful draw (the first draw of a borrower has no gap).

    The previous draw is found per draw day and carried across days, so the
    platform settlement line, which holds a large share of all draws, is
    never sorted in one task.
    """
    draws = current_draws(Extracts(spark, data_dir).draw_requests).where(_status_is("SUCCESS"))
    with_prev = previous_in_order(
        draws.select("draw_id", "borrower_id", "requested_at", "biz_date", "amount"),
        ["borrower_id"], ["requested_at", "draw_id"], "requested_at", F.to_date("requested_at"), "_prev_at",
    )
    gap = micros_between("_prev_at", "requested_at") / F.lit(3.6e9)
    return with_prev.groupBy("borrower_id", F.trunc("biz_date", "month").alias("month")).agg(
        F.count("*").alias("draws"),
        zero_money(F.sum("amount")).alias("drawn_amount"),
        F.avg(gap).alias("mean_gap_hours"),
        F.max(gap).alias("max_gap_hours"),
    )


BORROWER_DRAW_FREQUENCY_SQL = with_ctes(CURRENT_DRAWS_SQL) + """
, s AS (SELECT borrower_id, biz_date, amount, requested_at,
               lag(requested_at) OVER (PARTITION BY borrower_id ORDER BY requested_at, draw_id) AS prev_at
        FROM cd WHERE status = 'SUCCESS')
SELECT borrower_id, CAST(date_trunc('month', biz_date) AS DATE) AS month, count(*)::BIGINT AS draws,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS drawn_amount,
       avg((epoch_us(requested_at) - epoch_us(prev_at)) / 3.6e9) AS mean_gap_hours,
       max((epoch_us(requested_at) - epoch_us(prev_at)) / 3.6e9) AS max_gap_hours
FROM s GROUP BY ALL"""


# Number of largest merchants whose combined share is reported.
TOP_MERCHANTS = 5


def merchant_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of business date, how concentrated successful drawdown
    volume is on merchants: merchants with volume, total amount, the largest
    merchant (ties by smaller id) and its share, the share of the five
    largest, and the Herfindahl index (sum of squared shares). Draws without a
    merchant are not merchant volume and are left out.

    Amounts are summed per (month, merchant) once. The ranking keeps the largest
    few of each task before it brings a month together.
    """
    draws = current_draws(Extracts(spark, data_dir).draw_requests).where(
        _status_is("SUCCESS") & F.col("merchant_id").isNotNull()
    )
    per = draws.groupBy(F.trunc("biz_date", "month").alias("month"), "merchant_id").agg(
        zero_money(F.sum("amount")).alias("_amount")
    )
    shared_dir(spark)
    per = per.checkpoint(eager=True)
    w = Window.partitionBy("month").orderBy(F.col("_amount").desc(), F.col("merchant_id").asc())
    top = per.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= TOP_MERCHANTS).groupBy("month").agg(
        F.min_by("merchant_id", "_rank").alias("top_merchant"),
        F.max("_amount").alias("_top1"),
        F.sum("_amount").alias("_topn"),
    )
    out = per.groupBy("month").agg(
        F.count("*").alias("merchants"),
        F.sum("_amount").alias("drawn_amount"),
        F.sum(F.col("_amount").cast("double") * F.col("_amount").cast("double")).alias("_sq"),
    ).join(top, "month")
    total = F.col("drawn_amount").cast("double")
    return out.select(
        "month",
        "merchants",
        "drawn_amount",
        "top_merchant",
        ratio(F.col("_top1"), F.col("drawn_amount")).alias("top_share"),
        ratio(F.col("_topn"), F.col("drawn_amount")).alias("top5_share"),
        F.try_divide(F.col("_sq"), F.nullif(total * total, F.lit(0.0))).alias("hhi"),
    )


MERCHANT_CONCENTRATION_SQL = with_ctes(CURRENT_DRAWS_SQL) + """
, m AS (SELECT CAST(date_trunc('month', biz_date) AS DATE) AS month, merchant_id,
               CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS amt
        FROM cd WHERE status = 'SUCCESS' AND merchant_id IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY amt DESC, merchant_id ASC) AS rk FROM m)
SELECT month, count(*)::BIGINT AS merchants, CAST(sum(amt) AS DECIMAL(28,2)) AS drawn_amount,
       arg_min(merchant_id, rk) AS top_merchant,
       (sum(amt) FILTER (WHERE rk = 1))::DOUBLE / nullif(sum(amt)::DOUBLE, 0) AS top_share,
       (sum(amt) FILTER (WHERE rk <= 5))::DOUBLE / nullif(sum(amt)::DOUBLE, 0) AS top5_share,
       sum(amt::DOUBLE * amt::DOUBLE) / nullif(sum(amt)::DOUBLE * sum(amt)::DOUBLE, 0) AS hhi
FROM r GROUP BY month"""


def drawn_amount_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per business day, successful draws and their amount as first reported
    (from the rows that had arrived by the end of the next day) and as known
    now, with the change between the two."""
    draws = Extracts(spark, data_dir).draw_requests
    rows = draws.withColumn("status", clean_code("status"))
    # A draw can only count for days on which one of its rows is a success.
    candidates = rows.where(_status_is("SUCCESS")).select("draw_id", F.col("biz_date").alias("_day")).distinct()
    known = rows.join(candidates, "draw_id").where(F.to_date("ingested_at") <= F.date_add("_day", 1))
    first = latest_per_key(known, ["draw_id", "_day"], draw_order()).where(F.col("biz_date") == F.col("_day"))

    def totals(current: DataFrame, name: str) -> DataFrame:
        return current.where(_status_is("SUCCESS")).groupBy("biz_date").agg(
            F.count("*").alias(f"{name}_draws"), F.sum("amount").alias(f"{name}_amount")
        )

    out = (
        draws.select("biz_date").distinct()
        .join(totals(first, "first"), "biz_date", "left")
        .join(totals(current_draws(draws), "final"), "biz_date", "left")
    )
    return out.select(
        "biz_date",
        *[
            column
            for name in ("first", "final")
            for column in (
                F.coalesce(f"{name}_draws", F.lit(0).cast("bigint")).alias(f"{name}_draws"),
                zero_money(F.col(f"{name}_amount")).alias(f"{name}_amount"),
            )
        ],
        (zero_money(F.col("final_amount")) - zero_money(F.col("first_amount"))).alias("change"),
    )


DRAWN_AMOUNT_RESTATEMENTS_SQL = with_ctes(CURRENT_DRAWS_SQL) + f"""
, days AS (SELECT DISTINCT biz_date AS day FROM draw_requests),
k AS (SELECT days.day, d.biz_date, {clean_sql('d.status')} AS status, d.amount,
             row_number() OVER (PARTITION BY days.day, d.draw_id
                                ORDER BY requested_at DESC, ingested_at DESC, {clean_sql('d.status')} ASC,
                                         amount ASC NULLS LAST, merchant_id ASC NULLS LAST) AS rn
      FROM days JOIN draw_requests d ON d.ingested_at < days.day + INTERVAL 2 DAY),
a AS (SELECT day, count(*) AS n, sum(amount) AS amt FROM k
      WHERE rn = 1 AND status = 'SUCCESS' AND biz_date = day GROUP BY day),
b AS (SELECT biz_date AS day, count(*) AS n, sum(amount) AS amt FROM cd WHERE status = 'SUCCESS' GROUP BY biz_date)
SELECT days.day AS biz_date, coalesce(a.n, 0)::BIGINT AS first_draws, CAST(coalesce(a.amt, 0) AS DECIMAL(28,2)) AS first_amount,
       coalesce(b.n, 0)::BIGINT AS final_draws, CAST(coalesce(b.amt, 0) AS DECIMAL(28,2)) AS final_amount,
       CAST(coalesce(b.amt, 0) - coalesce(a.amt, 0) AS DECIMAL(29,2)) AS change
FROM days LEFT JOIN a ON a.day = days.day LEFT JOIN b ON b.day = days.day"""


def store_active_borrowers(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Store the borrowers with a successful draw per business day and product,
    as bitmaps; any period or subtotal can be counted from them."""
    x = Extracts(spark, data_dir)
    # One row per credit line, borrower and day, so a busy line joins as few rows.
    active = current_draws(x.draw_requests).where(_status_is("SUCCESS")).select("app_id", "borrower_id", "biz_date").distinct()
    products = current_credits(x.credit_apps, clean=False).select("app_id", "product")
    daily = id_bitmaps(active.join(products, "app_id", "left"), ["biz_date", "product"], "borrower_id")
    replace_table(daily, path)
    return spark.read.schema(daily.schema).parquet(path)


def rolling_active_borrowers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Exact number of different borrowers who drew within the last 1, 7 and 30
    days, for every day, per product and in total."""
    stored = store_active_borrowers(spark, data_dir, out_dir or run_folder(spark, "active_borrowers"))
    levels = F.explode(
        F.array(
            F.struct(F.col("product"), F.lit(False).alias("is_total")),
            F.struct(F.lit(None).cast("string").alias("product"), F.lit(True).alias("is_total")),
        )
    ).alias("_level")
    leveled = stored.select("biz_date", "bucket", "ids", levels).select("biz_date", "bucket", "ids", "_level.*")
    bitmaps = merge_bitmaps(leveled, ["biz_date", "product", "is_total"])
    first, last = (stored.agg(f("biz_date")).scalar() for f in (F.min, F.max))
    periods = {"active_1d": 1, "active_7d": 7, "active_30d": 30}
    return rolling_counts(bitmaps, ["product", "is_total"], "biz_date", periods, first, last).select(
        "biz_date", "product", "is_total", *periods
    )


ROLLING_ACTIVE_BORROWERS_SQL = with_ctes(CURRENT_CREDITS_SQL, CURRENT_DRAWS_SQL) + """
, s AS (SELECT DISTINCT d.biz_date, cc.product, d.borrower_id FROM cd d LEFT JOIN cc ON d.app_id = cc.app_id
        WHERE d.status = 'SUCCESS'),
g AS (SELECT *, false AS is_total FROM s UNION ALL SELECT biz_date, NULL, borrower_id, true FROM s),
days AS (SELECT CAST(unnest(generate_series(min(biz_date), max(biz_date), INTERVAL 1 DAY)) AS DATE) AS day FROM s),
k AS (SELECT DISTINCT product, is_total FROM g)
SELECT day AS biz_date, k.product, k.is_total,
       count(DISTINCT borrower_id) FILTER (WHERE biz_date = day)::BIGINT AS active_1d,
       count(DISTINCT borrower_id) FILTER (WHERE biz_date > day - 7)::BIGINT AS active_7d,
       count(DISTINCT borrower_id)::BIGINT AS active_30d
FROM days CROSS JOIN k LEFT JOIN g ON g.product IS NOT DISTINCT FROM k.product AND g.is_total = k.is_total
                                  AND g.biz_date BETWEEN day - 29 AND day
GROUP BY ALL"""
