"""Price-increase and process monitors.

Price: every quote is compared with the same borrower's previous quote for
the product (ordered by quote time, then quote id), over the whole history,
before any slicing to a report day, so the first quote of a day still has
its predecessor.

Process: credit cases move through APPLY, REVIEW, APPROVE and DRAW; the
funnel operator computes when each case reached each stage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendlake.functions.text import clean_code, micros_between, wall_clock
from lendlake.operators.funnel import STAGES, last_stage_reached, reach_column, stage_counts, stage_reach_times
from lendlake.operators.ledger import current_credits, current_draws, latest_per_key, previous_in_order, ratio
from lendlake.operators.paths import frequent_paths
from lendlake.operators.stats import distribution, most_frequent, seconds_between
from lendlake.plans.common_sql import CURRENT_DRAWS_SQL, clean_sql, with_ctes
from lendlake.plans.ledger import latest_value
from lendlake.sources.sinks import write_snapshot
from lendlake.sources.tables import Extracts
from lendlake.session import run_folder


def quote_changes(rate_quotes: DataFrame) -> DataFrame:
    """Quotes with a rate, each with the previous rate of its borrower and
    product, the change and its direction (FIRST, UP, SAME, DOWN) by exact
    decimal comparison. The previous quote is found per quote day and carried
    across days, so a borrower with a very long quote history is not sorted
    in one task."""
    quotes = rate_quotes.where(F.col("annual_rate").isNotNull())
    out = previous_in_order(
        quotes, ["borrower_id", "product"], ["quoted_at", "quote_id"], "annual_rate", F.to_date("quoted_at"),
        "prev_rate",
    )
    change = F.col("annual_rate") - F.col("prev_rate")
    direction = (
        F.when(F.col("prev_rate").isNull(), F.lit("FIRST"))
        .when(F.col("annual_rate") > F.col("prev_rate"), F.lit("UP"))
        .when(F.col("annual_rate") == F.col("prev_rate"), F.lit("SAME"))
        .otherwise(F.lit("DOWN"))
    )
    return out.withColumns({"change": change, "direction": direction})


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every quote with its previous rate, change and direction."""
    return quote_changes(Extracts(spark, data_dir).rate_quotes).select(
        "quote_id", "borrower_id", "product", "quoted_at", "annual_rate", "prev_rate", "change", "direction"
    )


QUOTE_CHANGES_SQL = """
qc AS (
  SELECT *, annual_rate - prev_rate AS change,
         CASE WHEN prev_rate IS NULL THEN 'FIRST' WHEN annual_rate > prev_rate THEN 'UP'
              WHEN annual_rate = prev_rate THEN 'SAME' ELSE 'DOWN' END AS direction
  FROM (SELECT *, lag(annual_rate) OVER (PARTITION BY borrower_id, product ORDER BY quoted_at, quote_id) AS prev_rate
        FROM rate_quotes WHERE annual_rate IS NOT NULL))"""

PRICE_CHANGES_SQL = with_ctes(QUOTE_CHANGES_SQL) + """
SELECT quote_id, borrower_id, product, quoted_at, annual_rate, prev_rate, CAST(change AS DECIMAL(10,6)) AS change,
       direction FROM qc"""


def price_drift_monitor(
    spark: SparkSession, data_dir: str, allowance: str = "0.0025", limit: str = "0.05"
) -> DataFrame:
    """Quotes at which a borrower's price for a product has drifted up by ``limit``.

    The drift is a one-sided cumulative sum: each quote adds its rise less the
    ``allowance``, and a negative sum starts again at 0. It equals the quote's
    level, its rate less the allowance of all quotes before it, minus the lowest
    level so far. Counts and lowest levels are taken per quote day and combined
    across days, so a borrower with a very long history is never in one task.
    """
    keys, day = ["borrower_id", "product"], F.to_date("quoted_at").alias("_day")
    step = F.lit(allowance).cast("decimal(9,6)")

    def level(rate: str, index: Column) -> Column:
        return (F.col(rate) - step * index).cast("decimal(28,6)")

    def low(index: Column) -> Column:
        # The least level, and the latest quote that has it: ``back`` is its index, negated.
        return F.struct(
            level("annual_rate", index).alias("level"), (-index).cast("bigint").alias("back"), F.col("annual_rate").alias("rate")
        )

    quotes = Extracts(spark, data_dir).rate_quotes.where(F.col("annual_rate").isNotNull())
    inner = Window.partitionBy(*keys, "_day").orderBy("quoted_at", "quote_id")
    rows = quotes.select("quote_id", *keys, "quoted_at", "annual_rate", day)
    rows = rows.withColumn("_pos", (F.row_number().over(inner) - 1).cast("bigint"))
    days = rows.groupBy(*keys, "_day").agg(
        F.count("*").alias("_n"),
        F.min(low(F.col("_pos"))).alias("_low"),
        F.max_by("annual_rate", "_pos").alias("_last"),
    )
    across = Window.partitionBy(*keys).orderBy("_day")
    before = across.rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0).cast("bigint")))
    shifted = F.struct(
        (F.col("_low.level") - step * F.col("_before")).cast("decimal(28,6)").alias("level"),
        (F.col("_low.back") - F.col("_before")).alias("back"),
        F.col("_low.rate").alias("rate"),
    )
    days = days.withColumn("_low", shifted).select(
        *keys, "_day", "_before",
        F.min("_low").over(before).alias("_low_before"),
        F.lag(level("_last", F.col("_before") + F.col("_n") - 1)).over(across).alias("_last_level"),
    )
    index = F.col("_before") + F.col("_pos")
    so_far = inner.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.join(days, [*keys, "_day"]).withColumn("_low", F.least("_low_before", F.min(low(index)).over(so_far)))
    rows = rows.withColumn("drift", (level("annual_rate", index) - F.col("_low.level")).cast("decimal(18,6)"))
    previous = F.coalesce(F.lag("drift").over(inner), F.col("_last_level") - F.col("_low_before.level"))
    threshold = F.lit(limit).cast("decimal(18,6)")
    return rows.withColumn("_previous", previous).where((F.col("drift") >= threshold) & (F.col("_previous") < threshold)).select(
        "quote_id", *keys, "quoted_at", "annual_rate",
        F.col("_low.rate").alias("base_rate"), (index + F.col("_low.back")).alias("quotes"), "drift",
    )


PRICE_DRIFT_MONITOR_SQL = """
WITH RECURSIVE q AS (
  SELECT *, row_number() OVER (PARTITION BY borrower_id, product ORDER BY quoted_at, quote_id) AS n
  FROM rate_quotes WHERE annual_rate IS NOT NULL),
s AS (
  SELECT q.*, CAST(0 AS DECIMAL(18,6)) AS drift, CAST(0 AS DECIMAL(18,6)) AS before, annual_rate AS base_rate,
         0::BIGINT AS quotes FROM q WHERE n = 1
  UNION ALL
  SELECT q.*, CAST(greatest(s.drift + q.annual_rate - s.annual_rate - 0.0025, 0) AS DECIMAL(18,6)), s.drift,
         CASE WHEN s.drift + q.annual_rate - s.annual_rate > 0.0025 THEN s.base_rate ELSE q.annual_rate END,
         CASE WHEN s.drift + q.annual_rate - s.annual_rate > 0.0025 THEN s.quotes + 1 ELSE 0 END
  FROM s JOIN q ON q.borrower_id = s.borrower_id AND q.product = s.product AND q.n = s.n + 1)
SELECT quote_id, borrower_id, product, quoted_at, annual_rate, base_rate, quotes, drift
FROM s WHERE drift >= 0.05 AND before < 0.05"""


def price_increase_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly share of quotes that raised the price and the mean rise, per
    product and quoting channel."""
    q = quote_changes(Extracts(spark, data_dir).rate_quotes)
    up = F.col("direction") == "UP"
    out = q.groupBy(F.trunc("quoted_at", "month").alias("month"), "product", "channel").agg(
        F.count("*").alias("quotes"),
        F.count_if(up).alias("increases"),
        F.count_if(F.col("direction") == "DOWN").alias("decreases"),
        F.avg(F.when(up, F.col("change").cast("double"))).alias("mean_rise"),
    )
    return out.withColumn("increase_share", ratio(F.col("increases"), F.col("quotes"))).select(
        "month", "product", "channel", "quotes", "increases", "decreases", "increase_share", "mean_rise"
    )


PRICE_INCREASE_SUMMARY_SQL = with_ctes(QUOTE_CHANGES_SQL) + """
SELECT CAST(date_trunc('month', quoted_at) AS DATE) AS month, product, channel, count(*)::BIGINT AS quotes,
       count(*) FILTER (WHERE direction = 'UP')::BIGINT AS increases,
       count(*) FILTER (WHERE direction = 'DOWN')::BIGINT AS decreases,
       (count(*) FILTER (WHERE direction = 'UP'))::DOUBLE / count(*) AS increase_share,
       avg(change::DOUBLE) FILTER (WHERE direction = 'UP') AS mean_rise
FROM qc GROUP BY ALL"""


def draws_within(quotes: DataFrame, draws: DataFrame, days: int) -> DataFrame:
    """Quotes flagged ``converted`` when the borrower has a draw with
    quoted_at < requested_at <= quoted_at + ``days`` days.

    Draws are first reduced to their earliest and latest time per borrower and
    day (a partial aggregation, so a borrower with very many draws becomes one
    row per day). A quote then needs two times only: the last draw of its own day
    and the first draw of a later one. ``days`` must be at least 1, so a later
    draw on the quote's own day is always within reach.
    """
    if days < 1:
        raise ValueError("days must be at least 1")
    per_day = draws.groupBy("borrower_id", F.to_date("requested_at").alias("_day")).agg(
        F.min("requested_at").alias("_first"), F.max("requested_at").alias("_last")
    )
    end = F.col("quoted_at") + F.make_interval(days=F.lit(days))
    dated = quotes.withColumn("_day", F.to_date("quoted_at"))
    later = Window.partitionBy("borrower_id").orderBy(F.desc("_day")).rowsBetween(Window.unboundedPreceding, -1)
    times = dated.select("borrower_id", "_day").distinct().join(per_day, ["borrower_id", "_day"], "full").select(
        "borrower_id", "_day", "_last", F.last("_first", ignorenulls=True).over(later).alias("_next")
    )
    converted = F.coalesce(F.col("_last") > F.col("quoted_at"), F.lit(False)) | F.coalesce(F.col("_next") <= end, F.lit(False))
    return dated.join(times, ["borrower_id", "_day"], "left").withColumn("converted", converted).select(
        *quotes.columns, "converted"
    )


def price_change_draw_response(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """How often borrowers make a successful draw within ``days`` days after a
    raised, unchanged or lowered price quote."""
    x = Extracts(spark, data_dir)
    quotes = quote_changes(x.rate_quotes).select("quote_id", "borrower_id", "product", "quoted_at", "direction")
    draws = current_draws(x.draw_requests).where(F.col("status") == "SUCCESS").select("borrower_id", "requested_at")
    flagged = draws_within(quotes, draws, days)
    out = flagged.groupBy("product", "direction").agg(
        F.count("*").alias("quotes"), F.count_if("converted").alias("converted")
    )
    return out.withColumn("conversion_rate", ratio(F.col("converted"), F.col("quotes")))


PRICE_CHANGE_DRAW_RESPONSE_SQL = with_ctes(QUOTE_CHANGES_SQL, CURRENT_DRAWS_SQL) + """
, f AS (SELECT q.quote_id, q.product, q.direction,
               EXISTS (SELECT 1 FROM cd d WHERE d.borrower_id = q.borrower_id AND d.status = 'SUCCESS'
                       AND d.requested_at > q.quoted_at AND d.requested_at <= q.quoted_at + INTERVAL 30 DAY) AS conv
        FROM qc q)
SELECT product, direction, count(*)::BIGINT AS quotes, count(*) FILTER (WHERE conv)::BIGINT AS converted,
       (count(*) FILTER (WHERE conv))::DOUBLE / count(*) AS conversion_rate
FROM f GROUP BY ALL"""


def price_increase_monitor(
    spark: SparkSession, data_dir: str, day: dt.date | None = None, out_dir: str | None = None
) -> DataFrame:
    """The daily price-increase monitor for ``day`` (default: the latest
    quote day), written under that day; a rerun replaces only that day."""
    quotes = Extracts(spark, data_dir).rate_quotes
    day = day or latest_value(quotes.select(F.to_date("quoted_at").alias("d")), "d")
    q = quote_changes(quotes).where(F.to_date("quoted_at") == F.lit(day))
    per = q.groupBy("product", "direction").agg(
        F.count("*").alias("quotes"),
        F.count_distinct("borrower_id").alias("borrowers"),
        F.avg(F.col("change").cast("double")).alias("mean_change"),
    )
    share = q.groupBy("product").agg(
        ratio(F.count_if(F.col("direction") == "UP"), F.count("*")).alias("increase_share")
    )
    summary = per.join(share, "product")
    root = out_dir or run_folder(spark, "price_increase_monitor")
    path = write_snapshot(summary, root, "day", day.isoformat())
    return spark.read.parquet(path)


PRICE_INCREASE_MONITOR_SQL = with_ctes(QUOTE_CHANGES_SQL) + """
, d AS (SELECT * FROM qc WHERE CAST(quoted_at AS DATE) = (SELECT max(CAST(quoted_at AS DATE)) FROM rate_quotes))
SELECT product, direction, count(*)::BIGINT AS quotes, count(DISTINCT borrower_id)::BIGINT AS borrowers,
       avg(change::DOUBLE) AS mean_change,
       any_value(s.share) AS increase_share
FROM d JOIN (SELECT product AS p, (count(*) FILTER (WHERE direction = 'UP'))::DOUBLE / count(*) AS share
             FROM d GROUP BY 1) s ON s.p = d.product
GROUP BY product, direction"""


def process_monitor(
    spark: SparkSession, data_dir: str, day: dt.date | None = None, out_dir: str | None = None
) -> DataFrame:
    """Cases reaching each stage in order, with step conversion, per
    application day (the day of the APPLY reach time). The run day's funnel
    (default: the latest case day) is written under that day."""
    reach = stage_reach_times(Extracts(spark, data_dir).flow_events)
    counts = stage_counts(
        reach.withColumn("biz_date", F.to_date(reach_column(STAGES[0]))), ["biz_date"]
    ).select("biz_date", "stage", "cases", "step_rate")
    root = out_dir or run_folder(spark, "process_monitor")
    run_day = day or latest_value(counts, "biz_date")
    write_snapshot(counts.where(F.col("biz_date") == F.lit(run_day)), root, "day", run_day.isoformat())
    return counts


_REACH_SQL = f"""
e AS (SELECT app_id, {clean_sql('stage')} AS st, event_at AS t FROM flow_events),
r1 AS (SELECT app_id, min(t) AS apply_at FROM e WHERE st = 'APPLY' GROUP BY 1),
r2 AS (SELECT r1.app_id, any_value(apply_at) AS apply_at, min(e.t) AS review_at
       FROM r1 LEFT JOIN e ON e.app_id = r1.app_id AND e.st = 'REVIEW' AND e.t > r1.apply_at GROUP BY 1),
r3 AS (SELECT r2.app_id, any_value(apply_at) AS apply_at, any_value(review_at) AS review_at, min(e.t) AS approve_at
       FROM r2 LEFT JOIN e ON e.app_id = r2.app_id AND e.st = 'APPROVE' AND e.t > r2.review_at GROUP BY 1),
reach AS (SELECT r3.app_id, any_value(apply_at) AS apply_at, any_value(review_at) AS review_at,
                 any_value(approve_at) AS approve_at, min(e.t) AS draw_at
          FROM r3 LEFT JOIN e ON e.app_id = r3.app_id AND e.st = 'DRAW' AND e.t > r3.approve_at GROUP BY 1)"""

PROCESS_MONITOR_SQL = with_ctes(_REACH_SQL) + """
, c AS (SELECT CAST(apply_at AS DATE) AS biz_date, count(apply_at) AS a, count(review_at) AS r,
               count(approve_at) AS p, count(draw_at) AS d FROM reach GROUP BY 1)
SELECT biz_date, 'APPLY' AS stage, a::BIGINT AS cases, NULL::DOUBLE AS step_rate FROM c
UNION ALL SELECT biz_date, 'REVIEW', r, r::DOUBLE / nullif(a, 0) FROM c
UNION ALL SELECT biz_date, 'APPROVE', p, p::DOUBLE / nullif(r, 0) FROM c
UNION ALL SELECT biz_date, 'DRAW', d, d::DOUBLE / nullif(p, 0) FROM c"""


def process_funnel_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stage funnel over the whole period per product (the product of the
    case's current credit version; null when the case has no credit row)."""
    x = Extracts(spark, data_dir)
    reach = stage_reach_times(x.flow_events)
    products = current_credits(x.credit_apps, clean=False).select("app_id", "product")
    return stage_counts(reach.join(products, "app_id", "left"), ["product"]).select(
        "product", "stage", "cases", "drop_off", "step_rate"
    )


PROCESS_FUNNEL_BY_PRODUCT_SQL = with_ctes(_REACH_SQL) + """
, pr AS (SELECT app_id, product FROM (SELECT *, row_number() OVER (PARTITION BY app_id ORDER BY version DESC,
                updated_at DESC) AS rn FROM credit_apps) WHERE rn = 1),
c AS (SELECT pr.product, count(apply_at) AS a, count(review_at) AS r, count(approve_at) AS p, count(draw_at) AS d
      FROM reach LEFT JOIN pr ON reach.app_id = pr.app_id GROUP BY 1)
SELECT product, 'APPLY' AS stage, a::BIGINT AS cases, NULL::BIGINT AS drop_off, NULL::DOUBLE AS step_rate FROM c
UNION ALL SELECT product, 'REVIEW', r, a - r, r::DOUBLE / nullif(a, 0) FROM c
UNION ALL SELECT product, 'APPROVE', p, r - p, p::DOUBLE / nullif(r, 0) FROM c
UNION ALL SELECT product, 'DRAW', d, p - d, d::DOUBLE / nullif(p, 0) FROM c"""


def stage_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds between consecutive stages per month of application: cases,
    mean, exact median and 90th percentile."""
    reach = stage_reach_times(Extracts(spark, data_dir).flow_events)
    waits = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(cur).alias("step"),
                    seconds_between(reach_column(prev), reach_column(cur)).alias("wait"),
                )
                for prev, cur in zip(STAGES, STAGES[1:])
            ]
        )
    )
    rows = reach.select(F.trunc(reach_column(STAGES[0]), "month").alias("month"), waits.alias("_w")).select(
        "month", "_w.step", "_w.wait"
    ).where(F.col("wait").isNotNull())
    return distribution(rows, ["month", "step"], "wait", {"p50_seconds": 50, "p90_seconds": 90}).select(
        "month", "step", F.col("rows").alias("cases"), F.col("mean").alias("mean_seconds"), "p50_seconds", "p90_seconds"
    )


STAGE_DURATIONS_SQL = with_ctes(_REACH_SQL) + """
, w AS (SELECT CAST(date_trunc('month', apply_at) AS DATE) AS month, 'REVIEW' AS step,
               (epoch_us(review_at) - epoch_us(apply_at)) / 1e6 AS wait FROM reach WHERE review_at IS NOT NULL
        UNION ALL SELECT CAST(date_trunc('month', apply_at) AS DATE), 'APPROVE',
               (epoch_us(approve_at) - epoch_us(review_at)) / 1e6 FROM reach WHERE approve_at IS NOT NULL
        UNION ALL SELECT CAST(date_trunc('month', apply_at) AS DATE), 'DRAW',
               (epoch_us(draw_at) - epoch_us(approve_at)) / 1e6 FROM reach WHERE draw_at IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY month, step ORDER BY wait) AS rk,
             count(*) OVER (PARTITION BY month, step) AS cnt FROM w)
SELECT month, step, count(*)::BIGINT AS cases, avg(wait) AS mean_seconds,
       min(wait) FILTER (WHERE rk >= (50 * cnt + 99) // 100) AS p50_seconds,
       min(wait) FILTER (WHERE rk >= (90 * cnt + 99) // 100) AS p90_seconds
FROM r GROUP BY ALL"""


def stuck_cases(spark: SparkSession, data_dir: str, cutoff: dt.datetime | None = None) -> DataFrame:
    """Applications still pending more than a day after they were made, as of
    ``cutoff`` (default: the latest ledger change), with the last stage seen."""
    x = Extracts(spark, data_dir)
    credits = x.credit_apps
    cutoff = cutoff or latest_value(credits, "updated_at")
    t = wall_clock(cutoff)
    current = latest_per_key(
        credits.where(F.col("updated_at") <= t), ["app_id"], [F.col("version").desc(), F.col("updated_at").desc()]
    ).withColumn("status", clean_code("status"))
    pending = current.where(
        (F.col("status") == "PENDING") & (F.col("applied_at") <= t - F.expr("INTERVAL 24 HOURS"))
    )
    reach = stage_reach_times(x.flow_events.where(F.col("event_at") <= t))
    return pending.join(reach, "app_id", "left").select(
        "app_id",
        "borrower_id",
        "product",
        "applied_at",
        (micros_between(F.col("applied_at"), t) / F.lit(3.6e9)).alias("hours_waiting"),
        last_stage_reached().alias("last_stage"),
    )


STUCK_CASES_SQL = f"""
WITH T AS (SELECT max(updated_at) AS t FROM credit_apps),
cc AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY app_id ORDER BY version DESC, updated_at DESC) AS rn
                      FROM credit_apps WHERE updated_at <= (SELECT t FROM T)) WHERE rn = 1),
{_REACH_SQL.strip().replace("FROM flow_events)", "FROM flow_events WHERE event_at <= (SELECT t FROM T))")}
SELECT cc.app_id, cc.borrower_id, cc.product, cc.applied_at,
       (epoch_us((SELECT t FROM T)) - epoch_us(cc.applied_at)) / 3.6e9 AS hours_waiting,
       CASE WHEN draw_at IS NOT NULL THEN 'DRAW' WHEN approve_at IS NOT NULL THEN 'APPROVE'
            WHEN review_at IS NOT NULL THEN 'REVIEW' WHEN apply_at IS NOT NULL THEN 'APPLY' END AS last_stage
FROM cc LEFT JOIN reach ON cc.app_id = reach.app_id
WHERE {clean_sql('cc.status')} = 'PENDING' AND cc.applied_at <= (SELECT t FROM T) - INTERVAL 24 HOUR"""


def error_rate_by_node(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of process events that are errors per node and day, with the
    most frequent error code. Events are counted as distinct event_ids, so a
    redelivered event counts once."""
    events = Extracts(spark, data_dir).flow_events.select(
        "event_id", F.to_date("event_at").alias("biz_date"), "node", clean_code("stage").alias("stage"), "error_code"
    )
    is_error = F.col("stage") == "ERROR"
    base = events.groupBy("biz_date", "node").agg(
        F.count_distinct("event_id").alias("events"),
        F.count_distinct(F.when(is_error, F.col("event_id"))).alias("errors"),
    )
    coded = events.where(is_error & F.col("error_code").isNotNull()).select(
        "biz_date", "node", "error_code", "event_id"
    ).distinct()
    top = most_frequent(coded, ["biz_date", "node"], "error_code", "top_error_code")
    return base.join(top, ["biz_date", "node"], "left").withColumn(
        "error_rate", ratio(F.col("errors"), F.col("events"))
    ).select("biz_date", "node", "events", "errors", "error_rate", "top_error_code")


ERROR_RATE_BY_NODE_SQL = f"""
WITH e AS (SELECT event_id, CAST(event_at AS DATE) AS biz_date, node, {clean_sql('stage')} AS stage, error_code
           FROM flow_events),
b AS (SELECT biz_date, node, count(DISTINCT event_id)::BIGINT AS events,
             count(DISTINCT event_id) FILTER (WHERE stage = 'ERROR')::BIGINT AS errors FROM e GROUP BY ALL),
c AS (SELECT biz_date, node, error_code, count(DISTINCT event_id) AS n FROM e
      WHERE stage = 'ERROR' AND error_code IS NOT NULL GROUP BY ALL),
t AS (SELECT biz_date, node, arg_min(error_code, (-n, error_code)) AS top_error_code FROM c GROUP BY ALL)
SELECT b.*, errors::DOUBLE / events AS error_rate, t.top_error_code
FROM b LEFT JOIN t ON b.biz_date = t.biz_date AND b.node = t.node"""


def funnel_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stage funnel per acquisition channel and week of application (the
    Monday on or before the APPLY reach day): cases reaching each stage and
    step conversion. The channel is that of the borrower of the case's
    current credit, null when either is unknown."""
    x = Extracts(spark, data_dir)
    reach = stage_reach_times(x.flow_events)
    credits = current_credits(x.credit_apps, clean=False).select("app_id", "borrower_id")
    channels = x.borrowers.select("borrower_id", "channel")
    cases = reach.join(credits, "app_id", "left").join(channels, "borrower_id", "left").withColumn(
        "week", F.to_date(F.date_trunc("week", reach_column(STAGES[0])))
    )
    return stage_counts(cases, ["channel", "week"]).select("channel", "week", "stage", "cases", "step_rate")


FUNNEL_BY_CHANNEL_SQL = with_ctes(_REACH_SQL) + """
, cr AS (SELECT app_id, borrower_id FROM (SELECT *, row_number() OVER (PARTITION BY app_id ORDER BY version DESC,
                updated_at DESC) AS rn FROM credit_apps) WHERE rn = 1),
c AS (SELECT b.channel, CAST(date_trunc('week', reach.apply_at) AS DATE) AS week, count(apply_at) AS a,
             count(review_at) AS r, count(approve_at) AS p, count(draw_at) AS d
      FROM reach LEFT JOIN cr ON reach.app_id = cr.app_id LEFT JOIN borrowers b ON cr.borrower_id = b.borrower_id
      GROUP BY ALL)
SELECT channel, week, 'APPLY' AS stage, a::BIGINT AS cases, NULL::DOUBLE AS step_rate FROM c
UNION ALL SELECT channel, week, 'REVIEW', r, r::DOUBLE / nullif(a, 0) FROM c
UNION ALL SELECT channel, week, 'APPROVE', p, p::DOUBLE / nullif(r, 0) FROM c
UNION ALL SELECT channel, week, 'DRAW', d, d::DOUBLE / nullif(p, 0) FROM c"""


def frequent_process_paths(spark: SparkSession, data_dir: str, min_share: str = "0.01") -> DataFrame:
    """Stage sequences that at least ``min_share`` of all credit cases contain,
    errors and returns included, to see where the process takes detours."""
    events = Extracts(spark, data_dir).flow_events.withColumn("stage", clean_code("stage"))
    return frequent_paths(events, "app_id", "stage", ["event_at", "event_id"], min_share)


FREQUENT_PROCESS_PATHS_SQL = f"""
WITH RECURSIVE e AS (SELECT DISTINCT app_id, event_id, {clean_sql('stage')} AS stage, event_at FROM flow_events),
c AS (SELECT app_id, stage, row_number() OVER (PARTITION BY app_id ORDER BY event_at, event_id, stage) AS n FROM e),
s AS (SELECT app_id, [stage] AS path, n FROM c
      UNION ALL SELECT s.app_id, list_append(s.path, c.stage), c.n FROM s JOIN c ON c.app_id = s.app_id AND c.n > s.n)
SELECT path, count(DISTINCT app_id)::BIGINT AS cases,
       count(DISTINCT app_id)::DOUBLE / (SELECT count(DISTINCT app_id) FROM e) AS share
FROM s GROUP BY path HAVING count(DISTINCT app_id) * 100 >= (SELECT count(DISTINCT app_id) FROM e)"""
