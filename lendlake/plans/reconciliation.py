"""Reconciliation of credit status and amount between system A (core) and
system B (mirror): the daily job and the views built from its verdicts."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions.text import clean_code, wall_clock
from lendlake.operators.digests import differing_ranges, digest_tree, key_range
from lendlake.operators.ledger import current_credits, running_before
from lendlake.operators.lookups import map_status
from lendlake.operators.profiles import assign_tier, attach_profile
from lendlake.operators.reconcile import compare_sides, daily_totals, pair_matrix, side_summary, verdict_table
from lendlake.plans.common_sql import CURRENT_CREDITS_SQL, TIERS_SQL, clean_sql, trim_sql, with_ctes
from lendlake.session import run_folder
from lendlake.sources.sinks import replace_table
from lendlake.sources.tables import Extracts


def with_shared_status(
    core: DataFrame, mirror: DataFrame, status_codes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Both sides with ``std_status``. System A's status is trimmed, upper-cased
    and mapped through the 'core' codes, system B's code is trimmed and mapped
    through the 'mirror' codes; an unmapped one keeps its cleaned text."""
    text_a, text_b = clean_code("status"), clean_code("status_code", upper=False)
    a = map_status(core, text_a, status_codes, "core").withColumn("std_status", F.coalesce("std_status", text_a))
    b = map_status(mirror, text_b, status_codes, "mirror").withColumn("std_status", F.coalesce("std_status", text_b))
    return a, b


def summaries(core: DataFrame, mirror: DataFrame, status_codes: DataFrame) -> tuple[DataFrame, DataFrame]:
    a, b = with_shared_status(core, mirror, status_codes)
    status = F.col("std_status")
    return side_summary(a, "app_id", status, "amount", "a"), side_summary(b, "app_id", status, "amount", "b")


def _sides(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    x = Extracts(spark, data_dir)
    return summaries(x.status_core, x.status_mirror, x.status_codes)


def reconcile_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-key verdicts over the whole extracts, without writing anything."""
    return verdict_table(*_sides(spark, data_dir))


def status_reconciliation_job(
    spark: SparkSession,
    data_dir: str,
    cutoff: dt.datetime | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """The daily two-way reconciliation.

    Both extracts are first saved as of one cutoff (rows captured at or
    before it; default: the latest capture time on either side, taken before
    either extract is read), so the comparison and every figure beside it read
    one consistent copy. Then the per-key verdict table, the per-day
    totals and the status pair matrix are written next to each other, and
    the stored verdict table is returned.
    """
    x = Extracts(spark, data_dir)
    target = out_dir or run_folder(spark, "status_reconciliation")
    core, mirror = x.status_core, x.status_mirror
    if cutoff is None:
        captured = core.agg(F.max("snapshot_at").alias("at")).union(mirror.agg(F.max("synced_at")))
        cutoff = captured.agg(F.max("at")).first()[0]
    if cutoff is not None:
        core = core.where(F.col("snapshot_at") <= wall_clock(cutoff))
        mirror = mirror.where(F.col("synced_at") <= wall_clock(cutoff))
    core.write.mode("overwrite").parquet(os.path.join(target, "extract_a"))
    mirror.write.mode("overwrite").parquet(os.path.join(target, "extract_b"))
    core = spark.read.schema(core.schema).parquet(os.path.join(target, "extract_a"))
    mirror = spark.read.schema(mirror.schema).parquet(os.path.join(target, "extract_b"))

    a, b = summaries(core, mirror, x.status_codes)
    verdict_table(a, b).write.mode("overwrite").parquet(os.path.join(target, "verdicts"))
    verdicts = spark.read.parquet(os.path.join(target, "verdicts"))
    daily_totals(core, mirror, "amount", "amount").write.mode("overwrite").parquet(
        os.path.join(target, "daily_totals")
    )
    pair_matrix(verdicts).write.mode("overwrite").parquet(os.path.join(target, "status_pairs"))
    return verdicts


# Per-key verdicts of the two status systems, as CTEs ending in `vt` (verdict table).
VERDICTS_SQL = f"""
WITH ca AS (SELECT DISTINCT code, std_status FROM status_codes WHERE src_system = 'core'),
cb AS (SELECT DISTINCT code, std_status FROM status_codes WHERE src_system = 'mirror'),
ra AS (SELECT s.app_id, s.biz_date, s.amount, coalesce(ca.std_status, {clean_sql('s.status')}) AS st
       FROM status_core s LEFT JOIN ca ON ca.code = {clean_sql('s.status')}),
rb AS (SELECT s.app_id, s.biz_date, s.amount, coalesce(cb.std_status, {trim_sql('s.status_code')}) AS st
       FROM status_mirror s LEFT JOIN cb ON cb.code = {trim_sql('s.status_code')}),
sa AS (SELECT app_id, count(*) AS rows_a, CASE WHEN count(*) = 1 THEN min(st) END AS status_a,
              CASE WHEN count(*) = 1 THEN min(amount) END AS amount_a, min(biz_date) AS day_a
       FROM ra GROUP BY app_id),
sb AS (SELECT app_id, count(*) AS rows_b, CASE WHEN count(*) = 1 THEN min(st) END AS status_b,
              CASE WHEN count(*) = 1 THEN min(amount) END AS amount_b, min(biz_date) AS day_b
       FROM rb GROUP BY app_id),
k AS (SELECT coalesce(sa.app_id, sb.app_id) AS app_id, status_a, status_b, amount_a, amount_b,
             coalesce(rows_a, 0)::BIGINT AS rows_a, coalesce(rows_b, 0)::BIGINT AS rows_b, day_a, day_b
      FROM (SELECT * FROM sa WHERE app_id IS NOT NULL) sa
      FULL JOIN (SELECT * FROM sb WHERE app_id IS NOT NULL) sb ON sa.app_id = sb.app_id),
v AS (SELECT *, CASE WHEN rows_a > 1 OR rows_b > 1 THEN 'DUPLICATE_KEY' WHEN rows_b = 0 THEN 'ONLY_A'
                     WHEN rows_a = 0 THEN 'ONLY_B' WHEN status_a IS DISTINCT FROM status_b THEN 'STATUS_DIFF'
                     WHEN amount_a IS DISTINCT FROM amount_b THEN 'AMOUNT_DIFF' ELSE 'MATCH' END AS verdict FROM k),
vt AS (SELECT app_id, verdict, status_a, status_b, amount_a, amount_b, rows_a, rows_b FROM v
       UNION ALL SELECT NULL, 'NULL_KEY', NULL, NULL, NULL, NULL, rows_a::BIGINT, 0 FROM sa WHERE app_id IS NULL
       UNION ALL SELECT NULL, 'NULL_KEY', NULL, NULL, NULL, NULL, 0, rows_b::BIGINT FROM sb WHERE app_id IS NULL)
"""

STATUS_RECONCILIATION_JOB_SQL = VERDICTS_SQL + "SELECT * FROM vt"


def reconcile_changed_ranges(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The verdict of every key, joining only the key ranges that differ.

    Each side's digest tree is written first, so that the next comparison can
    start from it. Where the digests of a range agree, both sides hold the same
    rows and one of them settles its verdicts.
    """
    x = Extracts(spark, data_dir)
    root = out_dir or run_folder(spark, "digest_trees")
    sides = with_shared_status(x.status_core, x.status_mirror, x.status_codes)
    trees = []
    for name, side in zip("ab", sides):
        replace_table(digest_tree(side, "app_id", ["std_status", "amount"]), os.path.join(root, name))
        trees.append(spark.read.parquet(os.path.join(root, name)))
    replace_table(differing_ranges(*trees), os.path.join(root, "differing"))
    differing = spark.read.schema("leaf long").parquet(os.path.join(root, "differing"))

    keyed = [side.withColumn("leaf", key_range("app_id")) for side in sides]
    opened = [side.join(differing, "leaf", "left_semi").unionByName(side.where("leaf is null")) for side in keyed]
    status = F.col("std_status")
    joined = verdict_table(*(side_summary(rows, "app_id", status, "amount", s) for rows, s in zip(opened, "ab")))
    same = side_summary(
        keyed[0].where("leaf is not null").join(differing, "leaf", "left_anti"), "app_id", status, "amount", "a"
    )
    return joined.union(
        same.select(
            "app_id", F.when(F.col("rows_a") > 1, "DUPLICATE_KEY").otherwise("MATCH").alias("verdict"),
            "status_a", F.col("status_a").alias("status_b"), "amount_a", F.col("amount_a").alias("amount_b"),
            "rows_a", F.col("rows_a").alias("rows_b"),
        )
    )


RECONCILE_CHANGED_RANGES_SQL = STATUS_RECONCILIATION_JOB_SQL


def missing_keys_both_ways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys one status system holds and the other lacks, in both directions."""
    x = Extracts(spark, data_dir)
    a = side_summary(x.status_core, "app_id", F.col("status"), "amount", "a")
    b = side_summary(x.status_mirror, "app_id", F.col("status_code"), "amount", "b")
    one_sided = compare_sides(a, b, "app_id").where((F.col("rows_a") == 0) | (F.col("rows_b") == 0))
    only_a = F.col("rows_b") == 0
    return one_sided.select(
        "app_id",
        F.when(only_a, F.lit("A")).otherwise(F.lit("B")).alias("only_in"),
        F.when(only_a, F.col("rows_a")).otherwise(F.col("rows_b")).alias("row_count"),
        F.when(only_a, F.col("first_biz_date_a")).otherwise(F.col("first_biz_date_b")).alias("first_biz_date"),
    )


MISSING_KEYS_BOTH_WAYS_SQL = """
WITH a AS (SELECT app_id, count(*) AS n, min(biz_date) AS d FROM status_core WHERE app_id IS NOT NULL GROUP BY 1),
b AS (SELECT app_id, count(*) AS n, min(biz_date) AS d FROM status_mirror WHERE app_id IS NOT NULL GROUP BY 1)
SELECT app_id, 'A' AS only_in, n::BIGINT AS row_count, d AS first_biz_date FROM a WHERE app_id NOT IN (SELECT app_id FROM b)
UNION ALL
SELECT app_id, 'B', n::BIGINT, d FROM b WHERE app_id NOT IN (SELECT app_id FROM a)"""


def loose_records(side: DataFrame, other: DataFrame) -> DataFrame:
    """Records of ``side`` that ``other`` cannot know by key, numbered within their
    day and amount by app_id, nulls last.

    A row without a key counts by itself, a key that ``other`` lacks once per
    day and amount. Numbers are counted per range of keys and carried across
    ranges, so a very common day and amount is not sorted in one task.
    """
    known = other.select("app_id").distinct()
    keyed = side.where(F.col("app_id").isNotNull()).select("app_id", "biz_date", "amount").distinct()
    lost = keyed.join(known, "app_id", "left_anti").withColumn("_part", F.floor(F.col("app_id") / 4096))
    # Rows without a key are interchangeable; any deal keeps them apart.
    blank = side.where(F.col("app_id").isNull()).select(
        "app_id", "biz_date", "amount", F.pmod(F.xxhash64(*side.columns), F.lit(256)).alias("_part")
    )
    chunk = F.struct(F.col("app_id").isNull(), F.col("_part"))
    rows = lost.union(blank)
    return running_before(rows, ["biz_date", "amount"], ["app_id"], chunk, {"_place": F.lit(1)}).drop("_part")


def unmatched_key_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair the records that each status system holds without a key the other
    knows, one to one by day and exact amount, to find credits booked under
    lost or different keys. Records left over keep their side's verdict."""
    x = Extracts(spark, data_dir)
    a = loose_records(x.status_core, x.status_mirror).withColumnRenamed("app_id", "app_id_a")
    b = loose_records(x.status_mirror, x.status_core).withColumnRenamed("app_id", "app_id_b")
    pairs = a.withColumn("_a", F.lit(1)).join(b.withColumn("_b", F.lit(1)), ["biz_date", "amount", "_place"], "full")
    verdict = F.when(F.col("_b").isNull(), "ONLY_A").when(F.col("_a").isNull(), "ONLY_B").otherwise("PAIRED")
    return pairs.select("biz_date", "amount", verdict.alias("verdict"), "app_id_a", "app_id_b")


UNMATCHED_KEY_PAIRING_SQL = """
WITH a AS (SELECT app_id, biz_date, amount FROM status_core WHERE app_id IS NULL
           UNION ALL SELECT DISTINCT app_id, biz_date, amount FROM status_core
           WHERE app_id NOT IN (SELECT app_id FROM status_mirror WHERE app_id IS NOT NULL)),
b AS (SELECT app_id, biz_date, amount FROM status_mirror WHERE app_id IS NULL
      UNION ALL SELECT DISTINCT app_id, biz_date, amount FROM status_mirror
      WHERE app_id NOT IN (SELECT app_id FROM status_core WHERE app_id IS NOT NULL)),
ra AS (SELECT *, row_number() OVER (PARTITION BY biz_date, amount ORDER BY app_id NULLS LAST) AS n FROM a),
rb AS (SELECT *, row_number() OVER (PARTITION BY biz_date, amount ORDER BY app_id NULLS LAST) AS n FROM b)
SELECT coalesce(ra.biz_date, rb.biz_date) AS biz_date, coalesce(ra.amount, rb.amount) AS amount,
       CASE WHEN rb.n IS NULL THEN 'ONLY_A' WHEN ra.n IS NULL THEN 'ONLY_B' ELSE 'PAIRED' END AS verdict,
       ra.app_id AS app_id_a, rb.app_id AS app_id_b
FROM ra FULL JOIN rb ON ra.biz_date = rb.biz_date AND ra.amount = rb.amount AND ra.n = rb.n"""


def status_pair_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconciled keys per verdict and pair of statuses."""
    return pair_matrix(reconcile_verdicts(spark, data_dir))


STATUS_PAIR_MATRIX_SQL = VERDICTS_SQL + """
SELECT verdict, status_a, status_b, count(*)::BIGINT AS key_count FROM vt GROUP BY ALL"""


def reconcile_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts and exact amount totals of both systems per business day."""
    x = Extracts(spark, data_dir)
    return daily_totals(x.status_core, x.status_mirror, "amount", "amount")


RECONCILE_DAILY_TOTALS_SQL = """
WITH a AS (SELECT biz_date, count(*) AS n, sum(amount) AS s FROM status_core GROUP BY 1),
b AS (SELECT biz_date, count(*) AS n, sum(amount) AS s FROM status_mirror GROUP BY 1),
j AS (SELECT coalesce(a.biz_date, b.biz_date) AS biz_date, coalesce(a.n, 0)::BIGINT AS rows_a,
             coalesce(b.n, 0)::BIGINT AS rows_b, CAST(coalesce(a.s, 0) AS DECIMAL(28,2)) AS amount_a,
             CAST(coalesce(b.s, 0) AS DECIMAL(28,2)) AS amount_b
      FROM a FULL JOIN b ON a.biz_date = b.biz_date)
SELECT *, CAST(amount_a - amount_b AS DECIMAL(29,2)) AS amount_diff,
       rows_a = rows_b AND amount_a = amount_b AS balanced FROM j"""


def reconciliation_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys per business day and verdict, each key dated by its earliest
    business day on either side; null keys are left out."""
    keyed = compare_sides(*_sides(spark, data_dir), "app_id")
    day = F.least(F.col("first_biz_date_a"), F.col("first_biz_date_b"))
    return keyed.groupBy(day.alias("biz_date"), "verdict").agg(F.count("*").alias("key_count"))


RECONCILIATION_TREND_SQL = VERDICTS_SQL + """
SELECT least(day_a, day_b) AS biz_date, verdict, count(*)::BIGINT AS key_count FROM v GROUP BY ALL"""


def amount_difference_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys with one row on each side, equal statuses and different amounts,
    with the signed difference (every cent is listed, even when differences
    cancel in the totals)."""
    keyed = compare_sides(*_sides(spark, data_dir), "app_id").where(F.col("verdict") == "AMOUNT_DIFF")
    return keyed.select(
        "app_id",
        F.col("first_biz_date_a").alias("biz_date"),
        "amount_a",
        "amount_b",
        (F.col("amount_a") - F.col("amount_b")).alias("diff"),
    )


AMOUNT_DIFFERENCE_DETAIL_SQL = VERDICTS_SQL + """
SELECT app_id, day_a AS biz_date, amount_a, amount_b, CAST(amount_a - amount_b AS DECIMAL(19,2)) AS diff
FROM v WHERE rows_a = 1 AND rows_b = 1 AND status_a IS NOT DISTINCT FROM status_b AND amount_a <> amount_b"""


def reconciliation_breaks_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconciliation breaks per product and risk tier of the credit: keys
    compared, matches, status and amount differences, one-sided and
    duplicated keys, and the absolute amount difference of the amount breaks.
    Keys without a credit ledger row fall under a null product and the
    UNKNOWN tier. Null keys are left out."""
    x = Extracts(spark, data_dir)
    keyed = compare_sides(*summaries(x.status_core, x.status_mirror, x.status_codes), "app_id")
    credits = current_credits(x.credit_apps).select("app_id", "borrower_id", "product")
    tiers = assign_tier(x.borrowers.select("borrower_id", "risk_score"), x.risk_bands)
    rows = attach_profile(keyed.join(credits, "app_id", "left"), tiers, [], tier_col="risk_tier")
    verdict = F.col("verdict")
    return rows.groupBy("product", "risk_tier").agg(
        F.count("*").alias("keys"),
        F.count_if(verdict == "MATCH").alias("matched"),
        F.count_if(verdict == "STATUS_DIFF").alias("status_diffs"),
        F.count_if(verdict == "AMOUNT_DIFF").alias("amount_diffs"),
        F.count_if(verdict.isin("ONLY_A", "ONLY_B")).alias("one_sided"),
        F.count_if(verdict == "DUPLICATE_KEY").alias("duplicates"),
        F.coalesce(
            F.sum(F.when(verdict == "AMOUNT_DIFF", F.abs(F.col("amount_a") - F.col("amount_b")))),
            F.lit(0).cast("decimal(29,2)"),
        ).cast("decimal(29,2)").alias("abs_amount_diff"),
    )


RECONCILIATION_BREAKS_BY_PRODUCT_SQL = VERDICTS_SQL + with_ctes(CURRENT_CREDITS_SQL, TIERS_SQL).replace(
    "WITH ", ", ", 1
) + """
SELECT cc.product, coalesce(t.risk_tier, 'UNKNOWN') AS risk_tier, count(*)::BIGINT AS keys,
       count(*) FILTER (WHERE verdict = 'MATCH')::BIGINT AS matched,
       count(*) FILTER (WHERE verdict = 'STATUS_DIFF')::BIGINT AS status_diffs,
       count(*) FILTER (WHERE verdict = 'AMOUNT_DIFF')::BIGINT AS amount_diffs,
       count(*) FILTER (WHERE verdict IN ('ONLY_A', 'ONLY_B'))::BIGINT AS one_sided,
       count(*) FILTER (WHERE verdict = 'DUPLICATE_KEY')::BIGINT AS duplicates,
       CAST(coalesce(sum(abs(amount_a - amount_b)) FILTER (WHERE verdict = 'AMOUNT_DIFF'), 0) AS DECIMAL(29,2))
         AS abs_amount_diff
FROM v LEFT JOIN cc ON v.app_id = cc.app_id LEFT JOIN tiers t ON cc.borrower_id = t.borrower_id
GROUP BY ALL"""
