"""Customer profile dimension, risk tiers and target lists."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.functions.lookup import MAX_CASE_BANDS, tier_expression
from lendlake.functions.text import clean_code, clean_label
from lendlake.operators.lookups import check_disjoint, interval_lookup


def assign_tier(df: DataFrame, bands: DataFrame, score_col: str = "risk_score", out: str = "risk_tier") -> DataFrame:
    """Add the risk-pricing tier of ``score_col`` (band ``lo <= s < hi``).

    A handful of bands becomes a CASE expression; more of them are joined by
    score bucket. Either way a null or uncovered score is UNKNOWN, and
    overlapping bands are an error.
    """
    few = bands.select("risk_tier", "lo", "hi").limit(MAX_CASE_BANDS + 1).collect()
    if len(few) <= MAX_CASE_BANDS:
        return df.withColumn(out, tier_expression(few, score_col))
    check_disjoint(bands)
    tiers = bands.select("lo", "hi", F.col("risk_tier").alias("_tier"))
    found = interval_lookup(df, tiers, score_col, ["_tier"])
    return found.withColumn(out, F.coalesce("_tier", F.lit("UNKNOWN"))).drop("_tier")


def profile_dimension(borrowers: DataFrame, bands: DataFrame) -> DataFrame:
    """Cleaned profile: segment trimmed and lower-cased (empty is null), tier added."""
    return assign_tier(borrowers.withColumn("segment", clean_label("segment")), bands)


def attach_profile(
    facts: DataFrame,
    profiles: DataFrame,
    columns: Sequence[str],
    key: str = "borrower_id",
    tier_col: str | None = "risk_tier",
) -> DataFrame:
    """Left join profile levels onto fact rows.

    Profiles hold one row per key, so fact rows are never multiplied; a fact
    without a profile keeps its row with null levels and an UNKNOWN tier.
    """
    cols = [key, *columns] + ([tier_col] if tier_col else [])
    joined = facts.join(profiles.select(*cols), key, "left")
    if tier_col:
        joined = joined.withColumn(tier_col, F.coalesce(F.col(tier_col), F.lit("UNKNOWN")))
    return joined


def active_on(day: dt.date | Column, added: str = "added_on", removed: str = "removed_on") -> Column:
    """A membership is active on ``day`` when added on or before it and not yet removed."""
    d = day if isinstance(day, Column) else F.lit(day)
    return (F.col(added) <= d) & (F.col(removed).isNull() | (F.col(removed) > d))


def list_members(target_lists: DataFrame, day: dt.date, list_id: str | None = None) -> DataFrame:
    """Distinct borrower_ids on a list (or on any list) on ``day``.

    List ids compare after trimming and upper-casing, so 'wl_repeat ' and
    'WL_REPEAT' are one list. The result is distinct, so a borrower listed
    twice never multiplies the rows it is joined to.
    """
    rows = target_lists.where(active_on(day))
    if list_id is not None:
        rows = rows.where(clean_code("list_id") == clean_code(F.lit(list_id)))
    return rows.select("borrower_id").distinct()


def profile_filter(
    borrowers: DataFrame,
    areas: Sequence[str] | None = None,
    city_tiers: Sequence[int] | None = None,
    segments: Sequence[str] | None = None,
    score_range: tuple[float | None, float | None] | None = None,
) -> DataFrame:
    """Filter on profile attributes chosen at run time.

    Criteria combine with AND. An omitted criterion keeps every row and an
    empty list keeps none; a null attribute never satisfies a criterion.
    Values are literals in the plan, never spliced into SQL text.
    """
    cond = F.lit(True)
    if areas is not None:
        cond = cond & (F.col("area").isin(list(areas)) if areas else F.lit(False))
    if city_tiers is not None:
        cond = cond & (F.col("city_tier").isin(list(city_tiers)) if city_tiers else F.lit(False))
    if segments is not None:
        wanted = sorted({s.strip().lower() for s in segments})
        cond = cond & (F.lower(clean_code("segment", upper=False)).isin(wanted) if wanted else F.lit(False))
    if score_range is not None:
        lo, hi = score_range
        if lo is not None:
            cond = cond & (F.col("risk_score") >= F.lit(lo))
        if hi is not None:
            cond = cond & (F.col("risk_score") <= F.lit(hi))
        cond = cond & F.col("risk_score").isNotNull()
    return borrowers.where(F.coalesce(cond, F.lit(False)))
