"""Column functions on small rows built here, odd values included."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lendlake.functions import presentation
from lendlake.functions.lookup import tier_expression
from lendlake.functions.text import clean_code, clean_label, descending_text
from lendlake.operators.lookups import map_status


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_clean_code_trims_tabs_and_ideographic_spaces(spark):
    df = one_col(spark, [" approved\t", "　pending　", "", "  ", None, "Canceled "])
    got = [r[0] for r in df.select(clean_code("v", empty_as_null=True)).collect()]
    assert got == ["APPROVED", "PENDING", None, None, None, "CANCELED"]
    labels = [r[0] for r in df.select(clean_label("v")).collect()]
    assert labels == ["approved", "pending", None, None, None, "canceled"]


def test_descending_text_reverses_order_with_prefixes_and_nulls(spark):
    values = ["A", "AB", "B", "", None, "授信", "Z"]
    df = one_col(spark, values)
    keyed = df.select("v", descending_text("v").alias("k")).collect()
    by_key = [r.v for r in sorted(keyed, key=lambda r: r.k, reverse=True)]
    assert by_key == [None, "", "A", "AB", "B", "Z", "授信"]
    keyed = df.select("v", descending_text("v", null_wins=False).alias("k")).collect()
    assert sorted(keyed, key=lambda r: r.k)[0].v is None


def test_tier_bands_with_open_bounds(spark):
    bands = spark.createDataFrame(
        [("D", None, 0), ("C", 0, 3000), ("B", 3000, 7000), ("A", 7000, None)], "risk_tier string, lo int, hi int"
    )
    scores = one_col(spark, [Decimal("-5.00"), Decimal("0.00"), Decimal("2999.99"), Decimal("3000.00"),
                             Decimal("7000.00"), Decimal("99999.00"), None], "decimal(18,2)")
    got = [r[0] for r in scores.select(tier_expression(bands.collect(), "v")).collect()]
    assert got == ["D", "C", "C", "B", "A", "A", "UNKNOWN"]


def test_tier_bands_gap_is_unknown_and_overlap_is_rejected(spark):
    gap = spark.createDataFrame([("C", 0, 10), ("B", 20, 30)], "risk_tier string, lo int, hi int")
    got = [r[0] for r in one_col(spark, [15, 5, 25], "int").select(tier_expression(gap.collect(), "v")).collect()]
    assert got == ["UNKNOWN", "C", "B"]
    overlap = spark.createDataFrame([("C", 0, 10), ("B", 5, 30)], "risk_tier string, lo int, hi int")
    with pytest.raises(ValueError):
        tier_expression(overlap.collect(), "v")


def test_status_map_ignores_copies_and_rejects_conflicts(spark):
    codes = spark.createDataFrame(
        [("core", "A", "APPROVED", "x"), ("core", "A", "APPROVED", "x"), ("mirror", "A", "PENDING", "y")],
        "src_system string, code string, std_status string, description string",
    )
    df = one_col(spark, ["A", "B", None])
    got = {r.v: r.std_status for r in map_status(df, F.col("v"), codes, "core").collect()}
    assert got == {"A": "APPROVED", "B": None, None: None}
    bad = codes.unionByName(spark.createDataFrame([("core", "A", "REJECTED", "z")], codes.schema))
    with pytest.raises(ValueError):
        map_status(df, F.col("v"), bad, "core")


def test_percent_text_rounds_half_up_exactly(spark):
    df = spark.createDataFrame(
        [(12345, 100000), (1, 1), (0, 5), (1, 8), (1, 800), (2, 3), (5, 0), (None, 4)], "n long, d long"
    )
    got = [r[0] for r in df.select(presentation.percent_text(F.col("n"), F.col("d"))).collect()]
    assert got == ["12.35%", "100.00%", "0.00%", "12.50%", "0.13%", "66.67%", None, None]


def test_display_length_counts_wide_characters_twice(spark):
    df = one_col(spark, ["授信ab", "ab", "", "ＡＢ", "마스크", None])
    got = [r[0] for r in df.select(presentation.display_length("v")).collect()]
    assert got == [6, 2, 0, 4, 6, None]


def test_date_labels(spark):
    df = one_col(spark, [dt.date(2026, 1, 1), dt.date(2026, 3, 5), dt.date(2027, 1, 1), dt.date(2024, 12, 30)], "date")
    rows = df.select(
        presentation.day_label("v"), presentation.month_label("v"), presentation.chinese_date_label("v"),
        presentation.iso_week_label("v"),
    ).collect()
    assert [tuple(r) for r in rows] == [
        ("2026-01-01", "2026-01", "2026年01月01日", "2026-W01"),
        ("2026-03-05", "2026-03", "2026年03月05日", "2026-W10"),
        ("2027-01-01", "2027-01", "2027年01月01日", "2026-W53"),
        ("2024-12-30", "2024-12", "2024年12月30日", "2025-W01"),
    ]
