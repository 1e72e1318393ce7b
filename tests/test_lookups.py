"""Codes and bands from tables of any size, against plain lookups."""

from bisect import bisect_right
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lendlake.operators.lookups import check_disjoint, interval_lookup, map_status
from lendlake.operators.profiles import assign_tier


def test_many_bands_place_every_score(spark):
    # Bands of uneven width with gaps, the first and last open; a third of the rows share one score.
    starts = [n * n // 7 + n for n in range(3000)]
    bands = [(f"T{i}", lo if i else None, lo + 1 + i % 5 * 3 if i < 2999 else None) for i, lo in enumerate(starts)]
    bands = [(t, lo, hi if hi is None or i == 2999 else min(hi, starts[i + 1])) for i, (t, lo, hi) in enumerate(bands)]
    scores = [Decimal(n * 911 % 140_000_000) / 100 for n in range(4000)] + [Decimal(77)] * 2000 + [None, Decimal(-5)]
    rows = spark.createDataFrame(list(enumerate(scores)), "id long, risk_score decimal(18,2)")
    table = spark.createDataFrame(bands, "risk_tier string, lo int, hi int")
    found = assign_tier(rows, table).select("id", "risk_tier").collect()
    assert len(found) == len(scores)
    for row in found:
        score = scores[row.id]
        at = max(bisect_right(starts, score) - 1, 0) if score is not None else 0
        inside = score is not None and (bands[at][2] is None or score < bands[at][2])
        assert row.risk_tier == (bands[at][0] if inside else "UNKNOWN")


def test_a_million_bands(spark):
    bands = spark.range(1_000_000).select((F.col("id") * 10).alias("lo"), (F.col("id") * 10 + 7).alias("hi"), F.col("id").alias("band"))
    check_disjoint(bands)
    found = interval_lookup(spark.range(0, 10_000_000, 997).withColumnRenamed("id", "v"), bands, "v", ["band"])
    wrong = F.when(F.col("v") % 10 < 7, ~F.col("band").eqNullSafe(F.floor(F.col("v") / 10))).otherwise(F.col("band").isNotNull())
    assert found.agg(F.count("*"), F.count_if(wrong)).first()[:] == (10_031, 0)


@pytest.mark.parametrize("extra", [(5, 8), (None, 3), (95, None), (10, 20), (9, 11)])
def test_overlapping_bands_are_an_error(spark, extra):
    rows = [(None, 0)] + [(n * 10, n * 10 + 10) for n in range(100)] + [(1000, None)]
    schema = "lo int, hi int"
    check_disjoint(spark.createDataFrame(rows, schema))
    with pytest.raises(ValueError):
        check_disjoint(spark.createDataFrame([*rows, extra], schema))


def test_empty_bands_and_empty_rows(spark):
    bands = spark.createDataFrame([], "lo int, hi int, name string")
    rows = spark.createDataFrame([(1,), (None,)], "v int")
    assert {r.name for r in interval_lookup(rows, bands, "v", ["name"]).collect()} == {None}
    assert interval_lookup(rows.limit(0), bands, "v", ["name"]).collect() == []


def test_many_codes_keep_every_row(spark):
    codes = spark.range(200_000).select(F.lit("core").alias("src_system"), F.col("id").cast("string").alias("code"), (F.col("id") % 9).cast("string").alias("std_status"))
    rows = spark.range(50_000).select(F.when(F.col("id") % 3 == 0, "5").otherwise((F.col("id") * 7).cast("string")).alias("v"))
    found = map_status(rows, F.col("v"), codes, "core")
    wanted = F.when(F.col("v").cast("long") < 200_000, (F.col("v").cast("long") % 9).cast("string"))
    assert found.agg(F.count("*"), F.count_if(~F.col("std_status").eqNullSafe(wanted))).first()[:] == (50_000, 0)
