"""General relational operators on rows built here."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T
from lendlake.operators.relational import (
    multi_dim_aggregate,
    orphan_rows,
    outer_join,
    union_sources,
    whitelist_filter,
)
from lendlake.sources.sinks import complete_snapshots, write_report


def test_outer_join_condition_on_optional_side_keeps_every_left_row(spark):
    credits = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "app_id long, product string")
    draws = spark.createDataFrame([(1, "SUCCESS", 5), (1, "FAILED", 6), (2, "FAILED", 7), (9, "SUCCESS", 8)],
                                  "app_id long, status string, amount int")
    got = outer_join(credits, draws, ["app_id"], "left", draws["status"] == "SUCCESS")
    assert sorted(tuple(r) for r in got.select("app_id", "amount").collect()) == [(1, 5), (2, None), (3, None)]
    split = outer_join(credits, draws, ["app_id"], "left", draws["status"] == "SUCCESS", skewed_optional_side=True)
    assert sorted(tuple(r) for r in split.collect()) == sorted(tuple(r) for r in got.collect())
    full = outer_join(credits, draws, ["app_id"], "full", draws["status"] == "SUCCESS")
    assert sorted((r.app_id, r.amount) for r in full.collect() if r.product is None) == [(1, 6), (2, 7), (9, 8)]


def test_whitelist_modes_partition_the_rows(spark):
    df = spark.createDataFrame([(1,), (2,), (3,)], "borrower_id long")
    members = spark.createDataFrame([(1,), (1,), (4,)], "borrower_id long")
    keep = {r[0] for r in whitelist_filter(df, members, "borrower_id", "keep").collect()}
    drop = {r[0] for r in whitelist_filter(df, members, "borrower_id", "exclude").collect()}
    flags = {r.borrower_id: r.listed for r in whitelist_filter(df, members, "borrower_id", "flag").collect()}
    assert keep == {1} and drop == {2, 3} and flags == {1: True, 2: False, 3: False}


def test_orphan_rows(spark):
    child = spark.createDataFrame([("d1", 1), ("d2", 2), ("d3", None)], "draw_id string, app_id long")
    parent = spark.createDataFrame([(1,), (1,)], "app_id long")
    assert sorted(r.draw_id for r in orphan_rows(child, parent, ["app_id"]).collect()) == ["d2", "d3"]


def test_multi_dim_aggregate_subtotals_and_real_nulls(spark):
    df = spark.createDataFrame([("N", "A", 1), ("N", "B", 2), (None, "A", 1), ("S", "A", 3)],
                               "area string, tier string, borrower long")
    rows = multi_dim_aggregate(df, ["area", "tier"], [F.count("*").alias("n"),
                                                      F.count_distinct("borrower").alias("b")], "rollup").collect()
    got = {(r.area, r.tier, r.grouping_id): (r.n, r.b) for r in rows}
    assert got[(None, None, 3)] == (4, 3)
    assert got[(None, None, 1)] == (1, 1)
    assert got[(None, "A", 0)] == (1, 1)
    sets = multi_dim_aggregate(df, ["area", "tier"], [F.count("*").alias("n")], [["tier"], []]).collect()
    assert sorted((r.tier, r.grouping_id, r.n) for r in sets if r.tier) == [("A", 2, 3), ("B", 2, 1)]


def test_union_sources_aligns_and_tags(spark):
    core = spark.createDataFrame([(1, "10.50")], "app_id long, amt string")
    legacy = spark.createDataFrame([("LG1",)], "credit_no string")
    schema = T.StructType([T.StructField("credit_id", T.StringType()), T.StructField("amount", T.DecimalType(18, 2))])
    got = union_sources({"core": core, "legacy": legacy},
                        {"core": {"credit_id": "app_id", "amount": "amt"}, "legacy": {"credit_id": "credit_no"}},
                        schema)
    assert sorted(tuple(r) for r in got.collect()) == [("core", "1", Decimal("10.50")), ("legacy", "LG1", None)]


def test_write_report_replaces_one_day(spark, scratch):
    sheets = {"a": spark.createDataFrame([(1,)], "x int"), "b": spark.createDataFrame([(2,)], "y int")}
    write_report(sheets, scratch, "2026-03-01")
    write_report(sheets, scratch, "2026-03-02")
    write_report({"a": spark.createDataFrame([(5,)], "x int")}, scratch, "2026-03-01")
    assert complete_snapshots(spark, f"{scratch}/a", "as_of") == ["2026-03-01", "2026-03-02"]
    assert [r.x for r in spark.read.parquet(f"{scratch}/a/as_of=2026-03-01").collect()] == [5]
    assert [r.x for r in spark.read.parquet(f"{scratch}/a/as_of=2026-03-02").collect()] == [1]
