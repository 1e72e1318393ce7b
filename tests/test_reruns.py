"""Stored results after reruns on corrected and late extracts."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from lendlake.functions.presentation import percent_text
from lendlake.operators.current_table import CurrentTable
from lendlake.operators.ledger import current_credits
from lendlake.plans import ledger, publishing
from lendlake.sources.sinks import new_edition, read_edition, replace_table, write_snapshot
from lendlake.sources.tables import read_table


def copy_tables(spark, source, target, change=lambda df: df):
    """The credit tables in a new folder, the ledger changed by ``change``."""
    change(read_table(spark, source, "credit_apps")).write.parquet(os.path.join(target, "credit_apps.parquet"))
    read_table(spark, source, "status_codes").write.parquet(os.path.join(target, "status_codes.parquet"))
    return target


def ids(df):
    return sorted((r.app_id, r.version) for r in df.select("app_id", "version").collect())


def test_risk_report_is_stored_under_its_day(spark, sf_tiny, tmp_path):
    days = dt.date(2026, 3, 1), dt.date(2026, 6, 30)
    for day in (*days, days[0]):
        publishing.risk_report_snapshot(spark, sf_tiny, day, str(tmp_path))
    assert sorted(p for p in os.listdir(tmp_path / "daily_risk_report")) == [f"as_of={d}" for d in days]


def test_percent_text_is_exact(spark):
    rows = spark.createDataFrame([(666701, 2000003), (1, 8), (0, 5), (5, 0), (12345, 100000)], "n long, d long")
    assert [r[0] for r in rows.select(percent_text(F.col("n"), F.col("d"))).collect()] == ["33.33%", "12.50%", "0.00%", None, "12.35%"]


def failing(spark):
    """A frame whose last rows cannot be computed, as when a run stops halfway."""
    return spark.range(0, 100, 1, 4).select(F.when(F.col("id") < 90, F.col("id")).otherwise(F.raise_error(F.lit("stopped"))).alias("x"))


def test_extract_of_an_earlier_cutoff_replaces_the_whole_folder(spark, sf_tiny, tmp_path):
    late, early = dt.datetime(2026, 6, 1), dt.datetime(2026, 2, 1)
    ledger.snapshot_extract(spark, sf_tiny, late, str(tmp_path / "used"))
    again = ledger.snapshot_extract(spark, sf_tiny, early, str(tmp_path / "used"))
    fresh = ledger.snapshot_extract(spark, sf_tiny, early, str(tmp_path / "fresh"))
    assert again.count() == fresh.count() > 0
    assert again.exceptAll(fresh).isEmpty()


def test_stopped_writes_leave_the_old_rows(spark, tmp_path):
    old = spark.createDataFrame([(7,)], "x long")
    table, root = str(tmp_path / "table"), str(tmp_path / "snapshots")
    replace_table(old, table)
    path = write_snapshot(old, root, "as_of", "2026-03-01")
    for write in (lambda df: replace_table(df, table), lambda df: write_snapshot(df, root, "as_of", "2026-03-01")):
        with pytest.raises(Exception, match="stopped"):
            write(failing(spark))
    assert [spark.read.parquet(p).collect() for p in (table, path)] == [[(7,)], [(7,)]]
    replace_table(old.union(old), table)
    assert spark.read.parquet(table).count() == 2


def test_an_edition_is_visible_whole_or_not_at_all(spark, tmp_path):
    root, day = str(tmp_path), "2026-03-01"
    assert read_edition(spark, root, day) == {}
    one, two = (spark.createDataFrame([(n,)], "x long") for n in (1, 2))
    with new_edition(spark, root, day) as write:
        write("a", one)
        write("b", one)
    with pytest.raises(Exception, match="stopped"):
        with new_edition(spark, root, day) as write:
            write("a", two)
            write("b", failing(spark))
    assert {name: df.first().x for name, df in read_edition(spark, root, day).items()} == {"a": 1, "b": 1}
    with new_edition(spark, root, day) as write:
        write("a", two)
    assert {name: df.first().x for name, df in read_edition(spark, root, day).items()} == {"a": 2}


def test_current_table_rewrites_only_touched_buckets(spark, sf_tiny, tmp_path):
    rows = read_table(spark, sf_tiny, "credit_apps")
    pick = lambda df: current_credits(df, clean=False)
    table = CurrentTable(str(tmp_path), rows.schema, "app_id", pick, 8)
    assert table.read(spark).isEmpty() and table.merge(rows.limit(0)) == []
    assert table.merge(rows.where("version = 1")) == list(range(8))
    before = table.read(spark)
    one = rows.where("version = 2").orderBy("app_id").limit(1)
    assert len(table.merge(one)) == 1 and len(table.merge(rows.where("version = 2").unionAll(one))) == 8
    assert before.agg(F.max("version")).first()[0] == 1
    # A merge that stopped: its folder has no marker, and its number is used again.
    os.makedirs(tmp_path / "merge=00000003" / "bucket=0")
    now = table.read(spark)
    assert now.exceptAll(pick(rows)).isEmpty() and pick(rows).exceptAll(now).isEmpty()
    assert table.merge(rows) == list(range(8)) and table.read(spark).exceptAll(pick(rows)).isEmpty()
    grouped = now.groupBy("app_id").agg(F.max("apply_amount").alias("most")).join(now, "app_id")
    assert "Exchange hashpartitioning" not in grouped._jdf.queryExecution().executedPlan().toString()
