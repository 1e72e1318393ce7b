"""JDBC read options and the command-line entry point."""

import os

import pytest
from lendlake.sources.jdbc import Source, Split, derived_table, jdbc_options


def test_jdbc_options_split_a_read_into_ranges():
    # made-up connection settings for the test
    source = Source("jdbc:postgresql://db.example:5432/credit", user="reader", password="not-a-secret",
                    driver="org.postgresql.Driver", fetch_size=5000)
    opts = jdbc_options(source, "core.credit_apps", Split("app_id", 1, 1_000_000, 16))
    assert opts == {
        "url": "jdbc:postgresql://db.example:5432/credit", "fetchsize": "5000", "user": "reader",
        "password": "not-a-secret", "driver": "org.postgresql.Driver", "dbtable": "core.credit_apps",
        "partitionColumn": "app_id", "lowerBound": "1", "upperBound": "1000000", "numPartitions": "16",
    }
    with pytest.raises(ValueError):
        jdbc_options(source, "t", Split("app_id", 10, 1, 4))


def test_dialect_query_becomes_a_splittable_derived_table():
    sql = "SELECT app_id, NVL(status, 'P') AS status FROM credit_apps WHERE apply_dt >= SYSDATE - 1;"
    assert derived_table(sql) == f"({sql[:-1]}) extract_q"


def test_extracts_can_be_queried_with_spark_sql(spark, sf_tiny):
    from lendlake.plans import reports
    from lendlake.sources.tables import register_views

    views = register_views(spark, sf_tiny, prefix="x_")
    assert "x_credit_apps" in views and "x_draw_requests" in views
    apps = spark.sql("SELECT count(DISTINCT app_id) FROM x_credit_apps").first()[0]
    total = reports.credit_summary(spark, sf_tiny).agg({"applications": "sum"}).first()[0]
    assert apps == total
