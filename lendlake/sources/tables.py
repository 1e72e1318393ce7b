"""Reading the extracts with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lendlake.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one extract as Parquet, enforcing its declared schema.

    Column pruning and filters reach the Parquet scan, so callers select and
    filter freely without reading unused columns.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


class Extracts:
    """Lazy accessors for the extracts below one folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)


def register_views(spark: SparkSession, data_dir: str, prefix: str = "") -> list[str]:
    """Register every extract below ``data_dir`` that exists as a temporary
    view (named ``<prefix><table>``) with its declared schema, so analysts can
    query them with ``spark.sql``. Returns the view names."""
    names = []
    for name in TABLES:
        if os.path.exists(table_path(data_dir, name)) or "://" in data_dir:
            view = f"{prefix}{name}"
            read_table(spark, data_dir, name).createOrReplaceTempView(view)
            names.append(view)
    return names
