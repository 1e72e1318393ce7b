"""Parallel extraction from relational sources over JDBC.

MySQL, PostgreSQL and Oracle tables are read by Spark's JDBC source. A
numeric split column turns one read into ``num_partitions`` range queries run
by executors in parallel; the bounds only split the range, they never filter
it, so callers filter with ordinary DataFrame predicates (which Spark pushes
into each query's WHERE clause). ``num_partitions`` also caps the number of
concurrent connections a read opens against the source.

The drivers themselves (MySQL Connector/J, the PostgreSQL driver, ojdbc) are
supplied by the deployment on the Spark classpath.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Source:
    """Connection settings of one source database."""

    url: str
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    driver: str | None = None
    fetch_size: int = 10_000
    options: dict[str, str] = field(default_factory=dict)

    def reader_options(self) -> dict[str, str]:
        opts = {"url": self.url, "fetchsize": str(self.fetch_size), **self.options}
        if self.user is not None:
            opts["user"] = self.user
        if self.password is not None:
            opts["password"] = self.password
        if self.driver is not None:
            opts["driver"] = self.driver
        return opts


@dataclass(frozen=True)
class Split:
    """How to cut one read into parallel range queries."""

    column: str
    lower: int
    upper: int
    num_partitions: int


def jdbc_options(source: Source, dbtable: str, split: Split | None = None) -> dict[str, str]:
    """All options of one JDBC read."""
    opts = {**source.reader_options(), "dbtable": dbtable}
    if split is not None:
        if split.num_partitions < 1 or split.lower > split.upper:
            raise ValueError("a split needs lower <= upper and at least one partition")
        opts.update(
            partitionColumn=split.column,
            lowerBound=str(split.lower),
            upperBound=str(split.upper),
            numPartitions=str(split.num_partitions),
        )
    return opts


def derived_table(sql: str) -> str:
    """A source-dialect query as a derived table Spark can split into ranges."""
    return f"({sql.strip().rstrip(';')}) extract_q"


def _read(spark: SparkSession, source: Source, dbtable: str, split: Split | None, schema: StructType | None):
    df = spark.read.format("jdbc").options(**jdbc_options(source, dbtable, split)).load()
    if schema is not None:
        df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    return df


def extract_table(
    spark: SparkSession,
    source: Source,
    table: str,
    split: Split | None = None,
    schema: StructType | None = None,
) -> DataFrame:
    """Read a source table, in parallel ranges of ``split`` when given, and
    cast it to ``schema`` when given."""
    return _read(spark, source, table, split, schema)


def extract_query(
    spark: SparkSession,
    source: Source,
    sql: str,
    split: Split | None = None,
    schema: StructType | None = None,
) -> DataFrame:
    """Run a query written in the source's own dialect and load its result.

    The query is wrapped as a derived table so that it can still be split
    into parallel ranges on one of its output columns (Spark's ``query``
    option cannot be partitioned).
    """
    return _read(spark, source, derived_table(sql), split, schema)
