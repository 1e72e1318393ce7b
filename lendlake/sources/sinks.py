"""Writing job output so that reruns replace exactly what they produced.

* ``overwrite_partitions`` replaces only the partitions present in the data
  (dynamic partition overwrite), so rerunning day D leaves other days alone.
* ``write_snapshot`` and ``replace_table`` write the new rows in full beside the
  old ones and then swap folders, so a run stopped halfway leaves the old rows in
  place. What was replaced stays under ``<folder>.replaced`` until someone
  deletes it.
* Spark's commit protocol writes a ``_SUCCESS`` marker only after every task has
  committed; ``complete_snapshots`` and ``read_snapshots`` see a snapshot only
  once that marker exists.
* ``new_edition`` publishes several tables at once: readers see all of them or
  none.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Folder value that Spark gives to rows whose partition column is null.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def overwrite_partitions(df: DataFrame, path: str, partition_cols: Sequence[str]) -> None:
    """Write ``df`` partitioned by ``partition_cols``, replacing only the
    partitions that ``df`` contains."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def replace_partition(df: DataFrame, path: str, column: str, value: object) -> None:
    """Write ``df`` as the one partition ``column=value``, replacing it even when
    ``df`` is empty."""
    df.drop(column).write.mode("overwrite").parquet(snapshot_path(path, column, str(value)))


def replace_loads(df: DataFrame, loads: DataFrame, path: str, column: str) -> None:
    """Write ``df`` partitioned by ``column``, replacing the partition of every
    value in ``loads``. One that ``df`` has no rows for is left empty."""
    spark = df.sparkSession
    overwrite_partitions(df, path, [column])
    name = F.coalesce(F.col(column).cast("string"), F.lit(NULL_PARTITION)).alias("name")
    for row in loads.select(name).distinct().join(df.select(name).distinct(), "name", "left_anti").collect():
        if exists(spark, snapshot_path(path, column, row.name)):
            replace_partition(df.limit(0), path, column, row.name)


def replace_table(df: DataFrame, path: str, partition_cols: Sequence[str] = ()) -> None:
    """Replace a whole table, partitions that ``df`` has no rows for included."""
    _swap_in(df, path, f"{path.rstrip('/')}.replaced", partition_cols)


def _swap_in(df: DataFrame, path: str, aside: str, partition_cols: Sequence[str] = ()) -> None:
    """Write ``df`` next to ``path``, then move the old folder aside and the new one in."""
    spark, run = df.sparkSession, uuid.uuid4().hex
    if not exists(spark, path):
        # Not visible as complete before its marker exists.
        df.write.partitionBy(*partition_cols).parquet(path)
        return
    staged = os.path.join(aside, f"new-{run}")
    df.write.partitionBy(*partition_cols).parquet(staged)
    fs, jvm = _fs(spark, path)
    place = jvm.org.apache.hadoop.fs.Path
    for source, target in ((path, os.path.join(aside, f"old-{run}")), (staged, path)):
        if not fs.rename(place(source), place(target)):
            raise OSError(f"cannot move {source} to {target}")


def snapshot_path(root: str, key: str, value: str) -> str:
    return os.path.join(root, f"{key}={value}")


def write_snapshot(df: DataFrame, root: str, key: str, value: str) -> str:
    """Write one snapshot under ``root/key=value``, replacing an earlier one."""
    path = snapshot_path(root, key, value)
    _swap_in(df, path, f"{root.rstrip('/')}.replaced")
    return path


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, jvm = _fs(spark, path)
    return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(path)))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a committed write left its ``_SUCCESS`` marker in ``path``."""
    return exists(spark, os.path.join(path, "_SUCCESS"))


def complete_snapshots(spark: SparkSession, root: str, key: str) -> list[str]:
    """Values of ``key`` whose snapshot below ``root`` is complete, sorted."""
    fs, jvm = _fs(spark, root)
    base = jvm.org.apache.hadoop.fs.Path(root)
    if not fs.exists(base):
        return []
    values = []
    for status in fs.listStatus(base):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(f"{key}="):
            if is_complete(spark, os.path.join(root, name)):
                values.append(name.split("=", 1)[1])
    return sorted(values)


def list_partitions(spark: SparkSession, root: str, key: str) -> list[str]:
    """Values of ``key`` that have a partition folder below ``root``, sorted."""
    fs, jvm = _fs(spark, root)
    names = [status.getPath().getName() for status in fs.listStatus(jvm.org.apache.hadoop.fs.Path(root))]
    return sorted(name.split("=", 1)[1] for name in names if name.startswith(f"{key}="))


def read_snapshots(spark: SparkSession, root: str, key: str, schema=None) -> DataFrame | None:
    """All complete snapshots below ``root`` as one frame with a ``key``
    column from the directory names; None when there is none."""
    values = complete_snapshots(spark, root, key)
    if not values:
        return None
    reader = spark.read.option("basePath", root)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(*[snapshot_path(root, key, v) for v in values])


def write_report(sheets: dict[str, DataFrame], path: str, as_of: str) -> list[str]:
    """Publish each sheet as its own table under ``<path>/<sheet>/as_of=<day>``;
    a rerun for the same day replaces that day's sheets only. Returns the
    written folders."""
    return [write_snapshot(df, os.path.join(path, name), "as_of", as_of) for name, df in sheets.items()]


#: Marks an edition whose tables are all written.
PUBLISHED = "_PUBLISHED"


@contextmanager
def new_edition(spark: SparkSession, root: str, as_of: str) -> Iterator[Callable[[str, DataFrame], DataFrame]]:
    """Publish the sheets of one day together.

    Gives a function that writes a sheet and returns it as stored. All sheets
    become visible at once, by a single marker, when the block ends; if it fails
    or stops, readers keep the edition before.
    """
    day = snapshot_path(root, "as_of", as_of)
    earlier = list_partitions(spark, day, "edition") if exists(spark, day) else []
    folder = snapshot_path(day, "edition", f"{int(earlier[-1]) + 1 if earlier else 0:06d}")

    def write(name: str, df: DataFrame) -> DataFrame:
        path = os.path.join(folder, name)
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    yield write
    fs, jvm = _fs(spark, folder)
    fs.create(jvm.org.apache.hadoop.fs.Path(os.path.join(folder, PUBLISHED)), False).close()


def read_edition(spark: SparkSession, root: str, as_of: str) -> dict[str, DataFrame]:
    """The sheets of the day's latest published edition by name; empty when there is none."""
    day = snapshot_path(root, "as_of", as_of)
    if not exists(spark, day):
        return {}
    for edition in reversed(list_partitions(spark, day, "edition")):
        folder = snapshot_path(day, "edition", edition)
        if exists(spark, os.path.join(folder, PUBLISHED)):
            fs, jvm = _fs(spark, folder)
            names = [s.getPath().getName() for s in fs.listStatus(jvm.org.apache.hadoop.fs.Path(folder)) if s.isDirectory()]
            return {name: spark.read.parquet(os.path.join(folder, name)) for name in sorted(names)}
    return {}
