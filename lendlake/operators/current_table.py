"""The current row of every record, kept as a bucketed table.

Rows are stored in buckets by the hash of their key, the same hash that Spark
shuffles by, so joins and groupings on the key read the table without a shuffle.
Merging changes rewrites only the buckets that the changes fall into. Each merge
writes its buckets to a folder of its own, complete once Spark's ``_SUCCESS``
marker is there; the newest complete folder of a bucket holds its rows. A merge
that stops halfway therefore changes nothing, and a reader keeps the table that
it opened.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendlake.sources.sinks import complete_snapshots, list_partitions, snapshot_path


@dataclass(frozen=True)
class CurrentTable:
    """``pick`` reduces rows to the current one of each key."""

    root: str
    schema: T.StructType
    key: str
    pick: Callable[[DataFrame], DataFrame]
    buckets: int = 64

    def _define(self, spark: SparkSession, path: str) -> str:
        """Register an empty table over ``path`` under a new name."""
        name = f"current_{uuid.uuid4().hex}"
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema)
        spark.sql(
            f"CREATE TABLE {name} ({columns}, bucket INT) USING parquet OPTIONS (path '{path}') PARTITIONED BY (bucket) "
            f"CLUSTERED BY (`{self.key}`) SORTED BY (`{self.key}`) INTO {self.buckets} BUCKETS"
        )
        return name

    def read(self, spark: SparkSession) -> DataFrame:
        """The current rows as of the last complete merge."""
        newest: dict[str, str] = {}
        for merge in complete_snapshots(spark, self.root, "merge"):
            folder = snapshot_path(self.root, "merge", merge)
            newest |= {bucket: snapshot_path(folder, "bucket", bucket) for bucket in list_partitions(spark, folder, "bucket")}
        name = self._define(spark, self.root)
        if newest:
            places = " ".join(f"PARTITION (bucket={b}) LOCATION '{path}'" for b, path in newest.items())
            spark.sql(f"ALTER TABLE {name} ADD {places}")
        return spark.table(name).drop("bucket")

    def merge(self, changes: DataFrame) -> list[int]:
        """Merge change rows in; returns the buckets rewritten. Merging the same rows again changes nothing."""
        spark = changes.sparkSession
        bucket = F.pmod(F.hash(self.key), F.lit(self.buckets))
        changes = self.pick(changes.select(*self.schema.names))
        touched = sorted(row[0] for row in changes.select(bucket).distinct().collect())
        if not touched:
            return []
        stored = self.read(spark).where(bucket.isin(touched))
        merged = self.pick(stored.union(changes)).withColumn("bucket", bucket)
        done = complete_snapshots(spark, self.root, "merge")
        number = int(done[-1]) + 1 if done else 0
        path = snapshot_path(self.root, "merge", f"{number:08d}")
        # One task a bucket, so each bucket becomes one sorted file.
        name = f"merge_{uuid.uuid4().hex}"
        (
            merged.repartition(self.buckets, self.key).write.mode("overwrite").partitionBy("bucket")
            .bucketBy(self.buckets, self.key).sortBy(self.key)
            .option("partitionOverwriteMode", "static").option("path", path).saveAsTable(name)
        )
        # The table only served to write bucketed files; they stay.
        spark.sql(f"DROP TABLE {name}")
        return touched
