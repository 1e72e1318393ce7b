"""Structured Streaming plumbing shared by the stream jobs.

Sources are folders that extract files land in; a micro-batch takes all new
files, or up to ``files_per_batch`` of them. Sinks are batch logs: every micro-batch writes
its output under ``batch_id=<n>`` with overwrite, so a batch replayed after a
failure rewrites the same folder and nothing is counted twice. Progress and
operator state live in the query's checkpoint folder, so a restarted query
resumes after its last committed batch.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException


def read_landing(
    spark: SparkSession, source_dir: str, schema: T.StructType, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files landing anywhere below ``source_dir``."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def batch_log_writer(root: str, only: Callable[[DataFrame], DataFrame] | None = None):
    """foreachBatch function writing each micro-batch under ``batch_id=<n>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        out = only(batch) if only else batch
        out.write.mode("overwrite").parquet(os.path.join(root, f"batch_id={batch_id}"))

    return write


def run_until_caught_up(
    stream: DataFrame,
    sink: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "update",
    name: str | None = None,
) -> None:
    """Process everything available now, in micro-batches, then stop."""
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer.trigger(availableNow=True).start().awaitTermination()


def read_batch_log(spark: SparkSession, root: str) -> DataFrame | None:
    """All batches of a batch log with their ``batch_id``; None when no batch
    has been written yet."""
    try:
        return spark.read.option("basePath", root).parquet(root)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def latest_per_key_in_log(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The most recent row of each key across the batches of a log."""
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return log.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn", "batch_id")
