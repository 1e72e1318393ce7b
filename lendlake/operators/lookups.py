"""Status codes and score bands looked up from tables of any size.

Both are joins. Spark broadcasts a small code table by itself and shuffles a
large one; a code that many rows share is split by adaptive execution. Bands
that are too many for a CASE expression meet the scores by score bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.operators.ledger import carry_forward, previous_in_order

#: Buckets that scores and bands are cut into.
BUCKETS = 256


def map_status(
    df: DataFrame, code: Column, status_codes: DataFrame, system: str, out: str = "std_status"
) -> DataFrame:
    """Add the shared status of ``code`` under one source system's mapping.

    An unmapped or null code gives null; no row is dropped or multiplied. A code
    that maps to two statuses is an error.
    """
    known = (
        status_codes.where((F.col("src_system") == system) & F.col("code").isNotNull())
        .select(F.col("code").alias("_known"), F.col("std_status").alias(out)).distinct()
    )
    clash = known.groupBy("_known").agg(F.count("*").alias("_n")).where("_n > 1").first()
    if clash:
        raise ValueError(f"code {clash['_known']!r} of {system!r} maps to two statuses")
    coded = df.withColumn("_code", code)
    return coded.join(known, F.col("_code") == F.col("_known"), "left").drop("_code", "_known")


def _bucket(points: DataFrame, value: str) -> Column:
    """Number of the value's bucket; each holds about as many of the ``points``."""
    shares = [i / BUCKETS for i in range(1, BUCKETS)]
    cuts = points.agg(F.percentile_approx(value, shares, 10 * BUCKETS)).first()[0] or []
    return F.size(F.filter(F.array(*map(F.lit, cuts)), lambda c: c <= F.col(value)))


def check_disjoint(bands: DataFrame, lo: str = "lo", hi: str = "hi") -> None:
    """Raise when two bands share a value. A null bound is open."""
    end = F.struct(F.col(hi).isNull().alias("open"), F.col(hi).alias("at")).alias("_end")
    rows = bands.select(F.lit(0).alias("_all"), F.col(lo).alias("_lo"), end)
    # Equal lower bounds make the order ambiguous, and always overlap.
    if rows.groupBy("_lo").agg(F.count("*").alias("_n")).where("_n > 1").first():
        raise ValueError("two bands start at the same value")
    before = previous_in_order(rows, ["_all"], ["_lo"], "_end", _bucket(rows, "_lo"), "_before")
    if before.where(F.col("_before.open") | (F.col("_before.at") > F.col("_lo"))).first():
        raise ValueError("two bands overlap")


def interval_lookup(
    df: DataFrame, bands: DataFrame, value: str, columns: Sequence[str], lo: str = "lo", hi: str = "hi"
) -> DataFrame:
    """Add ``columns`` of the band with ``lo <= value < hi`` to every row of ``df``.

    Bands don't overlap; a null bound is open; a null value and one in no band get
    nulls. The distinct values and the lower bounds are cut into buckets of equal
    size. The band of a value is the last one that starts at or before it, in its
    own bucket or the closest earlier one that has any, so a wide band needs no
    copies and no value is compared with more than one band.
    """
    starts = bands.select(
        F.col(lo).alias("_at"), F.lit(0).alias("_kind"), F.struct(F.col(hi).alias("_hi"), *columns).alias("_band")
    )
    values = df.where(F.col(value).isNotNull()).select(F.col(value).alias("_at")).distinct()
    empty = F.lit(None).cast(starts.schema["_band"].dataType).alias("_band")
    points = starts.union(values.select("_at", F.lit(1).alias("_kind"), empty)).withColumn("_all", F.lit(0))
    held = carry_forward(points, ["_all"], ["_at", "_kind"], "_band", _bucket(points, "_at"), "_held")
    inside = F.col("_held._hi").isNull() | (F.col("_at") < F.col("_held._hi"))
    found = held.where((F.col("_kind") == 1) & F.col("_held").isNotNull() & inside).select(
        F.col("_at").cast(df.schema[value].dataType).alias("_at"), *[F.col(f"_held.{c}").alias(c) for c in columns]
    )
    return df.join(found, F.col(value) == F.col("_at"), "left").drop("_at")
