"""General relational operators the jobs are built from: outer joins with a
condition on the optional side, target-list filters, orphan detection,
multi-level aggregation, and aligning several source extracts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def spread_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner", chunks: int = 256
) -> DataFrame:
    """Join ``rows`` to ``lookup`` (inner, left_semi or left_anti) where one
    key may hold a large share of ``rows``.

    The rows of a key are dealt into ``chunks`` by their hash. ``lookup``
    first meets the distinct (key, chunk) pairs, then each pair meets its own
    rows, so no task receives all rows of a key. A null key matches nothing.
    """
    dealt = rows.withColumn("_chunk", F.pmod(F.xxhash64(*rows.columns), F.lit(chunks)))
    pairs = dealt.select(*on, "_chunk").distinct().join(lookup, list(on), "inner" if how == "inner" else "left_semi")
    return dealt.join(pairs, [*on, "_chunk"], how).drop("_chunk")


def outer_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "left",
    match_filter: Column | None = None,
    skewed_optional_side: bool = False,
) -> DataFrame:
    """Join keeping unmatched rows, with the meaning of an Oracle ``(+)``
    outer join: ``match_filter`` (a condition on the optional side) restricts
    which rows match and never removes rows of the preserved side. Applied
    after the join as a WHERE it would drop exactly those rows.

    ``on`` names equal-named key columns; the output has one column per key.

    Adaptive execution can split a skewed partition only on the preserved
    side of an outer join. With ``skewed_optional_side`` a left join is run as
    a ``spread_join`` plus the preserved rows whose key is not among the
    distinct matching keys, so a key holding a large share of the optional
    side is spread over many tasks. The result is the same.
    """
    if how not in ("left", "right", "full"):
        raise ValueError("how must be left, right or full")
    if skewed_optional_side and how == "left":
        matching = right if match_filter is None else right.where(match_filter)
        own, optional = ([c for c in side.columns if c not in on] for side in (left, right))
        packed = left.select(*on, F.struct(*left.columns).alias("_left"))
        matched = spread_join(matching, packed, on).select(*on, *[F.col(f"_left.{c}") for c in own], *optional)
        unmatched = left.join(matching.select(*on).distinct(), list(on), "left_anti").select(
            *on, *own, *[F.lit(None).cast(right.schema[c].dataType).alias(c) for c in optional]
        )
        return matched.union(unmatched)
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in on], *[c for c in right.columns if c not in on])
    cond = None
    for k in on:
        eq = left[k] == r[f"_r_{k}"]
        cond = eq if cond is None else cond & eq
    if match_filter is not None:
        cond = cond & match_filter
    rest_left = [left[c] for c in left.columns if c not in on]
    rest_right = [r[c] for c in r.columns if not c.startswith("_r_")]
    joined = left.join(r, cond, how)
    keys = [F.coalesce(left[k], r[f"_r_{k}"]).alias(k) if how != "left" else left[k] for k in on]
    return joined.select(*keys, *rest_left, *rest_right)


def whitelist_filter(df: DataFrame, members: DataFrame, key: str, mode: str, flag: str = "listed") -> DataFrame:
    """Keep (``"keep"``), drop (``"exclude"``) or mark (``"flag"``) the rows
    whose ``key`` is in ``members``. Members are made distinct first, so a
    key listed twice never multiplies rows."""
    keys = members.select(key).distinct()
    if mode == "keep":
        return df.join(keys, key, "left_semi")
    if mode == "exclude":
        return df.join(keys, key, "left_anti")
    if mode == "flag":
        marked = keys.withColumn(flag, F.lit(True))
        return df.join(marked, key, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
    raise ValueError("mode must be keep, exclude or flag")


def orphan_rows(child: DataFrame, parent: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``child`` whose key occurs in no row of ``parent``; one key may
    hold a large share of ``child``."""
    return spread_join(child, parent.select(*keys).distinct(), keys, "left_anti")


def multi_dim_aggregate(
    df: DataFrame,
    dims: Sequence[str],
    measures: Sequence[Column],
    sets: str | Sequence[Sequence[str]] = "cube",
) -> DataFrame:
    """Aggregate ``measures`` over ``dims`` with subtotals: ``"rollup"``,
    ``"cube"``, or explicit grouping sets. ``grouping_id`` tells a subtotal
    from a real null, and every measure (distinct counts included) is
    recomputed at each level rather than summed from the level below."""
    gid = F.grouping_id(*dims).alias("grouping_id")
    if sets == "cube":
        grouped = df.cube(*dims)
    elif sets == "rollup":
        grouped = df.rollup(*dims)
    else:
        grouped = df.groupingSets([[F.col(c) for c in s] for s in sets], *dims)
    return grouped.agg(gid, *measures)


def union_sources(
    frames: Mapping[str, DataFrame],
    column_maps: Mapping[str, Mapping[str, Column | str]],
    schema: T.StructType,
    source_col: str = "source",
) -> DataFrame:
    """Align extracts of several systems to one schema and tag each row with
    its source. ``column_maps[source]`` maps every target column to a source
    column name or expression; a target column it leaves out is null."""
    out = None
    for source, frame in frames.items():
        mapping = column_maps.get(source, {})
        cols = [F.lit(source).alias(source_col)]
        for field in schema.fields:
            expr = mapping.get(field.name)
            if expr is None:
                col = F.lit(None)
            else:
                col = F.col(expr) if isinstance(expr, str) else expr
            cols.append(col.cast(field.dataType).alias(field.name))
        aligned = frame.select(*cols)
        out = aligned if out is None else out.unionByName(aligned)
    return out
