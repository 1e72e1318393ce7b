"""Property tests with generated rows: exact order statistics and verdict
symmetry hold for any input, hot groups and ties included."""

import datetime as dt
from decimal import Decimal

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lendlake.operators.reconcile import side_summary, verdict_table
from lendlake.operators.stats import exact_quantiles

GROUPED_VALUES = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.one_of(st.none(), st.integers(-5, 40).map(float))),
    min_size=1, max_size=300,
)


@settings(max_examples=8, deadline=None)
@given(rows=GROUPED_VALUES, buckets=st.integers(1, 12))
@example(rows=[("a", 0.0)], buckets=1)
def test_exact_quantiles_for_any_input(spark, rows, buckets):
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.p50, r.p90) for r in exact_quantiles(df, ["g"], "v", {"p50": 50, "p90": 90}, buckets).collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    expected = {}
    for g, values in groups.items():
        ordered = sorted(values)
        expected[g] = tuple(ordered[(p * len(ordered) + 99) // 100 - 1] for p in (50, 90))
    assert got == expected


SIDE_ROWS = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(1, 8)), st.sampled_from([None, "APPROVED", "PENDING"]),
              st.sampled_from(["1.00", "1.01"])),
    max_size=25,
)


@settings(max_examples=8, deadline=None)
@given(a_rows=SIDE_ROWS, b_rows=SIDE_ROWS)
def test_swapping_sides_only_swaps_one_sided_verdicts(spark, a_rows, b_rows):
    schema = "app_id long, biz_date date, status string, amount decimal(18,2)"
    day = dt.date(2026, 3, 1)

    def summary(rows, suffix):
        df = spark.createDataFrame([(k, day, s, Decimal(m)) for k, s, m in rows], schema)
        return side_summary(df, "app_id", F.col("status"), "amount", suffix)

    flip = {"ONLY_A": "ONLY_B", "ONLY_B": "ONLY_A"}
    forward = sorted(
        (r.app_id or 0, flip.get(r.verdict, r.verdict), r.rows_b, r.rows_a)
        for r in verdict_table(summary(a_rows, "a"), summary(b_rows, "b")).collect()
    )
    backward = sorted(
        (r.app_id or 0, r.verdict, r.rows_a, r.rows_b)
        for r in verdict_table(summary(b_rows, "a"), summary(a_rows, "b")).collect()
    )
    assert forward == backward
    keys = {k for k, _, _ in a_rows + b_rows if k is not None}
    assert len([r for r in forward if r[1] != "NULL_KEY"]) == len(keys)
