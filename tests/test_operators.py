"""Operators against brute-force answers on rows built here, with hot keys,
ties, nulls and repeats."""

import datetime as dt
import math
import random
from decimal import Decimal

from pyspark.sql import functions as F

from lendlake.operators.funnel import stage_counts, stage_reach_times
from lendlake.operators.ledger import current_credits, current_draws, draw_totals
from lendlake.operators.profiles import list_members, profile_filter
from lendlake.operators.reconcile import side_summary, verdict_table
from lendlake.operators.relational import spread_join
from lendlake.operators.sketches import heavy_hitters
from lendlake.operators.stats import exact_quantiles, most_frequent
from lendlake.plans.monitors import draws_within
from lendlake.schemas import BORROWERS, CREDIT_APPS, DRAW_REQUESTS

T0 = dt.datetime(2026, 3, 1, 9, 0, 0)


def brute_quantile(values, pct):
    ordered = sorted(values)
    k = (pct * len(ordered) + 99) // 100
    return ordered[k - 1]


def test_exact_quantiles_match_brute_force_with_a_hot_group(spark):
    rng = random.Random(7)
    rows = [("hot", float(rng.randint(0, 50))) for _ in range(3000)]
    rows += [("cold", float(rng.randint(0, 10_000))) for _ in range(700)]
    rows += [("single", 4.0), ("ties", 1.0), ("ties", 1.0), ("ties", 2.0), ("nulls", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    got = {r.g: (r.p50, r.p90, r.p99) for r in exact_quantiles(df, ["g"], "v", {"p50": 50, "p90": 90, "p99": 99},
                                                                buckets=16).collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, values in groups.items():
        assert got[g] == tuple(brute_quantile(values, p) for p in (50, 90, 99)), g


def test_most_frequent_breaks_ties_by_smaller_value(spark):
    df = spark.createDataFrame(
        [("a", "E2"), ("a", "E1"), ("a", "E2"), ("a", "E1"), ("a", None), ("a", None), ("a", None), ("b", None)],
        "g string, code string",
    )
    got = {r.g: r.top for r in most_frequent(df, ["g"], "code", "top").collect()}
    assert got == {"a": "E1"}


def test_heavy_hitters_meet_their_bounds_on_skewed_keys(spark):
    rng = random.Random(3)
    keys = [1] * 3000 + [2] * 400 + [3] * 95 + [None] * 50 + [rng.randint(10, 5000) for _ in range(6500)]
    rng.shuffle(keys)
    df = spark.createDataFrame([(k,) for k in keys], "app_id long").repartition(7)
    total = sum(1 for k in keys if k is not None)
    exact = {}
    for k in keys:
        if k is not None:
            exact[k] = exact.get(k, 0) + 1
    for share in (0.2, 0.03, 0.01, 0.0004):
        got = {r.app_id: r.approx_rows for r in heavy_hitters(df, "app_id", share).collect()}
        for k, n in exact.items():
            if n >= share * total:
                assert k in got and n <= got[k] <= n + share / 20 * total
            if n < 0.95 * share * total:
                assert k not in got


def test_draw_totals_match_brute_force_with_a_hot_line(spark):
    rng = random.Random(5)
    hour = dt.timedelta(hours=1)
    decided = {app: T0 + rng.randint(0, 240) * hour for app in range(1, 30)} | {30: None}
    credits = spark.createDataFrame(list(decided.items()), "app_id long, decided_at timestamp_ntz")
    draws = []
    for _ in range(3000):
        app = 1 if rng.random() < 0.5 else rng.randint(2, 33)
        amount = None if rng.random() < 0.1 else Decimal(rng.randint(1, 9999)) / 100
        draws.append((app, rng.choice(["SUCCESS", "SUCCESS", "FAILED"]), amount, T0 + rng.randint(0, 300) * hour))
    rows = spark.createDataFrame(draws, "app_id long, status string, amount decimal(18,2), requested_at timestamp_ntz")
    expected = {}
    for app, status, amount, at in draws:
        if status == "SUCCESS" and decided.get(app) and at >= decided[app]:
            n, total, first = expected.get(app, (0, Decimal(0), at))
            expected[app] = n + 1, total + (amount or 0), min(first, at)
    got = {r.app_id: (r.draws, r.drawn_amount or 0, r.first_draw_at) for r in draw_totals(credits, rows).collect()}
    assert got == expected


def test_spread_join_equals_plain_joins_with_hot_repeated_and_null_keys(spark):
    rng = random.Random(6)
    rows = [(i, 1 if rng.random() < 0.5 else rng.randint(2, 20)) for i in range(1500)] + [(9000, None), (7, 3), (7, 3)]
    left = spark.createDataFrame(rows, "id long, k long")
    right = spark.createDataFrame([(k, f"v{k}") for k in (1, 1, 3, 5, 8, 99, None)], "k long, v string")
    for how in ("inner", "left_semi", "left_anti"):
        plain = left.join(right, ["k"], how)
        got = spread_join(left, right, ["k"], how, chunks=8).select(*plain.columns)
        assert got.exceptAll(plain).count() == 0 and plain.exceptAll(got).count() == 0, how


def credit_rows(spark, rows):
    full = []
    for r in rows:
        base = dict.fromkeys(CREDIT_APPS.fieldNames())
        base.update(r)
        full.append(tuple(base[c] for c in CREDIT_APPS.fieldNames()))
    return spark.createDataFrame(full, CREDIT_APPS)


def draw_rows(spark, rows):
    full = []
    for r in rows:
        base = dict.fromkeys(DRAW_REQUESTS.fieldNames())
        base.update(r)
        full.append(tuple(base[c] for c in DRAW_REQUESTS.fieldNames()))
    return spark.createDataFrame(full, DRAW_REQUESTS)


def test_current_credit_takes_highest_version_and_keeps_one_repeat(spark):
    df = credit_rows(spark, [
        {"app_id": 1, "version": 1, "status": "PENDING", "updated_at": T0},
        {"app_id": 1, "version": 2, "status": " approved ", "updated_at": T0 + dt.timedelta(days=1)},
        {"app_id": 1, "version": 2, "status": " approved ", "updated_at": T0 + dt.timedelta(days=1)},
        {"app_id": 2, "version": 1, "status": None, "updated_at": T0},
    ])
    got = {r.app_id: (r.version, r.status) for r in current_credits(df).collect()}
    assert got == {1: (2, "APPROVED"), 2: (1, None)}


def test_current_draw_tie_breaks(spark):
    later = T0 + dt.timedelta(hours=1)
    df = draw_rows(spark, [
        {"draw_id": "d1", "status": "PROCESSING", "requested_at": T0, "ingested_at": T0, "amount": Decimal("5.00")},
        {"draw_id": "d1", "status": "success", "requested_at": later, "ingested_at": later, "amount": Decimal("5.00")},
        {"draw_id": "d2", "status": "FAILED", "requested_at": T0, "ingested_at": T0},
        {"draw_id": "d2", "status": "PENDING", "requested_at": T0, "ingested_at": later},
        {"draw_id": "d3", "status": "SUCCESS", "requested_at": T0, "ingested_at": T0},
        {"draw_id": "d3", "status": "FAILED", "requested_at": T0, "ingested_at": T0},
        {"draw_id": "d4", "status": "SUCCESS", "requested_at": T0, "ingested_at": T0, "amount": None},
        {"draw_id": "d4", "status": "SUCCESS", "requested_at": T0, "ingested_at": T0, "amount": Decimal("7.00")},
    ])
    got = {r.draw_id: (r.status, r.amount) for r in current_draws(df).collect()}
    assert got == {
        "d1": ("SUCCESS", Decimal("5.00")),
        "d2": ("PENDING", None),
        "d3": ("FAILED", None),
        "d4": ("SUCCESS", Decimal("7.00")),
    }


def sides(spark, a_rows, b_rows):
    schema = "app_id long, biz_date date, status string, amount decimal(18,2)"
    day = dt.date(2026, 3, 1)
    a = spark.createDataFrame([(k, day, s, Decimal(m)) for k, s, m in a_rows], schema)
    b = spark.createDataFrame([(k, day, s, Decimal(m)) for k, s, m in b_rows], schema)
    return (
        side_summary(a, "app_id", F.col("status"), "amount", "a"),
        side_summary(b, "app_id", F.col("status"), "amount", "b"),
    )


A_ROWS = [(1, "APPROVED", "10.00"), (2, "APPROVED", "10.00"), (3, None, "5.00"), (4, "PENDING", "1.00"),
          (5, "X", "1.00"), (5, "X", "1.00"), (None, "APPROVED", "1.00"), (None, None, "2.00"), (7, "A", "3.00")]
B_ROWS = [(1, "APPROVED", "10.00"), (2, "APPROVED", "10.01"), (3, None, "5.00"), (4, "REJECTED", "1.00"),
          (5, "X", "1.00"), (6, "PENDING", "9.00"), (None, "PENDING", "4.00")]


def test_verdicts_follow_first_match_rules(spark):
    a, b = sides(spark, A_ROWS, B_ROWS)
    got = {(r.app_id, r.verdict, r.rows_a, r.rows_b) for r in verdict_table(a, b).collect()}
    assert got == {
        (1, "MATCH", 1, 1), (2, "AMOUNT_DIFF", 1, 1), (3, "MATCH", 1, 1), (4, "STATUS_DIFF", 1, 1),
        (5, "DUPLICATE_KEY", 2, 1), (6, "ONLY_B", 0, 1), (7, "ONLY_A", 1, 0),
        (None, "NULL_KEY", 2, 0), (None, "NULL_KEY", 0, 1),
    }


def test_swapping_sides_swaps_only_a_and_only_b(spark):
    flip = {"ONLY_A": "ONLY_B", "ONLY_B": "ONLY_A"}
    forward = {
        (r.app_id, flip.get(r.verdict, r.verdict), r.rows_b, r.rows_a, r.status_b, r.status_a)
        for r in verdict_table(*sides(spark, A_ROWS, B_ROWS)).collect()
    }
    swapped = {
        (r.app_id, r.verdict, r.rows_a, r.rows_b, r.status_a, r.status_b)
        for r in verdict_table(*sides(spark, B_ROWS, A_ROWS)).collect()
    }
    assert forward == swapped


def test_profile_filter_semantics(spark):
    rows = [(1, "N-01", 1, "Salaried ", Decimal("100.00")), (2, "N-02", None, None, None),
            (3, "O'Hara", 3, "student", Decimal("5000.00"))]
    full = [(i, "n", "p", area, tier, seg, score, "app", T0, T0) for i, area, tier, seg, score in rows]
    df = spark.createDataFrame(full, BORROWERS)

    def ids(**kw):
        return sorted(r.borrower_id for r in profile_filter(df, **kw).collect())

    assert ids() == [1, 2, 3]
    assert ids(areas=[]) == []
    assert ids(areas=["O'Hara"]) == [3]
    assert ids(segments=["SALARIED"]) == [1]
    assert ids(city_tiers=[1, 3], score_range=(0, 1000)) == [1]
    assert ids(score_range=(None, None)) == [1, 3]


def test_list_members_are_distinct_and_case_insensitive(spark):
    day = dt.date(2026, 3, 1)
    lists = spark.createDataFrame(
        [(1, "WL_REPEAT", dt.date(2026, 1, 1), None), (1, " wl_repeat", dt.date(2026, 1, 1), None),
         (2, "WL_REPEAT", dt.date(2026, 3, 2), None), (3, "WL_REPEAT", dt.date(2026, 1, 1), day),
         (4, "WL_OTHER", dt.date(2026, 1, 1), None)],
        "borrower_id long, list_id string, added_on date, removed_on date",
    )
    assert sorted(r[0] for r in list_members(lists, day, "wl_repeat ").collect()) == [1]
    assert sorted(r[0] for r in list_members(lists, day).collect()) == [1, 4]


def test_funnel_reach_times_respect_order_and_clock_skew(spark):
    h = dt.timedelta(hours=1)
    events = spark.createDataFrame(
        [(1, "review", T0 - h), (1, "APPLY", T0), (1, "REVIEW", T0 + h), (1, "APPROVE", T0 + 2 * h),
         (1, "APPROVE", T0 + 2 * h), (2, "APPLY", T0), (2, "APPROVE", T0 + h), (3, "REVIEW", T0),
         (4, " apply ", T0), (4, "DRAW", T0 + h)],
        "app_id long, stage string, event_at timestamp_ntz",
    )
    reach = {r.app_id: r for r in stage_reach_times(events).collect()}
    assert set(reach) == {1, 2, 4}
    assert reach[1].review_at == T0 + h and reach[1].approve_at == T0 + 2 * h and reach[1].draw_at is None
    assert reach[2].review_at is None and reach[2].approve_at is None
    counts = {r.stage: r.cases for r in stage_counts(stage_reach_times(events).withColumn("g", F.lit(1)), ["g"])
              .collect()}
    assert counts == {"APPLY": 3, "REVIEW": 1, "APPROVE": 1, "DRAW": 0}


def test_draws_within_matches_brute_force(spark):
    rng = random.Random(11)
    quotes, draws = [], []
    for q in range(300):
        borrower = rng.choice([1, 1, 1, 2, 3, 4])
        quotes.append((q, borrower, T0 + dt.timedelta(minutes=rng.randint(0, 60 * 24 * 90))))
    for _ in range(900):
        borrower = 1 if rng.random() < 0.6 else rng.choice([2, 3, 5])
        draws.append((borrower, T0 + dt.timedelta(minutes=rng.randint(0, 60 * 24 * 120))))
    # exact window edges: one draw at exactly quoted_at, one at exactly +30 days
    quotes.append((1000, 9, T0))
    draws += [(9, T0), (9, T0 + dt.timedelta(days=30))]
    quotes.append((1001, 10, T0))
    draws.append((10, T0))
    qdf = spark.createDataFrame(quotes, "quote_id long, borrower_id long, quoted_at timestamp_ntz")
    ddf = spark.createDataFrame(draws, "borrower_id long, requested_at timestamp_ntz")
    got = {r.quote_id: r.converted for r in draws_within(qdf, ddf, 30).collect()}
    for qid, borrower, at in quotes:
        expect = any(b == borrower and at < t <= at + dt.timedelta(days=30) for b, t in draws)
        assert got[qid] == expect, qid
    assert got[1000] is True and got[1001] is False


def test_quantile_rank_formula_is_exact_integer_arithmetic():
    for n in range(1, 200):
        for pct in (50, 90, 99):
            assert (pct * n + 99) // 100 == math.ceil(pct * n / 100 - 1e-12)


def test_previous_in_order_equals_a_plain_lag_with_a_hot_key(spark):
    from pyspark.sql import Window

    from lendlake.operators.ledger import previous_in_order

    rng = random.Random(9)
    rows = []
    for i in range(2000):
        key = 1 if rng.random() < 0.5 else rng.randint(2, 40)
        at = T0 + dt.timedelta(minutes=rng.randint(0, 60 * 24 * 20))
        rows.append((i, key, at, rng.randint(0, 9)))
    rows += [(5000, 1, T0, 3), (5001, 1, T0, 4)]
    df = spark.createDataFrame(rows, "id long, k long, at timestamp_ntz, v int")
    got = previous_in_order(df, ["k"], ["at", "id"], "v", F.to_date("at"), "prev")
    plain = df.withColumn("prev", F.lag("v").over(Window.partitionBy("k").orderBy("at", "id")))
    assert sorted(got.select("id", "prev").collect()) == sorted(plain.select("id", "prev").collect())


def test_running_before_and_carry_forward_equal_plain_windows(spark):
    from pyspark.sql import Window

    from lendlake.operators.ledger import carry_forward, running_before

    rng = random.Random(13)
    rows = []
    for i in range(1500):
        key = 1 if rng.random() < 0.5 else rng.randint(2, 30)
        at = T0 + dt.timedelta(minutes=rng.randint(0, 60 * 24 * 15))
        value = rng.choice([None, None, 1.5, 2.5, 3.5])
        rows.append((i, key, at, value))
    df = spark.createDataFrame(rows, "id long, k long, at timestamp_ntz, v double")
    got = running_before(df, ["k"], ["at", "id"], F.to_date("at"),
                         {"n": F.lit(1), "nv": F.col("v").isNotNull().cast("int")})
    got = carry_forward(got, ["k"], ["at", "id"], "v", F.to_date("at"), "last_v")
    w = Window.partitionBy("k").orderBy("at", "id").rowsBetween(Window.unboundedPreceding, -1)
    plain = df.select(
        "id",
        F.coalesce(F.count("*").over(w), F.lit(0)).alias("n"),
        F.coalesce(F.sum(F.col("v").isNotNull().cast("int")).over(w), F.lit(0)).alias("nv"),
        F.last("v", ignorenulls=True).over(w).alias("last_v"),
    )
    assert sorted(tuple(r) for r in got.select("id", "n", "nv", "last_v").collect()) == sorted(
        tuple(r) for r in plain.collect()
    )
