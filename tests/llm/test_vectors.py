"""Whitening and hard negatives against dense linear algebra and full sorting."""

import numpy as np
import pytest

from lendlake.llm import negatives, whitening
from pyspark.sql import functions as F

SCHEMA = "vec_id long, embedding array<double>, label int, whitened string, score int"


def vectors(seed=5, n=400, dim=12):
    """Clustered rows with repeated vectors, and odd rows at the end."""
    draw = np.random.default_rng(seed)
    centres = draw.normal(0, 1, (8, dim))
    points = centres[draw.integers(0, 8, n)] + draw.normal(0, 0.3, (n, dim))
    points[50:80] = points[50]
    rows = [(i, p.tolist(), int(draw.integers(0, 3)), "x", 1) for i, p in enumerate(points)]
    odd = [None, [], [1.0, None] + [0.0] * (dim - 2), [float("nan")] * dim, [float("inf")] * dim, [1.0]]
    return rows, [(n + i, v, 1, "x", 1) for i, v in enumerate(odd)]


def test_whitened_components_match_dense_eigenvectors(spark):
    rows, odd = vectors()
    frame = spark.createDataFrame(rows + rows[:3] + odd, SCHEMA)
    fit = whitening.fit_whitening(frame, components=5, steps=64, offset=1000)
    found = whitening.whiten(frame, fit).select("row.vec_id", "row.score", "deviation", "whitened").collect()
    x = np.floor(64 * np.array([r[1] for r in rows + rows[:3]])).astype(np.int64) + 1000
    n, total = len(x), x.sum(axis=0)
    centred = x - total / n
    values, basis = np.linalg.eigh(centred.T @ centred / n)
    values, basis = values[::-1][:5], basis[:, ::-1][:, :5]
    wanted = centred @ basis / np.sqrt(values)
    ids = [r[0] for r in rows + rows[:3]]
    assert sorted(r.vec_id for r in found) == sorted(ids)
    signs = np.sign((fit.vectors * basis).sum(axis=0))
    exact = dict(zip(ids, ((n * x - total) ** 2).sum(axis=1).tolist()))
    for row in found:
        assert np.allclose(np.array(row.whitened) * signs, wanted[row.vec_id], atol=1e-9)
        assert int(row.deviation) == exact[row.vec_id] and row.score == 1
    assert np.allclose(fit.values, values) and fit.identity_error < 1e-9


def test_whitening_of_few_equal_or_no_rows(spark):
    rows, _ = vectors()
    few = spark.createDataFrame(rows[:3], SCHEMA)
    fit = whitening.fit_whitening(few, components=8)
    assert len(fit.values) == 2 and fit.identity_error < 1e-9
    same = spark.createDataFrame(rows[50:60], SCHEMA)
    fit = whitening.fit_whitening(same)
    assert [(r.deviation, r.whitened) for r in whitening.whiten(same, fit).collect()] == [(0, [])] * 10
    empty = few.limit(0)
    assert whitening.whiten(empty, whitening.fit_whitening(empty)).collect() == []


@pytest.mark.parametrize("spread", [0.0, 1e-3, 0.5])
def test_eigenpairs_with_close_values(spread):
    draw = np.random.default_rng(2)
    turn = np.linalg.qr(draw.standard_normal((60, 60)))[0]
    values = 10 + spread * np.arange(60)[::-1]
    values[:2] = 500, 90
    matrix = (turn * values) @ turn.T
    found, basis = whitening.leading_eigenpairs(lambda block: matrix @ block, 60, 10)
    assert np.allclose(found, values[:10]) and np.allclose(basis.T @ basis, np.eye(10))
    assert np.allclose(matrix @ basis, basis * found, atol=1e-9)


def brute_force(rows, anchors, positives=5, negatives=10):
    """Every anchor against every row, fully sorted."""
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    x = np.floor(256 * np.array([r[1] for r in rows])).astype(np.int64)
    found = set()
    for at in np.flatnonzero(np.isin(ids, anchors)):
        scores = x @ x[at]
        order = np.lexsort((ids, -scores))
        order = order[ids[order] != ids[at]]
        same = labels[order] == labels[at]
        for p in order[same][:positives]:
            fits = [q for q in order[~same] if 30 * scores[p] <= 100 * scores[q] <= 90 * scores[p]]
            found |= {(ids[at], ids[p], k + 1, ids[q], scores[p], scores[q]) for k, q in enumerate(fits[:negatives])}
    return {tuple(map(int, row)) for row in found}


def test_hard_negatives_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(negatives, "ANCHOR_BLOCK", 15)
    monkeypatch.setattr(negatives, "VECTOR_BATCH", 70)
    rows, odd = vectors()
    unknown = [(None, rows[0][1], 1, "x", 1), (900, rows[0][1], None, "x", 1)]
    frame = spark.createDataFrame(rows + odd + unknown, SCHEMA)
    found = negatives.mine_hard_negatives(frame, F.col("vec_id") % 10 == 0)
    assert {tuple(r) for r in found.collect()} == brute_force(rows, range(0, 400, 10))
    assert negatives.mine_hard_negatives(frame.limit(0), F.lit(True)).collect() == []
    assert negatives.mine_hard_negatives(frame, F.lit(None).cast("boolean")).collect() == []


def test_bounds_leave_out_rows_but_no_finds():
    rows, _ = vectors(n=600)
    x = np.floor(256 * np.array([r[1] for r in rows])).astype(np.int64)
    ids, labels = np.arange(600), np.array([r[2] for r in rows])
    tree = negatives.spanning_tree(ids[:40], labels[:40], x[:40])
    assert (tree.parents[1:] < np.arange(1, 40)).all()
    scored = []
    exact = negatives.inner_products

    def counted(some, anchor):
        scored.append(len(some))
        return exact(some, anchor)

    negatives.inner_products, before = counted, exact
    try:
        low = np.full((40, 1), int(9e4 * 12))
        search = negatives.BlockSearch(tree, low, low * 100, False, 3)
        search.add(ids, labels, x)
    finally:
        negatives.inner_products = before
    assert sum(scored) < 40 * 600
    for node in range(40):
        scores = x @ tree.x[node]
        fits = np.flatnonzero((scores >= 9e4 * 12) & (labels != tree.labels[node]))
        best = fits[np.lexsort((fits, -scores[fits]))[:3]]
        assert search.found.get((node, 0), (None, np.zeros(0)))[1].tolist() == best.tolist()


def test_large_scores_stay_exact():
    x, anchor = np.array([[2**31, 3], [-(2**31), 5]]), np.array([2**30 + 1, 7])
    assert negatives.inner_products(x, anchor).tolist() == [2**61 + 2**31 + 21, -(2**61) - 2**31 + 35]
