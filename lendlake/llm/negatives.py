"""Hard negatives: for an anchor and a positive, the best-scoring vectors of other labels below the positive.

Anchors are taken in blocks of bounded size, each against all vectors. A minimum
spanning tree joins the anchors of a block. A vector's score at a parent anchor,
plus or minus the length of the edge times the vector's norm, bounds its score
at the child, so only vectors whose bounds reach into the child's score windows
are scored there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlake.llm.common import saved
from lendlake.llm.whitening import same_length

#: Anchors searched for in one pass over the vectors.
ANCHOR_BLOCK = 4096
#: Vectors that a task bounds and scores at a time.
VECTOR_BATCH = 2048


@dataclass
class AnchorTree:
    """Anchors in an order that puts parents first, each with its parent and the length of the edge."""

    ids: np.ndarray
    labels: np.ndarray
    x: np.ndarray
    parents: np.ndarray
    edges: np.ndarray


def spanning_tree(ids: np.ndarray, labels: np.ndarray, x: np.ndarray) -> AnchorTree:
    """Prim's minimum spanning tree by Euclidean distance; the first anchor is its root."""
    points = x.astype(np.float64)
    nearest, parent = np.full(len(ids), np.inf), np.full(len(ids), -1)
    open_ = np.ones(len(ids), bool)
    order, place, edges, parents = [], np.zeros(len(ids), np.int64), [], []
    at = 0
    for step in range(len(ids)):
        order.append(at)
        place[at], open_[at] = step, False
        edges.append(nearest[at])
        parents.append(place[parent[at]] if step else -1)
        away = np.linalg.norm(points - points[at], axis=1)
        closer = open_ & (away < nearest)
        nearest[closer], parent[closer] = away[closer], at
        at = int(np.argmin(np.where(open_, nearest, np.inf)))
        if not open_[at]:
            at = int(np.argmax(open_))
    return AnchorTree(ids[order], labels[order], x[order], np.array(parents, np.int64), np.array(edges))


def inner_products(x: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Exact integer scores; doubles are used where they are exact."""
    largest = float(np.abs(x).max(initial=0)) * float(np.abs(anchor).max(initial=0)) * len(anchor)
    if largest < 2.0**53:
        return (x.astype(np.float64) @ anchor.astype(np.float64)).astype(np.int64)
    return x @ anchor


def first_rows(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Positions of the ``count`` highest scores, ties by smaller id."""
    kept = np.arange(len(scores))
    if len(scores) > 4 * count:
        kept = np.flatnonzero(scores >= np.partition(scores, -count)[-count])
    return kept[np.lexsort((ids[kept], -scores[kept]))[:count]]


class BlockSearch:
    """The best rows of one task for every anchor and score window of a block."""

    def __init__(self, tree: AnchorTree, low: np.ndarray, high: np.ndarray, same: bool, count: int) -> None:
        self.tree, self.low, self.high, self.same, self.count = tree, low.copy(), high, same, count
        self.found: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}
        self.last_child = np.arange(len(tree.ids))
        for child, parent in enumerate(tree.parents.tolist()):
            if parent >= 0:
                self.last_child[parent] = child

    def add(self, ids: np.ndarray, labels: np.ndarray, x: np.ndarray) -> None:
        tree = self.tree
        # Rounded up, so that rounding never hides a row.
        norms = np.linalg.norm(x.astype(np.float64), axis=1) * (1 + 1e-9) + 1e-9
        bounds: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for node, parent in enumerate(tree.parents.tolist()):
            if parent < 0:
                least = np.full(len(ids), -np.inf)
                most = -least
            else:
                least, most = bounds[parent]
                slack = norms * (tree.edges[node] * (1 + 1e-9))
                least, most = least - slack, most + slack
                if self.last_child[parent] == node:
                    del bounds[parent]
            open_ = self.low[node] <= self.high[node]
            if parent < 0:
                rows = np.arange(len(ids))
            elif open_.any():
                inside = (most >= self.low[node][open_].min()) & (least <= self.high[node][open_].max())
                rows = np.flatnonzero(inside)
            else:
                rows = np.zeros(0, np.int64)
            scores = inner_products(x[rows], tree.x[node])
            least[rows] = most[rows] = scores
            if self.last_child[node] > node:
                bounds[node] = least, most
            wanted = ((labels[rows] == tree.labels[node]) == self.same) & (ids[rows] != tree.ids[node])
            self._keep(node, ids[rows[wanted]], scores[wanted])

    def _keep(self, node: int, ids: np.ndarray, scores: np.ndarray) -> None:
        for window in range(self.low.shape[1]):
            inside = (scores >= self.low[node, window]) & (scores <= self.high[node, window])
            if not inside.any():
                continue
            known = self.found.get((node, window), (np.zeros(0, np.int64), np.zeros(0, np.int64)))
            all_scores, all_ids = np.r_[known[0], scores[inside]], np.r_[known[1], ids[inside]]
            best = first_rows(all_scores, all_ids, self.count)
            self.found[node, window] = all_scores[best], all_ids[best]
            if len(best) == self.count:
                # Only rows that reach the last one kept can still enter.
                self.low[node, window] = all_scores[best[-1]]

    def result(self) -> pa.RecordBatch:
        sizes = [len(scores) for scores, _ in self.found.values()]
        keys = np.repeat(np.array(list(self.found), np.int64).reshape(-1, 2), sizes, axis=0)
        scores, ids = ([np.zeros(0, np.int64), *(f[i] for f in self.found.values())] for i in (0, 1))
        columns = [self.tree.ids[keys[:, 0]], keys[:, 1].astype(np.int32), np.concatenate(ids), np.concatenate(scores)]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor_id", "window", "id", "score"])


def _search(
    vectors: DataFrame, tree: AnchorTree, low: np.ndarray, high: np.ndarray, same: bool, count: int
) -> DataFrame:
    """The first ``count`` vectors in each of an anchor's score windows, ranked from 1."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = BlockSearch(tree, low, high, same, count)
        for batch in batches:
            for start in range(0, batch.num_rows, VECTOR_BATCH):
                part = batch.slice(start, VECTOR_BATCH)
                x = part.column("x").flatten().to_numpy().reshape(part.num_rows, -1)
                search.add(part.column("id").to_numpy(), part.column("label").to_numpy(), x)
        yield search.result()

    found = vectors.mapInArrow(run, "anchor_id long, window int, id long, score long")
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def _block_negatives(
    vectors: DataFrame, block: DataFrame, positives: int, negatives: int, window: tuple[int, int]
) -> DataFrame:
    anchors = block.select("id", "label", "x").toArrow()
    x = np.array(anchors.column("x").to_pylist(), np.int64)
    tree = spanning_tree(anchors.column("id").to_numpy(), anchors.column("label").to_numpy(), x)
    n = len(tree.ids)
    whole = np.full((n, 1), np.iinfo(np.int64).max)
    chosen = saved(_search(vectors, tree, -whole, whole, True, positives), "positives")
    # Windows without a positive stay closed.
    low, high = np.ones((n, positives), np.int64), np.zeros((n, positives), np.int64)
    rows = chosen.toArrow()
    place = np.argsort(tree.ids)[np.searchsorted(np.sort(tree.ids), rows.column("anchor_id").to_numpy())]
    score, rank = rows.column("score").to_numpy(), rows.column("rank").to_numpy() - 1
    low[place, rank], high[place, rank] = -((-window[0] * score) // 100), (window[1] * score) // 100
    found = _search(vectors, tree, low, high, False, negatives)
    pairs = chosen.select(
        "anchor_id", (F.col("rank") - 1).alias("window"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")
    )
    return found.join(pairs, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    window: tuple[int, int] = (30, 90),
    steps: int = 256,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
) -> DataFrame:
    """The first ``negatives`` rows of other labels for every anchor and each of its positives.

    Scores are integer inner products of floor(steps * entry); higher scores come
    first, ties by smaller id. An anchor's positives are its first ``positives``
    other rows of the same label. A negative scores between ``window`` percent of
    the positive's score, bounds included; a negative score has no such rows.

    Rows with a null id or label, or whose vector is null, empty, of another
    length than most, or holds a null, NaN or infinite entry take no part. Rows
    under an anchor's own id are never its partners; other repeated rows count
    as often as they occur. An anchor without positives or negatives, and an
    empty table, give no rows.
    """
    rows, _ = same_length(vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()), vector_col)
    entries = F.transform(vector_col, lambda c: F.floor(c.cast("double") * steps).cast("long"))
    rows = saved(
        rows.select(
            F.col(id_col).cast("long").alias("id"),
            F.col(label_col).cast("long").alias("label"),
            entries.alias("x"),
            F.coalesce(is_anchor, F.lit(False)).alias("anchor"),
        ),
        "scored-vectors",
    )
    anchors = rows.where("anchor").dropDuplicates(["id"])
    blocks = -(-anchors.count() // ANCHOR_BLOCK)
    anchors = saved(anchors.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(max(blocks, 1)))), "anchors")
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    found = [
        saved(_block_negatives(rows.select("id", "label", "x"), anchors.where(F.col("block") == b), positives, negatives, window), "negatives")
        for b in range(blocks)
    ]
    return reduce(DataFrame.union, found, vectors.sparkSession.createDataFrame([], schema))
