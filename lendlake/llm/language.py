"""Language identification by averaged subword embeddings and a linear softmax.

Letter pairs and triples, word ends included, are hashed to buckets; a text is
the mean of its buckets' embeddings. Embeddings and softmax are trained by
stochastic gradient descent in numpy. Scores are calibrated by a temperature on
rows kept out of the training, and so is the score below which a prediction is
not to be trusted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.llm.common import text_slices

BUCKETS = 1 << 13
WIDTH = 16
UNKNOWN = "und"
#: Everything but letters and the marks on them; numerals such as a half are no letters.
NOT_LETTERS = regex.compile(r"[^\p{L}\p{M}]+|(?<![\p{L}\p{M}])\p{M}+")
BATCH = 64


@dataclass
class Model:
    """``scores`` of each bucket per language; ``trusted`` is the least score to act on."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    temperature: float
    trusted: float


def subwords(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all texts end to end, and n + 1 offsets; texts without letters have none."""
    clean = [NOT_LETTERS.sub(" ", (t or "").lower()).strip() for t in texts]
    sizes = np.array([len(t) + 2 if t else 0 for t in clean], np.int64)
    letters = "".join([f" {t} " for t in clean if t])
    code = np.frombuffer(letters.encode("utf-32-le", "replace"), np.uint32)
    two = (code[:-1] * np.uint32(0x9E3779B1) + code[1:]) * np.uint32(0x85EBCA6B)
    three = (two[:-1] ^ (code[2:] * np.uint32(0xC2B2AE35))) * np.uint32(0x27D4EB2F)
    shift = np.uint32(32 - BUCKETS.bit_length() + 1)
    ends = np.cumsum(sizes)
    buckets = np.empty((len(code), 2), np.int64)
    # The last pair of a text and its last two triples would reach into the next text.
    buckets[:-1, 0], buckets[:-2, 1] = two >> shift, three >> shift
    last = ends[sizes > 0]
    buckets[last - 1] = buckets[last - 2, 1:] = buckets[last - 3, :1]
    return buckets.ravel(), np.r_[0, ends] * 2


def sample_features(labelled: DataFrame, rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[str]]:
    """Bucket shares of at most ``rows`` different labelled texts: text number, bucket, share; and the labels."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            buckets, offsets = subwords(part.column("text").to_pylist())
            found = [np.unique(buckets[a:b], return_counts=True) for a, b in zip(offsets[:-1], offsets[1:])]
            columns = [pa.array([x[k].tolist() for x in found], pa.list_(pa.int64())) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([part.column("lang"), *columns], ["lang", "buckets", "counts"])

    # Only texts with a hash low enough for about twice the sample are sorted, so no task reads more than that.
    hashed = labelled.select("text", "lang", F.xxhash64("text", "lang").alias("h"))
    share = 2 * rows / max(hashed.agg(F.approx_count_distinct("h")).first()[0], 1)
    highest = min(int(share * (1 << 64)) - (1 << 63), (1 << 63) - 1)
    chosen = hashed.where(F.col("h") <= highest).dropDuplicates(["h"]).orderBy("h").limit(rows)
    table = chosen.select("text", "lang").mapInArrow(run, "lang string, buckets array<long>, counts array<long>").toArrow()
    sizes = np.array([len(x) for x in table.column("buckets")], np.int64)
    flat = lambda name: np.array([v for chunk in table.column(name).chunks for v in chunk.flatten().to_numpy()], np.int64)
    row, counts = np.repeat(np.arange(len(sizes)), sizes), flat("counts")
    total = np.bincount(row, counts, len(sizes))
    return row, flat("buckets"), counts / total[row], table.column("lang").to_pylist()


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(labelled: DataFrame, sample_rows: int = 4000, steps: int = 600, seed: int = 7, precision: float = 0.98) -> Model:
    """Fit on the ``text`` and ``lang`` of at most ``sample_rows`` rows, chosen by a hash of the text.

    However few the rows, about ``steps`` batches are learned from. Every fifth
    sampled row only calibrates. Without labelled rows the model
    knows no language and predicts ``und``.
    """
    row, bucket, share, names = sample_features(labelled.where("text is not null and lang is not null"), sample_rows)
    languages = sorted(set(names))
    if not languages:
        return Model([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0), 1.0, 1.0)
    label = np.searchsorted(languages, names)
    start = np.searchsorted(row, np.arange(len(names) + 1))
    random = np.random.default_rng(seed)
    embed = random.normal(0, 0.1, (BUCKETS, WIDTH))
    weight, bias = random.normal(0, 0.1, (WIDTH, len(languages))), np.zeros(len(languages))

    def dense(rows: np.ndarray) -> np.ndarray:
        x = np.zeros((len(rows), BUCKETS))
        for k, r in enumerate(rows):
            x[k, bucket[start[r] : start[r + 1]]] = share[start[r] : start[r + 1]]
        return x

    everyone = np.arange(len(names))
    kept_out = everyone[everyone % 5 == 4]
    learn = everyone[everyone % 5 != 4]
    epochs = -(-steps * BATCH // len(learn))
    for epoch in range(epochs):
        rate = 20.0 * (1 - epoch / epochs)
        order = random.permutation(learn)
        for i in range(0, len(order), BATCH):
            batch = order[i : i + BATCH]
            x = dense(batch)
            hidden = x @ embed
            error = softmax(hidden @ weight + bias)
            error[np.arange(len(batch)), label[batch]] -= 1
            error /= len(batch)
            slope = x.T @ (error @ weight.T)
            weight -= rate * 0.1 * hidden.T @ error
            bias -= rate * 0.01 * error.sum(axis=0)
            embed -= rate * slope
    check = kept_out if len(kept_out) else learn
    raw = np.concatenate([dense(check[i : i + 256]) @ embed @ weight + bias for i in range(0, len(check), 256)])
    truth = label[check]
    loss = lambda t: -np.log(softmax(raw / t)[np.arange(len(check)), truth] + 1e-12).mean()
    temperature = min(np.geomspace(0.25, 8, 31), key=loss)
    scores = softmax(raw / temperature)
    right = scores.argmax(axis=1) == truth
    order = np.argsort(-scores.max(axis=1))
    good = np.flatnonzero(np.cumsum(right[order]) >= precision * np.arange(1, len(order) + 1))
    trusted = float(scores.max(axis=1)[order[good[-1]]]) if len(good) else 1.0
    return Model(languages, (embed @ weight).astype(np.float32), bias, float(temperature), trusted)


def predict(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``trusted`` (boolean) to every row, from its text alone.

    A null text or one without letters is ``und`` with score 0. Columns of these
    names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    added = ("lang_pred", "score", "trusted")
    rest = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in added]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for part in text_slices(batches, limit=1 << 19):
            buckets, offsets = subwords(part.column("text").to_pylist())
            some = (np.diff(offsets) > 0) & bool(known.languages)
            names, best = np.full(len(some), UNKNOWN, object), np.zeros(len(some))
            if some.any():
                sums = np.add.reduceat(known.scores[buckets], offsets[:-1][some], axis=0, dtype=np.float64)
                chance = softmax((sums / np.diff(offsets)[some, None] + known.bias) / known.temperature)
                names[some], best[some] = np.array(known.languages, object)[chance.argmax(axis=1)], chance.max(axis=1)
            columns = [part.column("rest"), pa.array(names, pa.string()), pa.array(best), pa.array(some & (best >= known.trusted))]
            yield pa.RecordBatch.from_arrays(columns, ["rest", *added])

    rows = docs.select(F.struct(*rest).alias("rest"), F.col(f"`{text_col}`").cast("string").alias("text"))
    shape = rows.schema["rest"].dataType.simpleString()
    return rows.mapInArrow(run, f"rest {shape}, lang_pred string, score double, trusted boolean").select("rest.*", *added)
