"""Benchmark passages in documents, found by latent semantic retrieval.

Passages are TF-IDF vectors whose inverse document frequencies come from the
whole corpus. A distributed randomised SVD of them gives each term a latent
vector, and its product with a passage's vector is what the term adds to their
likeness. Windows of every document that reach the least sum a held passage can
have are checked word by word: the longest common subsequence with the passage,
and with its last sentence, which holds the answer.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.llm.common import packed, text_slices

#: Latent dimensions; the signs that project a term come from the bits of four hashes.
RANK = 252
#: Passages are taken in blocks of at most so many, and so many characters, which bounds what tasks
#: receive. With at most RANK passages, the latent space keeps all that tells them apart.
BLOCK_PASSAGES, BLOCK_CHARS = RANK, 1 << 20
#: Windows start every so many words, and hold any stretch of SPREAD times the passage's length.
PIECE, SPREAD = 8, 2
#: Lower-cases A-Z and turns every other ASCII character but digits into a space.
PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 97 <= b <= 122 or 48 <= b <= 57 else 32 for b in range(256))
RESULT = "doc_id long, text_hash long, item_id long, start_word long, end_word long, cosine double, common_share double, answer_share double"


def words_of(text: bytes) -> list[bytes]:
    return text.translate(PLAIN).split()


@dataclass
class Block:
    """A bounded set of passages, ready to be searched for."""

    item_ids: list[int | None]
    passages: list[list[int]]
    answers: list[list[int]]
    terms: dict[bytes, int]
    weight: np.ndarray
    other_weight: float
    term_vectors: np.ndarray
    item_vectors: np.ndarray
    scores: np.ndarray
    needed: np.ndarray
    telling: np.ndarray
    widths: np.ndarray


def passage_blocks(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[int | None, str]]]:
    """The distinct passages, streamed to the driver and handed on a bounded block at a time."""
    rows = benchmark.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    held, size = [], 0
    for row in rows.where("text is not null").distinct().orderBy("id", "text").toLocalIterator():
        if held and (len(held) == BLOCK_PASSAGES or size + len(row.text) > BLOCK_CHARS):
            yield held
            held, size = [], 0
        held.append((row.id, row.text))
        size += len(row.text)
    if held:
        yield held


def document_frequencies(docs: DataFrame, terms: dict[bytes, int]) -> tuple[np.ndarray, int]:
    """In how many documents each term occurs, and the number of documents; summed from one row a task and term."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        seen, documents = np.zeros(len(known) + 1, np.int64), 0
        for part in text_slices(batches):
            data, offsets = packed(part.column("text"))
            raw = data.tobytes()
            for a, b in zip(offsets.tolist(), offsets[1:].tolist()):
                seen[[known[w] for w in known.keys() & words_of(raw[a:b])]] += 1
            documents += part.num_rows
        seen[-1] = documents
        some = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(seen[some])], ["term", "n"])

    counts = docs.select("text").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    seen = np.zeros(len(terms) + 1, np.int64)
    seen[counts.column("term").to_numpy()] = counts.column("n").to_numpy()
    return seen[:-1], int(seen[-1])


def latent_terms(entries: DataFrame, items: int, terms: int) -> np.ndarray:
    """Latent vectors of ``terms`` terms by randomised SVD of the (item, term, weight) entries.

    Spark forms the two products with the large matrix; the driver factors the
    narrow results, which have RANK columns.
    """
    names = [f"c{j}" for j in range(RANK)]

    def product(rows: DataFrame, key: str, factors: list, size: int) -> np.ndarray:
        table = rows.groupBy(key).agg(*(F.sum(F.col("weight") * f).alias(n) for n, f in zip(names, factors))).toArrow()
        out = np.zeros((size, RANK))
        out[table.column(key).to_numpy()] = np.stack([table.column(n).to_numpy() for n in names], axis=1)
        return out

    hashed = entries.select("*", *(F.xxhash64("term", F.lit(i)).alias(f"h{i}") for i in range(4)))
    signs = [1 - 2 * F.shiftright(f"h{j % 4}", j // 4).bitwiseAND(F.lit(1)) for j in range(RANK)]
    basis, _ = np.linalg.qr(product(hashed, "item", signs, items))
    columns = pa.table({"item": np.arange(items), **{f"q{j}": basis[:, j] if j < basis.shape[1] else np.zeros(items) for j in range(RANK)}})
    based = entries.join(entries.sparkSession.createDataFrame(columns), "item")
    narrow = product(based, "term", [F.col(f"q{j}") for j in range(RANK)], terms)
    left, strength, _ = np.linalg.svd(narrow, full_matrices=False)
    return left * (strength > 1e-9 * max(strength.max(), 1e-300))


def probes(scores: np.ndarray, seen: np.ndarray, passages: list[list[int]], min_common: float) -> tuple[np.ndarray, np.ndarray]:
    """The scores of each passage's rarest words, and the least sum in a window that holds the passage.

    Such a window lacks at most a share 1 - min_common of the passage's words.
    Of the rarest, half as many more than it may lack, it thus has that half.
    """
    rarest, needed = np.zeros(scores.shape, np.float32), np.zeros(len(passages))
    for k, passage in enumerate(passages):
        if passage:
            lacking = len(passage) - max(1, math.ceil(min_common * len(passage) - 1e-9))
            some = sorted(passage, key=lambda t: (seen[t], t))[: lacking + max(1, (lacking + 1) // 2)]
            rarest[some, k] = np.maximum(scores[some, k], 0)
            needed[k] = np.sort(rarest[some, k])[: len(some) - lacking].sum(dtype=np.float64) * (1 - 1e-6)
    return rarest, needed


def prepare(docs: DataFrame, passages: list[tuple[int | None, str]], min_common: float) -> Block:
    """Weights, latent vectors and scores of one block of passages, ordered by length."""
    passages = sorted(passages, key=lambda p: len(words_of(p[1].encode())))
    split = [words_of(text.encode()) for _, text in passages]
    terms = {w: i for i, w in enumerate(sorted({w for words in split for w in words}))}
    seen, documents = document_frequencies(docs, terms)
    # At least 1 for every term: a passage copied into every document still has its full vector.
    weight = 1 + np.log((documents + 1) / (seen + 1))
    coded = [[terms[w] for w in words] for words in split]
    item = np.repeat(np.arange(len(coded)), [len(c) for c in coded])
    pair, count = np.unique(np.stack([item, np.array([t for c in coded for t in c], np.int64)]), axis=1, return_counts=True)
    values = count * weight[pair[1]]
    norms = np.sqrt(np.bincount(pair[0], values**2, len(coded)))
    values /= np.maximum(norms[pair[0]], 1e-9)
    session = docs.sparkSession
    entries = session.createDataFrame(pa.table({"item": pair[0], "term": pair[1], "weight": values}))
    vectors = latent_terms(entries, len(coded), len(terms))
    items = np.zeros((len(coded), vectors.shape[1]))
    np.add.at(items, pair[0], values[:, None] * vectors[pair[1]])
    items /= np.maximum(np.linalg.norm(items, axis=1, keepdims=True), 1e-9)
    last = [[terms[w] for w in words_of(re.split(r"(?<=[.!?:])\s+", text.strip())[-1].encode())] for _, text in passages]
    vectors *= weight[:, None]
    scores, needed = probes(vectors @ items.T, seen, coded, min_common)
    widths = np.array([-(-(SPREAD * len(c) + PIECE - 1) // PIECE) if c else 0 for c in coded])
    return Block(
        [i for i, _ in passages], coded, last, terms, weight.astype(np.float32), float(np.median(weight)) if len(weight) else 1.0,
        vectors.astype(np.float32), items.astype(np.float32), scores, needed, np.r_[scores.any(axis=1), False], widths,
    )


def common_subsequence(passage: list[int], words: list[int]) -> int:
    """Length of the longest common subsequence, a bit of one integer per passage word."""
    places: dict[int, int] = {}
    for i, word in enumerate(passage):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(passage)) - 1
    row = full
    for word in words:
        if match := row & places.get(word, 0):
            row = (row + match | row - match) & full
    return len(passage) - row.bit_count()


def search(words: np.ndarray, offsets: np.ndarray, block: Block) -> Iterator[tuple[int, int, list[tuple[int, int]]]]:
    """Candidates in texts laid end to end: text, passage, and neighbouring windows by first and last word.

    No window that holds enough of a passage is left out: see ``probes``.
    """
    pieces = -(-np.diff(offsets) // PIECE)
    ends = np.cumsum(pieces)
    text = np.repeat(np.arange(len(pieces)), pieces)
    start = np.r_[offsets[text] + (np.arange(len(text)) - (ends - pieces)[text]) * PIECE, offsets[-1]]
    longest = int(block.widths.max(initial=0))
    slab = max(4096, longest)
    groups = np.flatnonzero(np.diff(block.widths, prepend=-1, append=-1))
    for low in range(0, len(text), slab):
        high = min(low + slab + longest, len(text))
        part = words[start[low] : start[high]]
        telling = np.flatnonzero(block.telling[part])
        sums = np.zeros((high - low + 1, len(block.passages)))
        if len(telling):
            piece = np.searchsorted(start[low : high + 1], telling + start[low], "right")
            first = np.flatnonzero(np.diff(piece, prepend=-1))
            sums[piece[first]] = np.add.reduceat(block.scores[part[telling]], first, axis=0)
        np.cumsum(sums, axis=0, out=sums)
        at = np.arange(low, min(low + slab, len(text)))
        for a, b in zip(groups, groups[1:]):
            if not block.widths[a]:
                continue
            end = np.minimum(at + block.widths[a], ends[text[at]])
            some = sums[:, a:b]
            item, window = np.nonzero((some[end - low] - some[at - low] >= block.needed[a:b]).T)
            # Neighbouring windows of one text and passage are handed on together.
            new = (np.diff(item, prepend=-1) != 0) | (np.diff(window, prepend=-2) != 1) | (np.diff(text[at[window]], prepend=-1) != 0)
            for near in np.split(np.arange(len(item)), np.flatnonzero(new)[1:]) if len(item) else []:
                w = window[near]
                yield int(text[at[w[0]]]), int(a + item[near[0]]), list(zip(start[at[w]].tolist(), np.minimum(start[end[w]], offsets[text[at[w]] + 1]).tolist()))


def cosine_of(window: list[int], item: int, block: Block) -> float:
    """Cosine of a window and a passage in the latent space."""
    known = np.array([w for w in window if w >= 0], np.int64)
    energy = (block.weight[known] ** 2).sum() + (len(window) - len(known)) * block.other_weight**2
    return float(block.term_vectors[known].sum(axis=0) @ block.item_vectors[item] / np.sqrt(energy))


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, min_common: float = 0.7, min_answer: float = 0.5,
    id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
    by_text: bool = False,
) -> DataFrame:
    """One row per document and benchmark passage that it holds, exactly or reworded.

    Returns ``doc_id``, ``item_id``, the words ``start_word`` to ``end_word``
    where it was found, ``cosine``, and the shares of the passage and of its
    last sentence that occur in order, within about twice the passage's length. Case and punctuation do not count. Null
    and empty texts on either side match nothing, repeated passages count once,
    and repeated documents give one row. An empty benchmark gives no rows. With
    ``by_text``, different texts under one id have rows of their own, told apart
    by ``text_hash``, the xxhash64 of the text.
    """
    rows = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")
    ).withColumn("text_hash", F.xxhash64("text"))
    session = docs.sparkSession

    def leaks(block: Block) -> DataFrame:
        shared = session.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = shared.value
            code = known.terms.get
            for part in text_slices(batches, limit=1 << 19):
                data, offsets = packed(part.column("text"))
                raw = data.tobytes()
                coded = [list(map(code, words_of(raw[a:b]), repeat(-1))) for a, b in zip(offsets.tolist(), offsets[1:].tolist())]
                ends = np.r_[0, np.cumsum([len(c) for c in coded])]
                words = np.fromiter(chain.from_iterable(coded), np.int64, ends[-1])
                ids, hashes, found = part.column("doc_id").to_pylist(), part.column("text_hash").to_pylist(), []
                for text, item, windows in search(words, ends, known):
                    passage, answer, base = known.passages[item], known.answers[item], int(ends[text])
                    # What all windows together do not hold, none of them does.
                    if common_subsequence(passage, coded[text][windows[0][0] - base : windows[-1][1] - base]) < min_common * len(passage) - 1e-9:
                        continue
                    for start, end in windows:
                        near = coded[text][start - base : end - base]
                        common = common_subsequence(passage, near) / len(passage)
                        if common >= min_common:
                            answered = common_subsequence(answer, near) / len(answer) if answer else 1.0
                            if answered >= min_answer:
                                cosine = cosine_of(near, item, known)
                                found.append((ids[text], hashes[text], known.item_ids[item], start - base, end - base, cosine, common, answered))
                kinds = [pa.int64()] * 5 + [pa.float64()] * 3
                columns = zip(*found) if found else [[]] * 8
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [f.split()[0] for f in RESULT.split(", ")])

        return rows.mapInArrow(run, RESULT)

    parts = [leaks(prepare(rows, passages, min_common)) for passages in passage_blocks(benchmark, item_col, item_text_col)]
    found = reduce(DataFrame.union, parts, session.createDataFrame([], RESULT))
    best = F.max(F.struct("common_share", "answer_share", "cosine", "start_word", "end_word")).alias("best")
    keys = ["doc_id", *(["text_hash"] if by_text else []), "item_id"]
    return found.groupBy(*keys).agg(best).select(
        *keys, *(f"best.{c}" for c in ("start_word", "end_word", "cosine", "common_share", "answer_share"))
    )
