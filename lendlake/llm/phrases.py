"""Removal of long word sequences that already occur earlier in a corpus.

A word goes when a window of ``match`` consecutive words covering it also starts
earlier, in a document with a smaller id or further up in the same document.

First, the recurring passages are found: every window is filed under the least
hash of its short word grams, neighbouring windows with one such anchor form a
piece, and equal pieces or windows name each other's first place. Neighbouring
finds that point to one earlier stretch of text make up a passage. The text of
each passage is then read from its first place and sent to the buckets of
documents that need it. There, the passages are compiled into Aho-Corasick
automata over words, and every document is streamed through them. Only what an
automaton finds, word by word, is removed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendlake.llm.common import packed, saved, text_slices
from lendlake.llm.repeats import gram_hashes

#: Words in the grams that anchor a window.
GRAM = 6
#: Text of the documents that share automata.
BUCKET_BYTES = 1 << 22
#: Text streamed by one task.
PARTITION_BYTES = 1 << 26
#: Words compiled into one automaton, and the longest stretch of a passage among them.
AUTOMATON_WORDS = 1 << 19
PART_WORDS = 1 << 12
SLICE_BYTES = 1 << 17
LAST_ID = (1 << 63) - 1

_BYTE_CODES = np.random.default_rng(11).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def range_hashes(codes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each range of ``codes``, equal for equal ranges wherever they stand."""
    powers = np.full(len(codes) + 1, _BASE, np.uint64)
    inverse = np.full(len(codes) + 1, _INVERSE, np.uint64)
    powers[0] = inverse[0] = 1
    np.cumprod(powers, out=powers)
    np.cumprod(inverse, out=inverse)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * powers[:-1], out=sums[1:])
    hashes = (sums[end] - sums[start]) * inverse[start] + (end - start).astype(np.uint64)
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in packed texts, and where each text's words start among them."""
    inside = (data != 32) & ((data < 9) | (data > 13))
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    starts[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return range_hashes(_BYTE_CODES[data], start, end), np.searchsorted(start, offsets)


def anchored_runs(words: np.ndarray, offsets: np.ndarray, match: int) -> tuple[np.ndarray, ...]:
    """Runs of windows under one and the same least gram: document, first word, windows, the gram's hash.

    The leftmost of equal grams counts, so no window occurs twice within a run.
    """
    last = offsets[1:] - match + 1
    long = last > offsets[:-1]
    if not long.any():
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    gram = min(GRAM, match)
    grams = gram_hashes(words, gram)
    anchors = np.lib.stride_tricks.sliding_window_view(grams, match - gram + 1).min(axis=1)
    new = np.zeros(len(words) + 1, bool)
    # The least gram changes, or it was the window's first and drops out.
    new[1 : len(anchors)] = (anchors[1:] != anchors[:-1]) | (grams[: len(anchors) - 1] == anchors[:-1])
    new[offsets[:-1][long]] = new[last[long]] = True
    start = np.flatnonzero(new)
    end = np.append(start[1:], len(words))
    doc = np.searchsorted(offsets, start, "right") - 1
    inside = start < last[np.minimum(doc, len(last) - 1)]
    start, end, doc = start[inside], end[inside], doc[inside]
    return doc, start - offsets[doc], end - start, anchors[start].view(np.int64)


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc`` orders documents; ``tie`` tells apart different texts under one id."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rest = [F.col(f"`{c}`") for c in docs.columns if c != text_col]
    return docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(LAST_ID)).alias("doc"),
        F.xxhash64(text).alias("tie"),
        text.alias("text"),
        F.struct(*rest).alias("rest"),
    )


def _anchors(rows: DataFrame, match: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, limit=SLICE_BYTES):
            anchor = anchored_runs(*word_hashes(*packed(part.column("text"))), match)[3]
            yield pa.RecordBatch.from_arrays([pa.array(anchor)], ["anchor"])

    return rows.select("text").mapInArrow(run, "anchor long")


PIECE_SCHEMA = "anchor long, digest long, doc long, tie long, start int, windows int"


def _piece_batch(part: pa.RecordBatch, owner: np.ndarray, columns: Iterable[np.ndarray]) -> pa.RecordBatch:
    anchor, digest, start, windows = columns
    ids = [part.column(name).to_numpy()[owner] for name in ("doc", "tie")]
    arrays = [anchor, digest.view(np.int64), *ids, start.astype(np.int32), windows.astype(np.int32)]
    return pa.RecordBatch.from_arrays(list(map(pa.array, arrays)), ["anchor", "digest", "doc", "tie", "start", "windows"])


def _pieces(rows: DataFrame, match: int) -> DataFrame:
    """Every piece with its anchor, a digest of its words, and its place."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, limit=SLICE_BYTES):
            words, offsets = word_hashes(*packed(part.column("text")))
            doc, start, windows, anchor = anchored_runs(words, offsets, match)
            begin = start + offsets[doc]
            digest = range_hashes(words, begin, begin + windows + match - 1)
            yield _piece_batch(part, doc, (anchor, digest, start, windows))

    return rows.select("doc", "tie", "text").mapInArrow(run, PIECE_SCHEMA)


def _single_windows(asked: DataFrame, match: int) -> DataFrame:
    """The windows of the asked pieces, each as a piece of its own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, limit=SLICE_BYTES):
            words, offsets = word_hashes(*packed(part.column("text")))
            asks = part.column("asks")
            owner = np.repeat(np.arange(len(asks)), np.diff(asks.offsets.to_numpy()))
            start, windows, anchor = (f.to_numpy() for f in asks.flatten().flatten())
            row = np.repeat(np.arange(len(owner)), windows)
            at = start[row] + np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
            begin = at + offsets[owner[row]]
            digest = range_hashes(words, begin, begin + match)
            yield _piece_batch(part, owner[row], (anchor[row], digest, at, np.ones(len(row))))

    return asked.select("doc", "tie", "text", "asks").mapInArrow(run, PIECE_SCHEMA)


def _first_places(pieces: DataFrame) -> DataFrame:
    """Each different piece of an anchor with its first place and its number of copies."""
    return pieces.groupBy("anchor", "digest").agg(
        F.min(F.struct("doc", "tie", "start", "windows")).alias("first"), F.count("*").alias("n")
    )


def _later(pieces: DataFrame, first: DataFrame) -> DataFrame:
    """The pieces that also stand at an earlier place, with that place."""
    joined = pieces.join(first.where("n > 1").select("anchor", "digest", "first"), ["anchor", "digest"])
    return joined.where(F.struct("doc", "tie", "start") > F.struct("first.doc", "first.tie", "first.start")).select(
        "doc", "tie", "start", "windows",
        F.col("first.doc").alias("first_doc"), F.col("first.tie").alias("first_tie"), F.col("first.start").alias("first_start"),
    )


def recurring_passages(rows: DataFrame, match: int) -> DataFrame:
    """Stretches of words that each document (doc, tie) shares with an earlier place.

    Columns: ``doc``, ``tie``, ``first_doc``, ``first_tie``, ``first_start`` and
    ``words``, the length. Every window that starts earlier lies in one of them.
    """
    # Saved, so that the joins can split an anchor that holds many rows.
    repeated = saved(
        _anchors(rows, match).groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"),
        "phrase-anchors",
    )
    pieces = saved(_pieces(rows, match).join(repeated, "anchor", "left_semi"), "phrase-pieces")
    first = saved(_first_places(pieces), "phrase-firsts")
    differing = saved(first.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"), "phrase-differing")
    asks = (
        first.join(differing, "anchor", "left_semi").groupBy("first.doc", "first.tie")
        .agg(F.collect_list(F.struct("first.start", "first.windows", "anchor")).alias("asks"))
    )
    windows = saved(_single_windows(rows.select("doc", "tie", "text").join(asks, ["doc", "tie"]), match), "phrase-windows")
    later = _later(pieces, first).union(_later(windows, saved(_first_places(windows), "phrase-firsts")))
    # Neighbouring finds that are equally far from their first places go together.
    pair = ["doc", "tie", "first_doc", "first_tie", "shift"]
    before = Window.partitionBy(*pair).orderBy("start")
    reach = F.max(F.col("start") + F.col("windows")).over(before.rowsBetween(Window.unboundedPreceding, -1))
    passages = (
        later.withColumn("shift", F.col("start") - F.col("first_start"))
        .withColumn("opens", F.coalesce(F.col("start") > reach, F.lit(True)).cast("int"))
        .withColumn("passage", F.sum("opens").over(before))
        .groupBy(*pair, "passage")
        .agg(F.min("first_start").alias("first_start"), (F.max(F.col("first_start") + F.col("windows"))).alias("stop"))
    )
    words = (F.col("stop") - F.col("first_start") + match - 1).alias("words")
    return passages.select("doc", "tie", "first_doc", "first_tie", "first_start", words)


def _passage_texts(rows: DataFrame, places: DataFrame) -> DataFrame:
    """Read each different passage from its first place."""
    asks = (
        places.select(*PLACE).distinct().groupBy(F.col("first_doc").alias("doc"), F.col("first_tie").alias("tie"))
        .agg(F.collect_set(F.struct("first_start", "words")).alias("asks"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, limit=SLICE_BYTES):
            found: list[tuple] = []
            for doc, tie, text, wanted in zip(*(part.column(c).to_pylist() for c in ("doc", "tie", "text", "asks"))):
                words = text.encode().split()
                for ask in wanted:
                    start, size = ask["first_start"], ask["words"]
                    found.append((doc, tie, start, size, b" ".join(words[start : start + size])))
            types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*found) if found else [[]] * 5, types)], [*PLACE, "passage"]
            )

    asked = rows.select("doc", "tie", "text").join(asks, ["doc", "tie"]).dropDuplicates(["doc", "tie"])
    return asked.mapInArrow(run, "first_doc long, first_tie long, first_start int, words int, passage binary")


PLACE = ["first_doc", "first_tie", "first_start", "words"]


class PhraseAutomata:
    """Finds all occurrences of a bucket's passages, word by word."""

    def __init__(self, match: int) -> None:
        self.match = match
        self.codes: dict[bytes, int] = {}
        self.first: dict[tuple[int, ...], tuple[int, int, int]] = {}
        self.automata: list[ahocorasick.Automaton] = []

    def add(self, passage: bytes, place: tuple[int, int, int]) -> None:
        """Add a passage and its first place; long ones in parts that overlap by a window less a word."""
        codes = tuple(self.codes.setdefault(w, len(self.codes) + 1) for w in passage.split())
        for at in range(0, len(codes) - self.match + 1, PART_WORDS):
            part, start = codes[at : at + PART_WORDS + self.match - 1], (*place[:2], place[2] + at)
            self.first[part] = min(start, self.first.get(part, start))

    def compile(self) -> None:
        held = AUTOMATON_WORDS
        for part, start in self.first.items():
            if held >= AUTOMATON_WORDS:
                self.automata.append(ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE))
                held = 0
            self.automata[-1].add_word(part, (len(part), start))
            held += len(part)
        for automaton in self.automata:
            automaton.make_automaton()
        self.first.clear()

    def repeats(self, words: list[bytes], doc: int, tie: int) -> list[dict[str, int]]:
        """Maximal runs of words that lie in a passage whose first place is earlier."""
        if not self.automata:
            return []
        text = tuple(self.codes.get(w, 0) for w in words)
        spans = []
        for automaton in self.automata:
            for last, (size, first) in automaton.iter(text):
                start = last + 1 - size
                if first < (doc, tie, start):
                    spans.append((start, last + 1))
        merged: list[dict[str, int]] = []
        for start, end in sorted(spans):
            if merged and start <= merged[-1]["end"]:
                merged[-1]["end"] = max(merged[-1]["end"], end)
            else:
                merged.append({"start": start, "end": end})
        return merged


def _locate(batches: Iterator[pa.RecordBatch], match: int) -> Iterator[pa.RecordBatch]:
    """Stream documents through their bucket's automata; a bucket's passages come before its documents."""
    bucket, automata, compiled = None, PhraseAutomata(match), False
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for part in text_slices(batches, "content"):
        documents, removed, sizes, kept = [], [], [], []
        columns = [part.column(c).to_pylist() for c in ("bucket", "is_document", "doc", "tie", "start", "content")]
        for at, (home, is_document, doc, tie, start, content) in enumerate(zip(*columns)):
            if home != bucket:
                bucket, automata, compiled = home, PhraseAutomata(match), False
            if not is_document:
                automata.add(content, (doc, tie, start))
                continue
            if not compiled:
                automata.compile()
                compiled = True
            words = content.split()
            runs = automata.repeats(words, doc, tie)
            edges = [0, *(x for r in runs for x in (r["start"], r["end"])), len(words)]
            documents.append(at)
            sizes.append(len(words))
            removed.append(runs)
            kept.append(b" ".join(w for a, b in zip(edges[::2], edges[1::2]) for w in words[a:b]).decode())
        yield pa.RecordBatch.from_arrays(
            [part.column("rest").take(pa.array(documents, pa.int64())), pa.array(sizes, pa.int64()), pa.array(removed, spans), pa.array(kept, pa.string())],
            ["rest", "n_words", "removed", "kept"],
        )


def remove_phrases(docs: DataFrame, match: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every word that a ``match``-word window covers which also starts earlier in the corpus.

    Returns one row per input row: ``rest`` (a struct of the input's other
    columns), ``n_words``, ``removed`` (array of maximal ``start``, ``end`` word spans) and
    ``kept`` (the remaining words, one space between them). Words are separated by
    ASCII white space and compared as they are; windows never cross documents.

    A null or empty text has no words. Texts of any length are handled whole.
    Rows with a null id come last; different texts under one id are ordered by a
    hash; fully repeated rows count as one document and get the same result.
    An empty table gives an empty result.
    """
    rows = _keyed(docs, id_col, text_col)
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = F.lit(-(-size // BUCKET_BYTES) or 1)

    def bucket(doc: str, tie: str) -> Column:
        return F.pmod(F.xxhash64(doc, tie), buckets).alias("bucket")

    wanted = saved(recurring_passages(rows, match).select(bucket("doc", "tie"), *PLACE).distinct(), "phrase-places")
    texts = saved(_passage_texts(rows, wanted), "phrase-texts")
    nothing = F.lit(None).cast(rows.schema["rest"].dataType)
    passages = wanted.join(texts, PLACE).select(
        "bucket", F.lit(False).alias("is_document"), F.col("first_doc").alias("doc"), F.col("first_tie").alias("tie"),
        F.col("first_start").alias("start"), F.col("passage").alias("content"), nothing.alias("rest"),
    )
    documents = rows.select(
        bucket("doc", "tie"), F.lit(True).alias("is_document"), "doc", "tie",
        F.lit(0).alias("start"), F.col("text").cast("binary").alias("content"), "rest",
    )
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // PARTITION_BYTES)
    together = passages.union(documents).repartition(parts, "bucket").sortWithinPartitions("bucket", "is_document")
    span = T.StructType().add("start", T.LongType()).add("end", T.LongType())
    schema = (
        T.StructType().add("rest", rows.schema["rest"].dataType).add("n_words", T.LongType())
        .add("removed", T.ArrayType(span)).add("kept", T.StringType())
    )
    return together.mapInArrow(lambda batches: _locate(batches, match), schema)
