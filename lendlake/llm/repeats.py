"""Exact removal of long byte strings that already occur earlier in a corpus.

A byte goes when a ``match``-byte string covering it also starts earlier, in a
document with a smaller id or further up in the same document.

Every ``match``-byte window is filed under the least hash of its short grams, so
equal windows meet under one anchor wherever they stand. Neighbouring windows
with one anchor form a piece of text. Only anchors seen twice matter: equal
pieces are settled by a grouped minimum. The differing pieces of an anchor are
halved under longer anchors, and those that still differ go to shards, where a
suffix array built by induced sorting finds the windows that they share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.llm.common import packed, saved, text_slices
from lendlake.llm.suffixes import permuted_prefixes, suffix_array

GRAM = 32
SHARD_BYTES = 1 << 15
#: Text hashed at a time; its arrays fit in a core's cache.
SLICE_BYTES = 1 << 16
#: An anchor with more differing pieces than this is settled window by window.
PIECE_LIMIT = 2048
LAST_ID = (1 << 63) - 1
SPAN_SCHEMA = "doc long, tie long, start long, end long"


def gram_size(match: int) -> int:
    return max(min(GRAM, match), match - 254)


def gram_hashes(data: np.ndarray, gram: int) -> np.ndarray:
    """A hash of the ``gram`` bytes from each position on, by doubling the hashed width."""
    spread = np.uint64(0x9E3779B97F4A7C15)
    hashes = (data.astype(np.uint64) + np.uint64(1)) * spread
    width, total, covered = 1, None, 0
    while True:
        if gram & width:
            if total is None:
                total = hashes
            else:
                n = len(data) - covered - width + 1
                total = total[:n] * spread + hashes[covered : covered + n]
                total ^= total >> np.uint64(31)
            covered += width
        if covered == gram:
            return total * spread
        hashes = hashes[:-width] * spread + hashes[width:]
        hashes ^= hashes >> np.uint64(29)
        width *= 2


def anchor_runs(data: np.ndarray, offsets: np.ndarray, match: int) -> tuple[np.ndarray, ...]:
    """Runs of windows whose least gram is the same one: document, start in it, windows, its hash.

    The leftmost of equal grams counts, so no window occurs twice within a run.
    """
    last = offsets[1:] - match + 1
    long = last > offsets[:-1]
    if not long.any():
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    gram = gram_size(match)
    grams = gram_hashes(data, gram)
    anchors, span, wanted = grams, 1, match - gram + 1
    while span < wanted:
        step = min(span, wanted - span)
        anchors = np.minimum(anchors[:-step], anchors[step:])
        span += step
    moved = (anchors[1:] != anchors[:-1]) | (grams[: len(anchors) - 1] == anchors[:-1])
    start = np.unique(np.concatenate([np.flatnonzero(moved) + 1, offsets[:-1][long], last[long]]))
    end = np.append(start[1:], len(anchors))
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
        F.pmod(F.xxhash64(text), F.lit(1 << 23)).alias("tie"),
        text.alias("text"),
        F.struct(*rest).alias("rest"),
    )


def _place(tie, start, windows):
    """Tie, start and window count in one long that sorts like the three."""
    return (tie << 40) | (start << 8) | windows


def _span(doc: str = "doc", place: str = "place", match: int = 0) -> list:
    at = F.col(place)
    start = F.shiftright(at, 8).bitwiseAND(F.lit((1 << 32) - 1))
    return [
        F.col(doc).alias("doc"),
        F.shiftright(at, 40).alias("tie"),
        start.alias("start"),
        (start + at.bitwiseAND(F.lit(255)) + match - 1).alias("end"),
    ]


def _anchors(rows: DataFrame, match: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, limit=SLICE_BYTES):
            anchor = anchor_runs(*packed(part.column("text")), match)[3]
            yield pa.RecordBatch.from_arrays([pa.array(anchor)], ["anchor"])

    return rows.select("text").mapInArrow(run, "anchor long")


def _pieces(rows: DataFrame, match: int) -> DataFrame:
    """Every piece with its anchor, a digest of its bytes, and its place."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, limit=SLICE_BYTES):
            data, offsets = packed(part.column("text"))
            doc, start, windows, anchor = anchor_runs(data, offsets, match)
            raw, begin, digest = data.tobytes(), start + offsets[doc], xxhash.xxh3_64_intdigest
            ends = begin + windows + match - 1
            digests = np.array([digest(raw[a:b]) for a, b in zip(begin.tolist(), ends.tolist())], np.uint64)
            ids, ties = part.column("doc").to_numpy(), part.column("tie").to_numpy()
            columns = [anchor, digests.view(np.int64), ids[doc], _place(ties[doc], start, windows)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "digest", "doc", "place"])

    return rows.select("doc", "tie", "text").mapInArrow(run, "anchor long, digest long, doc long, place long")


def gram_positions(data: np.ndarray, begin: np.ndarray, anchor: np.ndarray, match: int) -> np.ndarray:
    """Where in ``data`` the gram stands that gave the piece starting at ``begin`` its anchor."""
    if not len(begin):
        return begin
    gram = gram_size(match)
    grams = gram_hashes(data, gram).view(np.int64)
    reach = begin[:, None] + np.arange(match - gram + 1)
    return begin + np.argmax(grams[reach] == anchor[:, None], axis=1)


def _cut(asked: DataFrame, match: int) -> DataFrame:
    """Halves of the asked pieces under longer anchors; single windows where an anchor is crowded.

    A window reaches further to the right or to the left of its anchor's gram.
    The gram with half of the remaining bytes on that side becomes its anchor.
    A single window is its own anchor: it has no differing pieces, so its bytes are left out.
    """
    gram = gram_size(match)
    side = (match - gram) // 2
    digest = xxhash.xxh3_64_intdigest

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, limit=SLICE_BYTES):
            data, offsets = packed(part.column("text"))
            raw = data.tobytes()
            asks = part.column("asks")
            row = np.repeat(np.arange(len(asks)), np.diff(asks.offsets.to_numpy()))
            place, anchor, crowded = (f.to_numpy(zero_copy_only=False) for f in asks.flatten().flatten())
            begin = ((place >> 8) & ((1 << 32) - 1)) + offsets[row]
            end = begin + (place & 255)
            at = gram_positions(data, begin, anchor, match)
            middle = np.clip(at - side, begin, end)
            n = np.where(crowded, end - begin, 0)
            single = np.repeat(begin, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            halves = [
                (begin, middle, at - side, at + gram, ~crowded & (middle > begin)),
                (middle, end, at, at + gram + side, ~crowded & (end > middle)),
            ]
            start = np.concatenate([*(h[0][h[4]] for h in halves), single])
            stop = np.concatenate([*(h[1][h[4]] for h in halves), single + 1])
            core = np.concatenate([*(h[2][h[4]] for h in halves), single])
            core_end = np.concatenate([*(h[3][h[4]] for h in halves), single + match])
            owner = np.concatenate([*(row[h[4]] for h in halves), np.repeat(row, n)])
            left = np.arange(len(start)) < halves[0][4].sum()
            texts = [raw[a:b] for a, b in zip(start.tolist(), (stop + match - 1).tolist())]
            anchors = [digest(raw[a:b], s) for a, b, s in zip(core.tolist(), core_end.tolist(), left.tolist())]
            columns = [
                np.array(anchors, np.uint64).view(np.int64),
                np.array([digest(t, 2) for t in texts], np.uint64).view(np.int64),
                part.column("doc").to_numpy()[owner],
                _place(part.column("tie").to_numpy()[owner], start - offsets[owner], stop - start),
            ]
            texts[len(texts) - len(single) :] = [None] * len(single)
            yield pa.RecordBatch.from_arrays(
                [*map(pa.array, columns), pa.array(texts, pa.binary())], ["anchor", "digest", "doc", "place", "piece"]
            )

    return asked.mapInArrow(run, "anchor long, digest long, doc long, place long, piece binary")


def trim_pieces(pieces: list[bytes], match: int) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Pieces cut to their first and last window whose hash occurs twice; their rows, and the bytes cut in front.

    A window that occurs twice always stays. The hash decides nothing else.
    """
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    begin = np.cumsum(sizes) - sizes
    hashes = gram_hashes(np.frombuffer(b"".join(pieces), np.uint8), match)
    owner = np.repeat(np.arange(len(pieces)), sizes - match + 1)
    before = np.cumsum(sizes - match + 1) - (sizes - match + 1)
    offset = np.arange(len(owner)) - before[owner]
    hashes = hashes[begin[owner] + offset]
    order = np.argsort(hashes)
    equal = hashes[order[1:]] == hashes[order[:-1]]
    twice = np.zeros(len(hashes), bool)
    twice[order[1:][equal]] = twice[order[:-1][equal]] = True
    found = np.flatnonzero(twice)
    rows, first = np.unique(owner[found], return_index=True)
    last = np.append(first[1:], len(found))[: len(first)] - 1
    start, stop = offset[found[first]], offset[found[last]] + match
    return [pieces[r][a:b] for r, a, b in zip(rows.tolist(), start.tolist(), stop.tolist())], rows, start


def shared_windows(pieces: list[bytes], doc: np.ndarray, place: np.ndarray, match: int) -> tuple[np.ndarray, ...]:
    """Spans of the windows in ``pieces`` that also start at an earlier place among them."""
    pieces, rows, cut = trim_pieces(pieces, match)
    if not pieces:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    doc, place = doc[rows], place[rows]
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    text = b"\0".join(pieces) + b"\0"
    begin = np.cumsum(sizes + 1) - sizes - 1
    symbols = np.frombuffer(text, np.uint8).astype(np.int64) + 2
    symbols[begin + sizes] = 1
    symbols[-1] = 0
    order = suffix_array(symbols)
    owner = np.repeat(np.arange(len(pieces)), sizes + 1)
    offset = np.arange(len(text)) - begin[owner]
    full = offset <= sizes[owner] - match
    tie, start = place >> 40, ((place >> 8) & ((1 << 32) - 1)) + cut
    shared = permuted_prefixes(text, order, match)
    order = order[full[order]]
    at = start[owner[order]] + offset[order]
    age = np.empty(len(order), np.int64)
    age[np.lexsort((at, tie[owner[order]], doc[owner[order]]))] = np.arange(len(order))
    heads = np.flatnonzero(np.r_[True, shared[order[1:]] < match])
    oldest = np.repeat(np.minimum.reduceat(age, heads), np.diff(np.r_[heads, len(order)]))
    later = np.sort(order[age != oldest])
    first = np.flatnonzero(np.r_[True, np.diff(later) > 1]) if len(later) else later
    final = np.r_[first[1:] - 1, len(later) - 1] if len(later) else later
    owners = owner[later[first]]
    return doc[owners], tie[owners], start[owners] + offset[later[first]], start[owners] + offset[later[final]] + match


def _shard_spans(batches: Iterator[pa.RecordBatch], match: int) -> Iterator[pa.RecordBatch]:
    """Suffix-array matches over shards of whole anchors; rows arrive sorted by anchor."""

    def spans(table: pa.Table) -> pa.RecordBatch:
        found = shared_windows(
            table.column("piece").to_pylist(), table.column("doc").to_numpy(), table.column("place").to_numpy(), match
        )
        return pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["doc", "tie", "start", "end"])

    held: pa.Table | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        held = pa.concat_tables([*([held] if held is not None else []), pa.Table.from_batches([batch])])
        while held.nbytes >= SHARD_BYTES:
            anchor = held.column("anchor").to_numpy()
            changes = np.flatnonzero(anchor[1:] != anchor[:-1]) + 1
            if not len(changes):
                break
            wanted = held.num_rows * SHARD_BYTES // held.nbytes
            cut = int(changes[min(np.searchsorted(changes, wanted), len(changes) - 1)])
            yield spans(held.slice(0, cut))
            held = held.slice(cut)
    if held is not None:
        yield spans(held)


def _first_places(pieces: DataFrame) -> DataFrame:
    """Each different piece of an anchor with its first place and its number of copies."""
    return pieces.groupBy("anchor", "digest").agg(F.min(F.struct("doc", "place")).alias("first"), F.count("*").alias("n"))


def _later(rows: DataFrame, first: DataFrame, match: int) -> DataFrame:
    """Spans of the rows whose anchor and digest also stand at an earlier place."""
    joined = rows.join(first.where("n > 1"), ["anchor", "digest"])
    return joined.where(F.struct("doc", "place") > F.col("first")).select(*_span(match=match))


def _differing(first: DataFrame) -> DataFrame:
    """The anchors that have pieces with different bytes, and how many."""
    return first.groupBy("anchor").agg(F.count("*").alias("pieces")).where("pieces > 1")


def repeated_spans(rows: DataFrame, match: int) -> DataFrame:
    """Byte spans ``start`` to ``end`` of each document (doc, tie) that occur earlier; they may overlap."""
    # Saved, so that the joins can split an anchor that holds many rows.
    repeated = saved(
        _anchors(rows, match).groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"),
        "repeated-anchors",
    )
    pieces = saved(_pieces(rows, match).join(repeated, "anchor", "left_semi"), "repeated-pieces")
    first = saved(_first_places(pieces), "first-pieces")
    asks = (
        first.join(_differing(first), "anchor")
        .select("first.*", "anchor", (F.col("pieces") > PIECE_LIMIT).alias("crowded"))
        .groupBy("doc", F.shiftright("place", 40).alias("tie"))
        .agg(F.collect_list(F.struct("place", "anchor", "crowded")).alias("asks"))
    )
    halves = saved(_cut(rows.select("doc", "tie", "text").join(asks, ["doc", "tie"]), match), "differing-pieces")
    first_halves = saved(_first_places(halves), "first-halves")
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards = (
        halves.where("piece is not null").join(_differing(first_halves), "anchor", "left_semi")
        .groupBy("anchor", "digest").agg(F.min(F.struct("doc", "place", "piece")).alias("first"))
        .select("anchor", "first.*")
        .repartition(parts, "anchor").sortWithinPartitions("anchor")
        .mapInArrow(lambda batches: _shard_spans(batches, match), SPAN_SCHEMA)
    )
    return _later(pieces, first, match).union(_later(halves, first_halves, match)).union(shards)


def remove_repeats(
    docs: DataFrame, match: int = 100, id_col: str = "doc_id", text_col: str = "text", as_text: bool = False
) -> DataFrame:
    """Cut every byte that a ``match``-byte string covers which also starts earlier in the corpus.

    Returns one row per input row: ``rest`` (a struct of the input's other
    columns), ``removed`` (array of maximal ``start``, ``end`` byte spans) and
    ``kept`` (the remaining UTF-8 bytes, which may end inside a character; with
    ``as_text`` a string without the characters that a cut went through).
    A null text is empty. Rows with a null id come last; different texts under
    one id are ordered by a hash; fully repeated rows count as one document and
    get the same result. Matches never cross documents.
    """
    rows = _keyed(docs, id_col, text_col)
    spans = saved(
        repeated_spans(rows, match).distinct().groupBy("doc", "tie")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")),
        "repeated-spans",
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shape = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for part in text_slices(batches):
            data, offsets = packed(part.column("text"))
            raw = data.tobytes()
            removed, kept = [], []
            for begin, stop, found in zip(offsets.tolist(), offsets[1:].tolist(), part.column("spans").to_pylist()):
                merged: list[dict[str, int]] = []
                for span in found or []:
                    if merged and span["start"] <= merged[-1]["end"]:
                        merged[-1]["end"] = max(merged[-1]["end"], span["end"])
                    else:
                        merged.append(span)
                edges = [0, *(x for s in merged for x in (s["start"], s["end"])), stop - begin]
                parts = [raw[begin + a : begin + b] for a, b in zip(edges[::2], edges[1::2])]
                # Part by part, so the bytes of two cut characters don't join into another one.
                kept.append("".join(p.decode("utf-8", "ignore") for p in parts) if as_text else b"".join(parts))
                removed.append(merged)
            yield pa.RecordBatch.from_arrays(
                [part.column("rest"), pa.array(removed, shape), pa.array(kept, pa.string() if as_text else pa.binary())], ["rest", "removed", "kept"]
            )

    joined = rows.join(spans, ["doc", "tie"], "left").select("rest", "text", "spans")
    rest = joined.schema["rest"].dataType.simpleString()
    return joined.mapInArrow(run, f"rest {rest}, removed array<struct<start:long,end:long>>, kept {'string' if as_text else 'binary'}")
