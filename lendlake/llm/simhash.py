"""Near-duplicate documents by SimHash fingerprints and a Gray-order index.

Fingerprints are linked when they differ in at most ``max_bits`` bits. The 64
bits are cut into blocks; two linked fingerprints agree on at least
``blocks - max_bits`` whole blocks, so shuffling every fingerprint once per such
combination of blocks brings each linked pair together. Under each shared
pattern the fingerprints are sorted by Gray rank and indexed hierarchically:
a node keeps the bits that all its members share, and a search adds up
differences from the root down, skipping or accepting whole nodes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.llm.common import packed, saved, text_slices
from lendlake.llm.graph import connected_components

SEED = 42
FANOUT = 16
GROUP_LIMIT = 1024
PAIR_LIMIT = 1 << 22


def text_fingerprint(text: bytes, shingle_words: int) -> int:
    """The SimHash of a text's word shingles; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(shingle_words, len(words)) - 1
    digest = xxhash.xxh64_digest
    hashes = b"".join(
        [digest(joined[a:b], SEED) for a, b in zip(starts[: len(words) - last].tolist(), ends[last:].tolist())]
    )
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
    majority = bits.sum(axis=0, dtype=np.int64) * 2 > len(bits)
    return int.from_bytes(np.packbits(majority).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``text_hash`` and ``fingerprint`` (the 64 bits as a signed long) of every row.

    A-Z are lower-cased and words split at ASCII white space. A text of fewer
    words than a shingle counts as one shingle; null and blank texts get 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            data, offsets = packed(part.column("text"))
            raw = data.tobytes()
            values = [text_fingerprint(raw[a:b], shingle_words) for a, b in zip(offsets[:-1], offsets[1:])]
            signed = np.array(values, np.uint64).view(np.int64)
            columns = [part.column("doc_id"), part.column("text_hash"), pa.array(signed)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_hash", "fingerprint"])

    text = F.col(text_col).cast("string")
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    return rows.mapInArrow(run, "doc_id long, text_hash long, fingerprint long")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def index_levels(group: np.ndarray, codes: np.ndarray) -> list[dict[str, np.ndarray]]:
    """Node levels over codes sorted by group and Gray rank, leaves first, up to one root a group."""
    at = np.arange(len(codes) + 1)
    levels = [{"group": group, "all": codes, "any": codes, "leaf": at, "child": at}]
    while True:
        below = levels[-1]
        owner = below["group"]
        firsts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
        if len(firsts) == len(owner):
            return levels
        place = np.arange(len(owner)) - np.repeat(firsts, np.diff(np.r_[firsts, len(owner)]))
        heads = np.flatnonzero(place % FANOUT == 0)
        child = np.r_[heads, len(owner)]
        levels.append({
            "group": owner[heads],
            "all": np.bitwise_and.reduceat(below["all"], heads),
            "any": np.bitwise_or.reduceat(below["any"], heads),
            "leaf": below["leaf"][child],
            "child": child,
        })


def index_links(group: np.ndarray, codes: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of positions that connect all codes of a group within ``max_bits`` of each other.

    Whole nodes within reach of a code are linked through their first leaf.
    """
    levels = index_levels(group, codes)
    query = np.arange(len(codes))
    node = np.searchsorted(levels[-1]["group"], group)
    left, right = [], []
    for level in levels[:0:-1]:
        shared = ~(level["all"] ^ level["any"])
        differ = np.bitwise_count((codes[query] ^ level["all"][node]) & shared[node])
        whole = differ + np.bitwise_count(~shared)[node] <= max_bits
        first = level["leaf"][node[whole]]
        left.append(query[whole])
        right.append(first)
        for n in np.unique(node[whole]):
            members = np.arange(level["leaf"][n], level["leaf"][n + 1])
            left.append(members)
            right.append(np.full(len(members), members[0]))
        deeper = (differ <= max_bits) & ~whole
        query, node = query[deeper], node[deeper]
        width = level["child"][node + 1] - level["child"][node]
        start = np.repeat(level["child"][node] - np.r_[0, np.cumsum(width)[:-1]], width) if len(node) else node
        query, node = np.repeat(query, width), start + np.arange(width.sum())
    near = (query < node) & (np.bitwise_count(codes[query] ^ codes[node]) <= max_bits)
    return np.concatenate([*left, query[near]]), np.concatenate([*right, node[near]])


def least_connected(left: np.ndarray, right: np.ndarray, n: int) -> np.ndarray:
    """For each of n positions the least position that the pairs connect it to."""
    label = np.arange(n)
    while len(left):
        least = np.minimum(label[left], label[right])
        before = label.copy()
        np.minimum.at(label, left, least)
        np.minimum.at(label, right, least)
        label = label[label]
        if np.array_equal(before, label):
            break
    return label


def _link_groups(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links within each run of equal keys; rows arrive sorted by key."""

    def links(keys: np.ndarray, codes: np.ndarray) -> pa.RecordBatch:
        group = np.cumsum(np.r_[0, np.any(keys[1:] != keys[:-1], axis=1)])
        order = np.lexsort((gray_rank(codes), group))
        codes = codes[order]
        sizes = np.bincount(group)
        work = np.cumsum(sizes.astype(np.int64) ** 2) // PAIR_LIMIT
        cuts = np.r_[0, np.flatnonzero(np.diff(work)) + 1, len(sizes)]
        edges = np.r_[0, np.cumsum(sizes)][cuts]
        a, b = [], []
        for lo, hi in zip(edges[:-1], edges[1:]):
            part = codes[lo:hi]
            root = least_connected(*index_links(group[lo:hi], part, max_bits), len(part))
            moved = root != np.arange(len(part))
            a.append(part[moved].view(np.int64))
            b.append(part[root[moved]].view(np.int64))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    held_keys, held_codes = np.zeros((0, 4), np.int64), np.zeros(0, np.uint64)
    for batch in batches:
        keys = np.stack([batch.column(i).to_numpy() for i in range(4)], axis=1)
        codes = batch.column(4).to_numpy().view(np.uint64)
        keys, codes = np.concatenate([held_keys, keys]), np.concatenate([held_codes, codes])
        if not len(keys):
            continue
        tail = len(keys) - int(np.argmax(np.any(keys[::-1] != keys[-1], axis=1)) or len(keys))
        if tail:
            yield links(keys[:tail], codes[:tail])
        held_keys, held_codes = keys[tail:], codes[tail:]
    if len(held_keys):
        yield links(held_keys, held_codes)


def fingerprint_links(codes: DataFrame, max_bits: int = 4, blocks: int = 6) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``fingerprint`` values within ``max_bits`` bits.

    ``blocks`` (more than ``max_bits``) sets how finely patterns are cut: more
    blocks mean more copies of each fingerprint but smaller groups. A pattern
    shared by more than GROUP_LIMIT fingerprints is cut into chunks, and each
    pair of chunks is searched as a group of its own, so no task holds it whole.
    """
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [((1 << edges[i + 1]) - 1) ^ ((1 << edges[i]) - 1) for i in range(blocks)]
    masks = [sum(chosen) for chosen in combinations(parts, blocks - max_bits)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keyed = codes.select("fingerprint").distinct().select(
        "fingerprint",
        F.explode(F.array(*[
            F.struct(F.lit(i).cast("long").alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("pattern"))
            for i, m in enumerate(signed)
        ])).alias("key"),
    ).select("fingerprint", "key.*")
    sizes = keyed.groupBy("mask", "pattern").agg(F.count("*").alias("n")).where("n > 1")
    home = F.pmod(F.xxhash64("fingerprint"), F.col("chunks"))
    placed = (
        keyed.join(sizes, ["mask", "pattern"])
        .withColumn("chunks", F.ceil(F.col("n") / GROUP_LIMIT))
        .withColumn("home", home)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)))
        .select("mask", "pattern", F.least("home", "other").alias("lo"), F.greatest("home", "other").alias("hi"), "fingerprint")
    )
    key = ["mask", "pattern", "lo", "hi"]
    return placed.repartition(*key).sortWithinPartitions(*key).mapInArrow(
        lambda batches: _link_groups(batches, max_bits), "a long, b long"
    )


def near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, blocks: int = 6, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document with its fingerprint and near-duplicate component.

    Returns ``doc_id``, ``text_hash``, ``fingerprint`` (long), ``component_id``
    (the smallest doc_id reachable over links, itself included) and
    ``component_root`` (the component's least fingerprint). Repeated rows give repeated results; a null
    id takes part but is never a component's smallest id, unless it has no other.
    """
    rows = saved(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    codes = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(fingerprint_links(codes, max_bits, blocks))
    member = codes.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("component_root")
    )
    named = member.groupBy("component_root").agg(F.min("first_id").alias("component_id"))
    classes = saved(member.join(named, "component_root").select("fingerprint", "component_root", "component_id"), "classes")
    return rows.join(classes, "fingerprint", "left").select(
        "doc_id", "text_hash", "fingerprint", "component_id", "component_root"
    )
