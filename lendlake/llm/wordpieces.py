"""Byte-pair encoding with word ends, merged by a segment tree, and its decoding.

For each word the ranks of its adjacent pairs are the leaves of a segment tree.
The root holds the least (rank, position), which is the next merge; joining the
pair changes three leaves, and each change runs up one path of the tree. The
words of a batch that are of like length share one array of trees, so a merge
step is a handful of array operations for all of them.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.llm.common import text_slices

#: Contractions, runs of letters, single digits, and runs of other characters.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
NONE = np.int64(1 << 62)
ID = np.dtype("<i4")
#: Encoded words that a task remembers before it starts afresh.
MEMORY = 200_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in vocabulary files."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


def read_vocabulary(spark: SparkSession, path: str) -> str:
    """The text of a tokenizer file, by any path that Spark can read or the driver can open."""
    if "://" in path:
        return spark.read.text(path, wholetext=True).first()[0]
    with open(path, encoding="utf-8") as file:
        return file.read()


class Vocabulary:
    """Token ids, merge ranks and special strings of a word-end BPE tokenizer file."""

    def __init__(self, text: str) -> None:
        spec = json.loads(text)
        ids = spec["model"]["vocab"]
        self.suffix = spec["model"]["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in (ids | self.special).items()}
        self.width = max(self.tokens) + 1
        symbols = byte_symbols()
        self.inner = np.array([ids[c] for c in symbols])
        self.last = np.array([ids[c + self.suffix] for c in symbols])
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        pairs = np.array([ids[a] * self.width + ids[b] for a, b in merges])
        order = np.argsort(pairs, kind="stable")
        self.pairs, self.ranks = pairs[order], order
        self.merged = np.array([ids[a + b] for a, b in merges])
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of ids, NONE if the pair never merges."""
        wanted = left * self.width + right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where((left >= 0) & (right >= 0) & (self.pairs[at] == wanted), self.ranks[at], NONE)


@lru_cache(maxsize=2)
def vocabulary(text: str) -> Vocabulary:
    return Vocabulary(text)


def merge_words(words: list[bytes], vocab: Vocabulary) -> list[bytes]:
    """Token ids of each word as packed 32-bit integers, all words at once; the longest sets the tree size."""
    count, longest = len(words), max(map(len, words))
    size = 1 << max(longest - 1, 1).bit_length()
    sizes = np.fromiter(map(len, words), np.int64, count)
    row = np.repeat(np.arange(count), sizes)
    column = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    data = np.frombuffer(b"".join(words), np.uint8)
    # One column more than symbols: -1 ends a word, and next and previous may point there.
    symbol = np.full((count, size + 2), -1)
    symbol[row, column] = vocab.inner[data]
    symbol[np.arange(count), sizes - 1] = vocab.last[data[np.cumsum(sizes) - 1]]
    following = np.tile(np.arange(1, size + 3), (count, 1))
    previous = np.tile(np.arange(-1, size + 1), (count, 1))
    tree = np.full((count, 2 * size), NONE)
    leaves = vocab.rank(symbol[:, :size], symbol[:, 1 : size + 1])
    tree[:, size:] = np.where(leaves < NONE, leaves * size + np.arange(size), NONE)
    for node in range(size - 1, 0, -1):
        tree[:, node] = np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1])

    def update(rows: np.ndarray, leaf: np.ndarray, value: np.ndarray) -> None:
        node = leaf + size
        tree[rows, node] = value
        while node[0] > 1:
            node = node >> 1
            tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])

    def rerank(rows: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        rank = vocab.rank(symbol[rows, left], symbol[rows, right])
        return np.where(rank < NONE, rank * size + left, NONE)

    rows = np.flatnonzero(tree[:, 1] < NONE)
    while len(rows):
        rank, at = np.divmod(tree[rows, 1], size)
        gone = following[rows, at]
        after = following[rows, gone]
        symbol[rows, at] = vocab.merged[rank]
        symbol[rows, gone] = -1
        following[rows, at] = after
        previous[rows, np.minimum(after, size + 1)] = at
        after = np.minimum(after, size + 1)
        update(rows, np.minimum(gone, size - 1), np.where(gone < size, NONE, tree[rows, 2 * size - 1]))
        update(rows, at, rerank(rows, at, after))
        before = previous[rows, at]
        some = before >= 0
        if some.any():
            update(rows[some], before[some], rerank(rows[some], before[some], at[some]))
        rows = rows[tree[rows, 1] < NONE]
    ids = symbol[symbol >= 0].astype(ID).tobytes()
    ends = np.cumsum((symbol >= 0).sum(axis=1)) * 4
    return [ids[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist())]


class Encoder:
    """Text to ids and back, remembering words it has merged."""

    def __init__(self, vocab: Vocabulary) -> None:
        self.vocab = vocab
        self.known: dict[str, bytes] = {}

    def words(self, text: str) -> list[str]:
        """Words of a text in order; special strings stay whole."""
        # Lower case goes character by character, so a final capital sigma is no exception.
        clean = lambda part: WORDS.findall(unicodedata.normalize("NFC", part).replace("Σ", "σ").lower())
        special = self.vocab.split_special
        if special is None or not special.search(text):
            return clean(text)
        return [w for part in special.split(text) for w in ([part] if part in self.vocab.special else clean(part))]

    def learn(self, words: set[str]) -> None:
        """Merge the words not seen yet, those of like length together."""
        if len(self.known) > MEMORY:
            self.known = {}
        by_size: dict[int, list[tuple[str, bytes]]] = {}
        for word in words - self.known.keys():
            if word in self.vocab.special:
                self.known[word] = np.array([self.vocab.special[word]], ID).tobytes()
            else:
                raw = word.encode()
                by_size.setdefault(len(raw).bit_length(), []).append((word, raw))
        for bits, group in by_size.items():
            step = max(1, (1 << 20) >> bits)
            for i in range(0, len(group), step):
                part = group[i : i + step]
                self.known.update(zip((w for w, _ in part), merge_words([raw for _, raw in part], self.vocab)))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        split = [self.words(text) for text in texts]
        self.learn({word for words in split for word in words})
        return [np.frombuffer(b"".join(map(self.known.__getitem__, words)), ID) for words in split]

    def decode(self, ids: np.ndarray) -> str:
        """Tokens as written in the vocabulary, with a space between them."""
        return " ".join(map(self.vocab.tokens.__getitem__, ids.tolist()))


def encode_texts(docs: DataFrame, tokenizer: str, text_col: str = "text") -> DataFrame:
    """Add ``ids`` (array of int) and ``decoded`` (text) to every row.

    ``tokenizer`` is the path of a tokenizer file. Null and empty texts have no
    ids. Columns already named ``ids`` or ``decoded`` are replaced.
    """
    source = docs.sparkSession.sparkContext.broadcast(read_vocabulary(docs.sparkSession, tokenizer))
    rest = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("ids", "decoded")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary(source.value))
        for part in text_slices(batches, limit=1 << 21):
            ids = encoder.encode([t or "" for t in part.column("text").to_pylist()])
            ends = np.cumsum([0, *map(len, ids)])
            columns = [
                part.column("rest"),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids))),
                pa.array([encoder.decode(x) for x in ids]),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["rest", "ids", "decoded"])

    rows = docs.select(F.struct(*rest).alias("rest"), F.col(f"`{text_col}`").cast("string").alias("text"))
    shape = rows.schema["rest"].dataType.simpleString()
    return rows.mapInArrow(run, f"rest {shape}, ids array<int>, decoded string").select("rest.*", "ids", "decoded")
