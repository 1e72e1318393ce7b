"""Greedy word-piece token counts by a linear longest-match automaton.

The vocabulary is a trie over byte symbols, with word ends as one more symbol.
Where no edge goes on, a failure link leads to the node for what is left after
the longest match is taken, and stores how many tokens were taken on the way.
One pass over a word's bytes thus gives its token count, and no piece is built.
The words of a batch step through the automaton together, one byte at a time.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.llm.common import text_slices
from lendlake.llm.wordpieces import WORDS, Vocabulary, byte_symbols, read_vocabulary, vocabulary

END = 256
#: Counted words that a task remembers before it starts afresh.
MEMORY = 500_000


class Automaton:
    """Transitions ``next[state, symbol]`` and the tokens ``taken`` by each."""

    def __init__(self, tokens: list[tuple[int, ...]]) -> None:
        edges: list[dict[int, int]] = [{}]
        final = [False]
        for token in tokens:
            node = 0
            for symbol in token:
                if symbol not in edges[node]:
                    edges[node][symbol] = len(edges)
                    edges.append({})
                    final.append(False)
                node = edges[node][symbol]
            final[node] = True
        link, popped = [-1] * len(edges), [0] * len(edges)
        queue = deque([0])
        while queue:
            node = queue.popleft()
            for symbol, child in edges[node].items():
                if final[child]:
                    link[child], popped[child] = 0, int(child != edges[0].get(END))
                else:
                    at, count = link[node], popped[node]
                    while at >= 0 and symbol not in edges[at]:
                        count += popped[at]
                        at = link[at]
                    if at >= 0:
                        link[child], popped[child] = edges[at][symbol], count
                queue.append(child)
        self.next = np.full((len(edges), END + 1), -1, np.int32)
        self.taken = np.zeros((len(edges), END + 1), np.int8)
        for node in self._by_depth(edges):
            if link[node] >= 0:
                self.next[node] = self.next[link[node]]
                self.taken[node] = self.taken[link[node]] + popped[node]
            for symbol, child in edges[node].items():
                self.next[node, symbol] = child
                self.taken[node, symbol] = 0
        self.popped = np.array(popped)

    @staticmethod
    def _by_depth(edges: list[dict[int, int]]) -> Iterator[int]:
        queue = deque([0])
        while queue:
            node = queue.popleft()
            yield node
            queue.extend(edges[node].values())

    def count(self, words: list[bytes]) -> np.ndarray:
        """Tokens of each word; every single byte must be a token."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(-sizes, kind="stable")
        data = np.frombuffer(b"".join(words), np.uint8)
        start = (np.cumsum(sizes) - sizes)[order]
        left = sizes[order]
        state, total = np.zeros(len(words), np.int32), np.zeros(len(words), np.int64)
        for step in range(int(left[0]) + 1):
            alive = np.searchsorted(-left, -step, "right")
            inside = np.searchsorted(-left, -step, "left")
            symbol = np.full(alive, END)
            symbol[:inside] = data[start[:inside] + step]
            total[:alive] += self.taken[state[:alive], symbol]
            state[:alive] = self.next[state[:alive], symbol]
        result = np.empty(len(words), np.int64)
        result[order] = total + self.popped[state]
        return result


@lru_cache(maxsize=2)
def automaton(source: str) -> Automaton:
    return Automaton(vocabulary_symbols(vocabulary(source)))


def vocabulary_symbols(vocab: Vocabulary) -> list[tuple[int, ...]]:
    """Each token as its bytes, and END where it closes a word; END alone adds no token."""
    value = {c: b for b, c in enumerate(byte_symbols())}
    found = [(END,)]
    for token in vocab.tokens.values():
        if token not in vocab.special:
            closes = token.endswith(vocab.suffix)
            body = token.removesuffix(vocab.suffix) if closes else token
            found.append((*(value[c] for c in body), *([END] if closes else [])))
    return found


def count_tokens(docs: DataFrame, tokenizer: str, text_col: str = "text") -> DataFrame:
    """Add ``n_words`` and ``n_tokens`` (long) to every row, replacing columns of these names.

    Texts are lower-cased and split into letter runs, digits and runs of other
    characters; each word is cut greedily into the longest vocabulary entries
    from the left. Null and empty texts count 0.
    """
    source = docs.sparkSession.sparkContext.broadcast(read_vocabulary(docs.sparkSession, tokenizer))
    rest = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("n_words", "n_tokens")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine, known = automaton(source.value), {}
        for part in text_slices(batches, limit=1 << 21):
            split = [WORDS.findall((t or "").lower()) for t in part.column("text").to_pylist()]
            if len(known) > MEMORY:
                known = {}
            new = list({w for words in split for w in words} - known.keys())
            if new:
                known.update(zip(new, machine.count([w.encode() for w in new]).tolist()))
            counts = [sum(map(known.__getitem__, words)) for words in split]
            columns = [part.column("rest"), pa.array([len(w) for w in split], pa.int64()), pa.array(counts, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["rest", "n_words", "n_tokens"])

    rows = docs.select(F.struct(*rest).alias("rest"), F.col(f"`{text_col}`").cast("string").alias("text"))
    shape = rows.schema["rest"].dataType.simpleString()
    return rows.mapInArrow(run, f"rest {shape}, n_words long, n_tokens long").select("rest.*", "n_words", "n_tokens")
