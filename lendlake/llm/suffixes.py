"""Suffix arrays by induced sorting, and capped common prefixes in text order."""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes of ``symbols`` in sorted order.

    ``symbols`` are non-negative integers; the last is 0 and occurs nowhere else.
    """
    n = len(symbols)
    if n == 1:
        return np.zeros(1, np.int64)
    smaller = _smaller_than_next(symbols)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    ends = np.cumsum(np.bincount(symbols))
    induced = _induce(symbols, smaller, leftmost, ends)
    is_leftmost = np.zeros(n, bool)
    is_leftmost[leftmost] = True
    by_substring = induced[is_leftmost[induced]]
    names, count = _name_substrings(symbols, leftmost, by_substring)
    if count == len(leftmost):
        return _induce(symbols, smaller, by_substring, ends)
    return _induce(symbols, smaller, leftmost[suffix_array(names)], ends)


def _smaller_than_next(symbols: np.ndarray) -> np.ndarray:
    """Whether each suffix sorts before the one that starts a symbol later."""
    step = np.diff(symbols)
    decided = np.where(step != 0, np.arange(len(step)), len(step))
    decided = np.minimum.accumulate(decided[::-1])[::-1]
    return np.append(step[decided] > 0, True)


def _induce(symbols: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sort all suffixes from the order of the leftmost-smaller ones, in two sweeps."""
    n = len(symbols)
    order = [-1] * n
    tail = ends.tolist()
    for at, symbol in zip(leftmost[::-1].tolist(), symbols[leftmost[::-1]].tolist()):
        tail[symbol] -= 1
        order[tail[symbol]] = at
    # The symbol before each position if its suffix falls (or rises), else -1; empty places read the last entry.
    before = np.full(n + 1, -1)
    before[1:n] = np.where(smaller[:-1], -1, symbols[:-1])
    falls = before.tolist()
    before[1:n] = np.where(smaller[:-1], symbols[:-1], -1)
    rises = before.tolist()
    head = [0, *ends[:-1].tolist()]
    for at in order:
        symbol = falls[at]
        if symbol >= 0:
            order[head[symbol]] = at - 1
            head[symbol] += 1
    tail = ends.tolist()
    for i in range(n - 1, -1, -1):
        at = order[i]
        symbol = rises[at]
        if symbol >= 0:
            tail[symbol] -= 1
            order[tail[symbol]] = at - 1
    return np.array(order)


def _name_substrings(symbols: np.ndarray, leftmost: np.ndarray, by_substring: np.ndarray) -> tuple[np.ndarray, int]:
    """Number the substrings between leftmost-smaller positions in sorted order, equal ones alike."""
    raw = symbols.astype(np.int32).tobytes()
    stop = np.zeros(len(symbols), np.int64)
    stop[leftmost] = np.append(leftmost[1:] + 1, len(symbols))
    names = np.zeros(len(symbols), np.int64)
    pieces = [raw[4 * a : 4 * b] for a, b in zip(by_substring.tolist(), stop[by_substring].tolist())]
    changed = np.fromiter((a != b for a, b in zip(pieces, pieces[1:])), bool, len(pieces) - 1)
    numbers = np.append(0, np.cumsum(changed))
    names[by_substring] = numbers
    return names[leftmost], int(numbers[-1]) + 1


def permuted_prefixes(text: bytes, order: np.ndarray, cap: int) -> np.ndarray:
    """For each position, the prefix shared with the suffix sorted just before it, in text order.

    Lengths are capped at ``cap``. ``text`` is padded here, so positions near
    its end may count padding; callers drop positions with less than ``cap`` left.
    """
    n = len(order)
    previous = np.full(n, -1)
    previous[order[1:]] = order[:-1]
    padded = text + bytes(cap + 8)
    words = np.ndarray((len(padded) - 7,), "<u8", padded, strides=(1,))
    shared = np.zeros(n, np.int64)
    active = np.flatnonzero(previous >= 0)
    while len(active):
        length = shared[active]
        differ = words[active + length] ^ words[previous[active] + length]
        lowest = differ & (~differ + np.uint64(1))
        equal = np.where(differ == 0, 8, np.bitwise_count(lowest - np.uint64(1)) // 8)
        shared[active] = np.minimum(length + equal, cap)
        active = active[(equal == 8) & (length + 8 < cap)]
    return shared
