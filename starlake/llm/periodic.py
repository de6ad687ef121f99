"""Periodic runs in texts: stretches of words that repeat themselves three times or more.

A run with period q matches itself q words further on. At each scale, a power of two, the text is cut
into blocks, and the squared differences between a block and every place of the window after it are
summed by convolution. A sum of zero is an equal block, so its distance is a possible period. Every run
holds such a block at the scale of its period. Chains of equal blocks are extended word by word to both
sides, which gives the whole run.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlake.llm.words import blocks, mixed, powers, words_in

#: Fewest words of a run, and fewest periods.
LEAST_WORDS, LEAST_PERIODS = 24, 3
#: Words of the smallest block. A run of LEAST_WORDS with a shorter period still holds one and its copy.
BLOCK = 8
#: The number transforms work modulo PRIME = 15 * 2 ** 27 + 1, of which ROOT is a primitive root.
PRIME, ROOT = 2013265921, 31
#: Numbers transformed at once; bounds the memory, apart from blocks that are longer themselves.
AT_ONCE = 1 << 19

_P = np.uint64(PRIME)


@lru_cache(maxsize=None)
def _twiddles(size: int, inverse: bool) -> np.ndarray:
    """The first ``size / 2`` powers of a root of unity of order ``size``, or of its inverse."""
    root = pow(ROOT, (PRIME - 1) // size * (-1 if inverse else 1), PRIME)
    out = np.ones(1, np.uint64)
    while len(out) < size // 2:
        out = np.concatenate([out, out * np.uint64(pow(root, len(out), PRIME)) % _P])
    return out


def transform(a: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of each row, in bit-reversed order."""
    size = a.shape[1]
    half = size // 2
    while half:
        pair = a.reshape(-1, 2, half)
        u, v = pair[:, 0], pair[:, 1]
        a = np.stack([(u + v) % _P, (u + (_P - v)) * _twiddles(2 * half, False) % _P], 1)
        half //= 2
    return a.reshape(-1, size)


def restore(a: np.ndarray) -> np.ndarray:
    """The rows of which ``a`` holds the transforms."""
    size, half = a.shape[1], 1
    while half < size:
        pair = a.reshape(-1, 2, half)
        u, v = pair[:, 0], pair[:, 1] * _twiddles(2 * half, True) % _P
        a = np.stack([(u + v) % _P, (u + (_P - v)) % _P], 1)
        half *= 2
    return a.reshape(-1, size) * np.uint64(pow(size, -1, PRIME)) % _P


def mismatch(words: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Sums of squared differences, modulo PRIME, of each block with the text 0 .. 2 * size - 1 words further on."""
    window = words[starts[:, None] + np.arange(3 * size)]
    block = window[:, :size]
    square = np.cumsum(np.pad(window * window % _P, ((0, 0), (1, 0))), axis=1)
    ahead = square[:, size : 3 * size] - square[:, : 2 * size]
    pad = lambda a: np.pad(a, ((0, 0), (0, 4 * size - a.shape[1])))
    product = restore(transform(pad(block[:, ::-1])) * transform(pad(window)) % _P)[:, size - 1 : 3 * size - 1]
    return (ahead + square[:, size : size + 1] + np.uint64(2) * (_P - product)) % _P


class _Stretches:
    """Compares stretches of words by hash."""

    def __init__(self, words: np.ndarray):
        up, self.down = powers(len(words) + 1)
        self.sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(mixed(words + np.uint64(1)) * up[: len(words)], out=self.sums[1:])

    def equal(self, a: np.ndarray, b: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        value = lambda at: (self.sums[at + size] - self.sums[at]) * self.down[at]
        return value(a) == value(b)

    def reach(self, a: np.ndarray, b: np.ndarray, most: np.ndarray, side: int) -> np.ndarray:
        """Words up to ``most`` that are equal from a and b on (side 1), or before them (side -1)."""
        low, high = np.zeros_like(a), most.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            back = middle if side < 0 else 0
            same = self.equal(a - back, b - back, middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low


def _seeds(words: np.ndarray, size: int, gap: np.ndarray, text: _Stretches) -> tuple[np.ndarray, np.ndarray]:
    """Blocks of ``size`` words that recur at a distance that belongs to this scale: (starts, distances)."""
    n = len(words) // size
    # Each word of such a block recurs within the window, so other blocks need no convolution.
    starts = np.flatnonzero(gap[: n * size].reshape(n, size).max(1) < 2 * size) * size
    padded = np.concatenate([words, np.full(3 * size, len(words), np.uint64)])  # equal to no word
    found = [(np.zeros(0, np.int64),) * 2]
    step = max(1, AT_ONCE // (4 * size))
    for i in range(0, len(starts), step):
        some = starts[i : i + step]
        block, distance = np.nonzero(mismatch(padded, some, size) == 0)
        fits = (distance >= (1 if size == BLOCK else size)) & (some[block] + distance + size <= len(words))
        found.append((some[block[fits]], distance[fits]))
    start, distance = (np.concatenate(x) for x in zip(*found))
    same = text.equal(start, start + distance, size)
    return start[same], distance[same]


def runs_in(words: np.ndarray, exact: bool = False) -> np.ndarray:
    """All runs in a sequence of words given as numbers: rows of start, length and period, by start, then period.

    A run has at least LEAST_WORDS words and LEAST_PERIODS of its smallest period, and no word next to
    it continues it. ``exact`` extends by comparing words where hashes are found to mislead.
    """
    if len(words) < LEAST_WORDS:
        return np.zeros((0, 3), np.int64)
    words = np.unique(words, return_inverse=True)[1].astype(np.uint64)
    n, order = len(words), np.argsort(words, kind="stable")
    gap = np.full(n, n)
    again = words[order[1:]] == words[order[:-1]]
    gap[order[:-1][again]] = (order[1:] - order[:-1])[again]
    text, found, size = _Stretches(words), [np.zeros((0, 3), np.int64)], BLOCK
    while size == BLOCK or LEAST_PERIODS * size <= n:
        start, distance = _seeds(words, size, gap, text)
        by = np.lexsort([start, distance])
        start, distance = start[by], distance[by]
        first = np.ones(len(start), bool)  # of a chain of blocks next to each other
        first[1:] = (distance[1:] != distance[:-1]) | (start[1:] != start[:-1] + size)
        last = np.append(first[1:], True)[: len(first)]
        begin, end, period = start[first], start[last] + size, distance[first]
        if exact:
            for b, p in zip(begin.tolist(), period.tolist()):
                breaks = np.concatenate([[-1], np.flatnonzero(words[:-p] != words[p:]), [n - p]])
                i = np.searchsorted(breaks, b, "right")
                found.append(np.array([[breaks[i - 1] + 1, breaks[min(i, len(breaks) - 1)] - breaks[i - 1] - 1 + p, p]]))
        else:
            begin = begin - text.reach(begin, begin + period, np.minimum(begin, size), -1)
            end = end + text.reach(end, end + period, np.minimum(n - period - end, size), 1)
            found.append(np.stack([begin, end - begin + period, period], 1))
        size *= 2
    runs = np.concatenate(found)
    runs = runs[runs[:, 1] >= np.maximum(LEAST_WORDS, LEAST_PERIODS * runs[:, 2])]
    runs = runs[np.lexsort([runs[:, 2], runs[:, 1], runs[:, 0]])]
    least = np.ones(len(runs), bool)  # the same stretch also has all multiples of its period
    least[1:] = (runs[1:, :2] != runs[:-1, :2]).any(1)
    runs = runs[least]
    if not exact and not all(np.array_equal(words[s : s + l - p], words[s + p : s + l]) for s, l, p in runs.tolist()):
        return runs_in(words, exact=True)
    return runs[np.lexsort([runs[:, 2], runs[:, 0]])]


def _found(texts: list[bytes]) -> Iterator[tuple[int, list[tuple[int, int, int]], bytes]]:
    """Number of words, runs, and the words left without repetitions, of each text."""
    for a, b in blocks(texts):
        words = words_in(texts[a:b])
        # One sequence of all texts, with a word of its own kind after each, which no run can cross.
        place = np.arange(len(words.of)) + words.of
        ids = np.unique(words.hash, return_inverse=True)[1].astype(np.uint64)
        sequence = np.arange(len(ids) + b - a, dtype=np.uint64) + np.uint64(len(ids))
        sequence[place] = ids
        begins = np.searchsorted(words.of, np.arange(b - a + 1))
        runs = runs_in(sequence)
        of = np.searchsorted(begins[1:] + np.arange(b - a), runs[:, 0], "right")
        cut = np.zeros(len(sequence) + 1, np.int64)
        np.add.at(cut, runs[:, 0] + runs[:, 2], 1)
        np.add.at(cut, runs[:, 0] + runs[:, 1], -1)
        stays = np.cumsum(cut)[place] == 0
        data = words.data.tobytes()
        per_text = np.searchsorted(of, np.arange(b - a + 1))
        for i in range(b - a):
            own, first, last = runs[per_text[i] : per_text[i + 1]], begins[i], begins[i + 1]
            keep = np.flatnonzero(stays[first:last]) + first
            left = b" ".join([data[s:e] for s, e in zip(words.start[keep].tolist(), words.end[keep].tolist())])
            yield int(last - first), [(int(s - first - i), int(l), int(p)) for s, l, p in own], left


def periodic_runs(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The periodic runs of every text: id, n_words, runs and collapsed.

    ``runs`` holds start, length and period in words, by start and then period. ``collapsed`` is the text's
    words, joined by spaces, without those that a run holds after its first period. Null and empty texts
    have no words and no runs. Rows are judged one by one, so repeated ids and texts change nothing.
    """

    @F.pandas_udf("n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed binary")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for column in batches:
            yield pd.DataFrame(list(_found(list(column))), columns=["n_words", "runs", "collapsed"])

    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    found = docs.select(F.col(id_col), find.asNondeterministic()(text).alias("_found"))
    return found.select(id_col, "_found.n_words", "_found.runs", F.col("_found.collapsed").cast("string").alias("collapsed"))
