"""Per-word work on whole texts inside Python tasks.

Texts arrive as UTF-8 bytes and are cut into words at ASCII white space. Most words recur, so what an
operator needs of a word is computed once and then looked up, for many texts at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

#: Bytes of text that the array functions handle at once; bounds their memory.
BLOCK_BYTES = 1 << 17


_random = np.random.default_rng(7)
_BYTE = _random.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_PLACE = _random.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def _powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2 ** 64."""
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_tables: dict[str, np.ndarray] = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, at least ``n`` of each."""
    if len(_tables.get("up", ())) < n:
        size = max(n, BLOCK_BYTES + (1 << 16))
        _tables["up"], _tables["down"] = _powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size)
    return _tables["up"], _tables["down"]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Sums from which the hash of any stretch follows: (sums[end] - sums[start]) * down[start]."""
    up, _ = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * up[: len(data)], out=sums[1:])
    return sums


def blocks(texts: Sequence[bytes]):
    """Runs ``(first, last)`` of texts with about BLOCK_BYTES bytes together, at least one text each."""
    first = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > BLOCK_BYTES:
            yield first, i
            first, size = i, 0
        size += len(text) + 1
    if first < len(texts):
        yield first, len(texts)


class Words(NamedTuple):
    """The words of some texts: their bytes are ``data[start:end]``; ``of`` is the number of the text."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    of: np.ndarray
    hash: np.ndarray


def words_in(texts: Sequence[bytes]) -> Words:
    """All words of ``texts`` in order, each with a 64-bit hash. Texts follow each other after a space."""
    data = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
    space = _SPACE[data]
    edge = np.flatnonzero(space[1:] != space[:-1]) + 1
    start, end = edge[::2], edge[1::2]
    sums, (_, down) = prefix_sums(data), powers(len(data) + 1)
    begins = np.cumsum([1, *(len(t) + 1 for t in texts)])
    return Words(data, start, end, np.searchsorted(begins, start, "right") - 1, mixed((sums[end] - sums[start]) * down[start]))


class WordValues:
    """A row of numbers for each word, computed when a word is first seen.

    An open hash table over arrays, so that a whole block of words is looked up at once. Keeps up to
    ``limit`` words and then starts afresh, which ``forget`` may follow.
    """

    def __init__(self, compute: Callable[[bytes], object], width: int, dtype: type, limit: int = 1 << 20, forget: Callable[[], None] = lambda: None):
        self.compute, self.limit, self.forget = compute, limit, forget
        self.shift = np.uint64(64 - (2 * limit - 1).bit_length())
        self.slots = np.full(1 << (64 - int(self.shift)), -1, np.int32)
        self.hashes, self.values, self.size = np.zeros(limit, np.uint64), np.zeros((limit, width), dtype), 0

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """The numbers of words, -1 for unknown ones."""
        at = (hashes >> self.shift).astype(np.int64)
        number = self.slots[at]
        open_ = np.flatnonzero((number >= 0) & (self.hashes[number] != hashes))
        while len(open_):
            at[open_] = (at[open_] + 1) & (len(self.slots) - 1)
            found = self.slots[at[open_]]
            number[open_] = found
            open_ = open_[(found >= 0) & (self.hashes[found] != hashes[open_])]
        return number

    def _add(self, hashes: np.ndarray) -> None:
        """Number new, different hashes from ``size`` on."""
        number = np.arange(self.size, self.size + len(hashes), dtype=np.int32)
        self.hashes[number] = hashes
        at = (hashes >> self.shift).astype(np.int64)
        while len(number):
            free = self.slots[at] < 0
            self.slots[at[free]] = number[free]
            left = self.slots[at] != number
            at, number = (at[left] + 1) & (len(self.slots) - 1), number[left]
        self.size += len(hashes)

    def __call__(self, words: Words, hashes: np.ndarray | None = None, prefix: np.ndarray | None = None) -> np.ndarray:
        """The values of each word, one row each."""
        hashes = words.hash if hashes is None else hashes
        number = self._find(hashes)
        if (number < 0).any():
            fresh, first = np.unique(hashes[number < 0], return_index=True)
            if self.size + len(fresh) > self.limit:
                self.slots.fill(-1)
                self.size = 0
                self.forget()
                fresh, first = np.unique(hashes, return_index=True)
            else:
                first = np.flatnonzero(number < 0)[first]
            start = words.start[first] - (0 if prefix is None else prefix[first])
            text, base = words.data.tobytes(), self.size
            self.values[base : base + len(fresh)] = np.array([self.compute(text[a:b]) for a, b in zip(start.tolist(), words.end[first].tolist())]).reshape(len(fresh), -1)
            self._add(fresh)
            number = self._find(hashes)
        return self.values[number]


def shingles(texts: Sequence[bytes], width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all runs of ``width`` words, in order, and the number of the text of each.

    A text with fewer words has one run of all its words; one without words has none.
    """
    found = words_in(texts)
    word, of, n = found.hash, found.of, len(found.hash)
    if n >= width:
        total = sum((word[i : n - width + 1 + i] * _PLACE[i] for i in range(1, width)), word[: n - width + 1] * _PLACE[0])
        whole = of[: n - width + 1] == of[width - 1 :]
        runs, owner = mixed(total[whole]), of[: n - width + 1][whole]
    else:
        runs, owner = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    counts = np.bincount(of, minlength=len(texts))
    short = np.flatnonzero((counts > 0) & (counts < width))
    if len(short):
        first = np.searchsorted(of, short)
        own = [(word[f : f + counts[t]] * _PLACE[: counts[t]]).sum() + np.uint64(counts[t]) for f, t in zip(first, short)]
        runs, owner = np.concatenate([runs, mixed(np.array(own, np.uint64))]), np.concatenate([owner, short])
        order = np.argsort(owner, kind="stable")
        runs, owner = runs[order], owner[order]
    return runs, owner
