"""Removal of long strings that occur more than once in a corpus, exact to the byte.

Every string of ``length`` bytes holds an anchor: a short gram whose hash is the least among those in
the string. Equal strings hold equal anchors at the same place, so only suffixes that start at anchors
are compared. A string around an anchor reaches at least half of its other bytes to the left or to the
right, so anchors whose halves both occur only once are dropped by their hashes alone. Where all the
surroundings that a string can reach occur twice, the whole of them goes, and only one such suffix is
kept for others to be compared with. The suffixes that remain, sorted, are a part of the corpus's suffix
array, whole for one gram. A stack scan over their common prefixes walks the tree of prefix
intervals. Where two intervals join, the suffixes that also agree to the left of the anchor are next to
each other in the order of what precedes them; these pairs give every occurrence its longest repeat.

Shorter passages can be counted along the way: anchors are then taken from strings of their length, and
the same suffixes are compared for both lengths.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlake.llm.tables import saved
from starlake.llm.words import mixed, powers, prefix_sums
from starlake.operators.keys import split_by_keys

#: Bytes of an anchor's gram.
GRAM = 48


def _sliding(a: np.ndarray, width: int, pick: np.ufunc, fill: int) -> np.ndarray:
    """The least or greatest value in each window of ``width`` values."""
    rows = np.full(-(-len(a) // width) * width, fill, np.uint64)
    rows[: len(a)] = a
    rows = rows.reshape(-1, width)
    ahead = pick.accumulate(rows, axis=1).ravel()
    behind = pick.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    last = len(a) - width + 1
    return pick(behind[:last], ahead[width - 1 : width - 1 + last])


def anchors(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and gram hashes of a text's anchors; at least one lies whole in every ``length`` bytes."""
    if len(text) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    sums, (_, down) = prefix_sums(np.frombuffer(text, np.uint8)), powers(len(text) + 1)
    grams = mixed((sums[GRAM:] - sums[:-GRAM]) * down[: len(text) - GRAM + 1]) | np.uint64(1)
    width = length - GRAM + 1
    least = _sliding(grams, width, np.minimum, 2**64 - 1)
    rim = np.zeros(width - 1, np.uint64)
    at = np.flatnonzero(_sliding(np.concatenate([rim, least, rim]), width, np.maximum, 0) == grams)
    return at, grams[at]


def common(a: bytes, b: bytes) -> int:
    """Length of the common prefix."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


def longest_repeats(before: list[bytes], after: list[bytes], length: int) -> tuple[list[int], list[int]]:
    """How far to the left and right of each anchor repeats of ``length`` bytes or more reach; 0, 0 if none.

    ``after``, sorted, holds what follows each of the equal anchors, its gram included; ``before`` what
    precedes it, read backwards.
    """
    n = len(after)
    left, right = [0] * n, [0] * n
    rank = sorted(range(n), key=before.__getitem__)
    place = [0] * n
    for i, x in enumerate(rank):
        place[x] = i

    def meet(x: int, y: int, depth: int) -> None:
        shared = common(before[x], before[y])
        if shared + depth >= length:
            for i in (x, y):
                left[i], right[i] = max(left[i], shared), max(right[i], depth)

    def merge(a: list[int], b: list[int], depth: int) -> list[int]:
        """Join two intervals, kept as places in the order of what precedes."""
        if len(a) < len(b):
            a, b = b, a
        for p in b:
            i = bisect_left(a, p)
            if i:
                meet(rank[a[i - 1]], rank[p], depth)
            if i < len(a):
                meet(rank[a[i]], rank[p], depth)
            a.insert(i, p)
        return a

    stack: list[tuple[int, list[int]]] = []  # an interval and its common prefix with the one below
    for i in range(n + 1):
        depth = common(after[i - 1], after[i]) if 0 < i < n else -1
        while len(stack) > 1 and stack[-1][0] >= depth:
            shared, top = stack.pop()
            below, rest = stack.pop()
            stack.append((below, merge(rest, top, shared)))
        if i < n:
            stack.append((depth, [place[i]]))
    return left, right


def joined(spans: Iterable[tuple[int, int]], size: int) -> list[tuple[int, int]]:
    """The spans in order, none past ``size``, as one where they meet."""
    runs: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if runs and start <= runs[-1][1]:
            start, last = runs.pop()
            end = max(end, last)
        runs.append((start, min(end, size)))
    return runs


def _anchor_table(texts: DataFrame, length: int, passage: int) -> DataFrame:
    """(key, at, gram, around, left, right): every anchor of ``passage`` bytes, with hashes of what is around it.

    ``around`` covers all that a string of ``length`` bytes can reach; ``left`` and ``right`` the gram with half
    of a passage's other bytes before or after it, null at the edge of a text.
    """
    half = (passage - GRAM) // 2

    def hashes(text: bytes) -> list[tuple]:
        at, grams = anchors(text, passage)
        if not len(at):
            return []
        sums, (_, down) = prefix_sums(np.frombuffer(text, np.uint8)), powers(len(text) + 1)
        value = lambda start, end: mixed((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64)).view(np.int64).tolist()
        first, last = np.maximum(at - (length - GRAM), 0), np.minimum(at + length, len(text))
        around = mixed(np.array(value(first, last)).view(np.uint64) + (at - first).astype(np.uint64)).view(np.int64)
        left, right = value(np.maximum(at - half, 0), at + GRAM), value(at, np.minimum(at + GRAM + half, len(text)))
        left = [h if p >= half else None for h, p in zip(left, at.tolist())]
        right = [h if p + GRAM + half <= len(text) else None for h, p in zip(right, at.tolist())]
        return list(zip(at.tolist(), grams.view(np.int64).tolist(), around.tolist(), left, right))

    @F.pandas_udf("array<struct<at: int, gram: long, around: long, left: long, right: long>>")
    def find(column: pd.Series) -> pd.Series:
        return pd.Series([hashes(t) for t in column], dtype=object)

    return saved(texts.select("key", F.explode(find("text")).alias("x")).select("key", "x.*"), "anchors")


def _compared(found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Of all anchors, (key, at) of those with wholly repeated surroundings, and of those to compare by text."""
    halves = found.select("key", "at", "gram", "around", F.explode(F.array(F.struct(F.lit(0).alias("side"), F.col("left").alias("hash")), F.struct(F.lit(1).alias("side"), F.col("right").alias("hash")))).alias("half"))
    halves = halves.where("half.hash is not null")
    twice = saved(halves.groupBy("half").count().where("count > 1").select("half"), "repeated-halves")
    halves, _ = split_by_keys(halves, F.col("half.hash"), twice.select("half.hash"))
    # A row that occurs twice has each anchor twice under one key.
    times = F.greatest(F.count_if(F.col("half.side") == 0), F.count_if(F.col("half.side") == 1))
    near = saved(halves.join(twice, "half", "left_semi").groupBy("key", "at", "gram", "around").agg(times.alias("times")), "near-anchors")
    whole = near.groupBy("around").agg(F.sum("times").alias("n"), F.min(F.struct("key", "at")).alias("first")).where("n > 1").select("around", "first")
    judged = saved(near.join(whole, "around", "left").select("key", "at", "gram", "first"), "judged-anchors")
    alone = judged.where("first is null").select("key", "at", "gram")
    partners = judged.where("first = struct(key, at)").join(alone.select("gram").distinct(), "gram", "left_semi").select("key", "at", "gram")
    return judged.where("first is not null").select("key", "at"), alone.union(partners)


def _suffixes(texts: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """(key, start, gram, before, after): the wanted suffixes, cut to what strings of ``length`` bytes can reach."""

    @F.pandas_udf("array<struct<start: int, before: binary, after: binary>>")
    def cut(texts: pd.Series, places: pd.Series) -> pd.Series:
        return pd.Series([[(max(0, p - length + GRAM), t[max(0, p - length + GRAM) : p][::-1], t[p : p + length]) for p in at] for t, at in zip(texts, places)], dtype=object)

    places = saved(wanted.groupBy("key").agg(F.collect_list(F.struct("at", "gram")).alias("x")), "suffix-places")
    texts, _ = split_by_keys(texts, F.col("key.row"), places.select("key.row"))
    # Repeated rows share a key and need only one of their suffixes: their surroundings are known to repeat.
    cuts = F.arrays_zip(cut("text", "x.at").alias("cut"), F.col("x.gram").alias("gram"))
    rows = texts.join(places, "key").select("key", F.explode(cuts).alias("x"))
    return rows.select("key", "x.gram", "x.cut.*")


def _repeats(suffixes: DataFrame, length: int, passage: int) -> DataFrame:
    """(key, start, end, cut): the longest repeats around each suffix's anchor; ``cut`` if of ``length`` bytes or more."""

    def settle(group: list[tuple]) -> Iterator[tuple[int, int, int, int, bool]]:
        if len(group) > 1:
            before, after = [g[3] for g in group], [g[4] for g in group]
            found = longest_repeats(before, after, passage)
            if passage < length:
                yield from placed(group, *found, False)
                found = longest_repeats(before, after, length) if any(l + r >= length for l, r in zip(*found)) else ([], [])
            yield from placed(group, *found, True)

    def placed(group: list[tuple], left: list[int], right: list[int], cut: bool) -> Iterator[tuple[int, int, int, int, bool]]:
        for (a, b, start, before, _), l, r in zip(group, left, right):
            if r:
                yield a, b, start + len(before) - l, start + len(before) + r, cut

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["row", "text", "start", "end", "cut"]
        group: list[tuple] = []
        gram = None
        for batch in batches:
            out = []
            for now, *row in zip(*(batch[c] for c in ("gram", "row", "text", "start", "before", "after"))):
                if now != gram:
                    out += settle(group)
                    group, gram = [], now
                group.append(tuple(row))
            yield pd.DataFrame(out, columns=columns)
        yield pd.DataFrame(list(settle(group)), columns=columns)

    ordered = suffixes.select("gram", "key.*", "start", "before", "after").repartition("gram").sortWithinPartitions("gram", "after")
    return ordered.mapInPandas(scan, "row long, text int, start int, end int, cut boolean").select(F.struct("row", "text").alias("key"), "start", "end", "cut")


def remove_repeats(docs: DataFrame, length: int = 400, *, passage: int | None = None, id_col: str = "doc_id", text_col: str = "text", carry: Sequence[str] = ()) -> DataFrame:
    """Cut from every text the bytes covered by a string of ``length`` bytes that also starts elsewhere.

    "Elsewhere" is any other place of any text, the same one included; strings are judged on the input,
    so every copy goes, the first too. Returns ``id_col``, n_bytes, n_removed, n_spans (the maximal runs
    removed), n_repeated and kept, the remaining bytes, which may be cut inside a character; with ``carry``
    also carried, a struct of these input columns. n_repeated counts the bytes covered by strings of
    ``passage`` bytes that start elsewhere too, removed or not; ``passage`` is at most ``length``, its
    default. Null texts are empty. Both lengths must be over ``GRAM``.
    """
    passage = length if passage is None else passage
    key = F.struct(F.xxhash64(id_col, text_col).alias("row"), F.hash(text_col).alias("text")).alias("key")
    texts = docs.select(F.col(id_col), key, F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"), *([F.struct(*carry).alias("carried")] if carry else []))
    long_ones = texts.select("key", "text").where(F.octet_length("text") >= passage)
    repeated, wanted = _compared(_anchor_table(long_ones, length, passage))
    whole = repeated.select("key", F.greatest(F.col("at") - (length - GRAM), F.lit(0)).alias("start"), (F.col("at") + length).alias("end"), F.lit(True).alias("cut"))
    found = whole.union(_repeats(_suffixes(long_ones, wanted, length), length, passage))
    spans = saved(found.groupBy("key").agg(F.collect_set(F.struct("start", "end", "cut")).alias("spans")), "spans")

    @F.pandas_udf("n_removed long, n_spans long, n_repeated long, kept binary")
    def cut(texts: pd.Series, starts: pd.Series, ends: pd.Series, cuts: pd.Series) -> pd.DataFrame:
        rows = []
        for text, start, end, cut in zip(texts, starts, ends, cuts):
            if start is None:
                rows.append((0, 0, 0, text))
                continue
            repeated = joined(zip(start, end), len(text))
            # A text below ``length`` may repeat as a whole, but holds nothing to cut.
            removed = joined(((a, b) for a, b, c in zip(start, end, cut) if c), len(text)) if len(text) >= length else []
            edges = [0, *(edge for run in removed for edge in run), len(text)]
            kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
            rows.append((len(text) - len(kept), len(removed), sum(b - a for a, b in repeated), kept))
        return pd.DataFrame(rows, columns=["n_removed", "n_spans", "n_repeated", "kept"])

    cut = cut.asNondeterministic()  # or a caller's filter on the result would compute it a second time
    more = ["carried"] if carry else []
    cut_ones, whole_ones = split_by_keys(texts, F.col("key.row"), spans.select("key.row"))
    with_spans = cut_ones.join(spans, "key", "left").unionByName(whole_ones, allowMissingColumns=True)
    found = with_spans.select(id_col, *more, F.octet_length("text").cast("long").alias("n_bytes"), cut("text", "spans.start", "spans.end", "spans.cut").alias("_cut"))
    return found.select(id_col, "n_bytes", "_cut.*", *more)
