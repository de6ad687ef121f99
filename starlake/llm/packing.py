"""Packing tokenized documents into sequences of fixed length, by best-two-fit.

A sequence is filled greedily with the longest pieces that fit. Then its shortest piece gives way to two
unpacked pieces if they fill the gap more tightly. Only lengths matter for that, so the plan is made
once for the counts of each length: a filling that can be repeated is repeated as often as pieces
last. Documents then take their places in the plan by their number among pieces of equal length.
"""

from __future__ import annotations

import zlib
from array import array
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlake.llm.tables import numbered, saved, spread
from starlake.llm.token_count import byte_letters
from starlake.llm.words import WordValues, blocks, words_in


class _Stock:
    """Pieces left of each length, with the longest one up to a limit at hand."""

    def __init__(self, counts: dict[int, int]):
        self.left = Counter({k: v for k, v in counts.items() if v > 0})
        self.lengths = sum(1 << k for k in self.left)

    def longest(self, limit: int) -> int:
        """The greatest length left that is at most ``limit``, or 0."""
        return (self.lengths & (1 << limit + 1) - 1).bit_length() - 1 if limit > 0 and self.lengths & (1 << limit + 1) - 1 else 0

    def take(self, length: int, n: int = 1) -> None:
        self.left[length] -= n
        if not self.left[length]:
            self.lengths ^= 1 << length

    def give(self, length: int) -> None:
        self.left[length] += 1
        self.lengths |= 1 << length


def _two_that_fit(stock: _Stock, over: int, limit: int) -> tuple[int, int] | None:
    """Two pieces left whose lengths together are over ``over``, at most ``limit``, and as great as can be."""
    best, found = over, None
    a = stock.longest(limit - 1)
    while a and 2 * a > best:
        stock.take(a)
        b = stock.longest(min(a, limit - a))
        stock.give(a)
        if b and a + b > best:
            best, found = a + b, (a, b)
            if best == limit:
                break
        a = stock.longest(a - 1)
    return found


def fillings(counts: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Fill sequences of ``capacity`` from so many pieces of each length: the lengths in one, and how many alike."""
    stock, plan = _Stock(counts), []
    while stock.lengths:
        filling, gap = [], capacity
        while length := stock.longest(gap):
            stock.take(length)
            filling.append(length)
            gap -= length
        if gap and len(filling) > 1 and (two := _two_that_fit(stock, filling[-1], filling[-1] + gap)):
            stock.give(filling.pop())
            for length in two:
                stock.take(length)
            filling += two
        used = Counter(filling)
        again = min(stock.left[length] // n for length, n in used.items())
        if again:
            for length, n in used.items():
                stock.take(length, n * again)
        plan.append((filling, again + 1))
    return plan


def places(plan: list[tuple[list[int], int]]) -> pd.DataFrame:
    """Where the pieces of each length go: from number ``first`` on, one to each of successive sequences."""
    taken, sequence, rows = Counter(), 0, []
    for filling, n in plan:
        offset = 0
        for length in filling:
            rows.append((length, taken[length], sequence, offset))
            taken[length] += n
            offset += length
        sequence += n
    return pd.DataFrame(rows, columns=["length", "first", "sequence", "offset"]).astype("int64").sort_values(["length", "first"], ignore_index=True)


def pack(pieces: DataFrame, capacity: int, order: list[str]) -> DataFrame:
    """Add sequence_id and offset to rows with a ``length`` of 1 to ``capacity``.

    The driver sees only how many rows there are of each length. ``order`` names the columns that number
    rows of equal length. ``pieces`` is read twice, so pass a stored table.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    table = pieces.sparkSession.sparkContext.broadcast(places(fillings(counts, capacity)))
    ranked = numbered(pieces.withColumn("_part", spread(*order)), "length", "_part", order, "_number")

    @F.pandas_udf("sequence_id long, offset long")
    def placed(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        t = table.value
        bits = 40
        at = np.searchsorted(t["length"].values << bits | t["first"].values, length.values << bits | number.values, "right") - 1
        return pd.DataFrame({"sequence_id": t["sequence"].values[at] + number.values - t["first"].values[at], "offset": t["offset"].values[at]})

    return ranked.withColumn("_place", placed("length", "_number")).select(*pieces.columns, "_place.sequence_id", "_place.offset")


#: The words that the tokenizer's own pattern finds in text without special strings.
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: Words of such characters need nothing but lower case before they are cut.
_LATIN = "\u00ff"
_SIMPLE = regex.compile("[!-~\u00a1-\u00ff]+")


class WordTokenizer:
    """Token ids of whole texts, as little-endian 32-bit numbers, by a tokenizer that drops white space.

    Such a tokenizer never looks across white space, so each word's ids are computed once.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.merge = self.tokenizer.model.tokenize
        self.letters = dict(enumerate(byte_letters()))
        self.flat = array("I")
        self.places = WordValues(self._stored, 2, np.int64, limit=1 << 19, forget=lambda: self.flat.__delitem__(slice(None)))

    def _stored(self, word: bytes) -> tuple[int, int]:
        """Where the ids of a word are kept, and how many they are."""
        start = len(self.flat)
        self.flat.extend(self._ids(word))
        return start, len(self.flat) - start

    def _ids(self, word: bytes) -> list[int]:
        text = word.decode("utf-8", "replace")
        if text.isalpha() and max(text) <= _LATIN:
            pieces = [text.lower()]
        elif _SIMPLE.fullmatch(text) and "<|" not in text:
            pieces = _PIECES.findall(text.lower())
        else:
            return self.tokenizer.encode(text, add_special_tokens=False).ids
        if not text.isascii():
            pieces = [p.encode().decode("latin-1").translate(self.letters) for p in pieces]
        return [t.id for p in pieces for t in self.merge(p)]

    def ids(self, texts: Sequence[bytes | None]) -> Iterator[bytes]:
        """The ids of each text."""
        texts = [t or b"" for t in texts]
        for first, last in blocks(texts):
            words = words_in(texts[first:last])
            start, length = self.places(words).T
            ends = np.cumsum(length)
            at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - ends + length, length)
            found = np.frombuffer(self.flat, np.uint32)[at].astype("<u4") if len(at) else np.zeros(0, "<u4")
            cuts = np.concatenate([[0], np.cumsum(np.bincount(words.of, length, last - first))]).astype(np.int64)
            for a, b in zip(cuts[:-1], cuts[1:]):
                yield found[a:b].tobytes()


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, kept for the next task in the same process."""
    return WordTokenizer(path)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenize whole texts, end each with ``end_id`` and cut those longer than ``capacity``.

    Returns ``id_col``, piece (from 0), start, length and ids_crc32, the checksum of the piece's ids as
    little-endian 32-bit numbers. A null or empty text is one piece with the end id alone.
    """
    end, step = np.array([end_id], "<u4").tobytes(), 4 * capacity

    @F.pandas_udf("array<struct<piece: int, start: long, length: long, ids_crc32: long>>")
    def cut(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words = word_tokenizer(tokenizer)
        for texts in batches:
            out = []
            for ids in words.ids(texts):
                ids += end
                parts = [ids[i : i + step] for i in range(0, len(ids), step)]
                out.append([{"piece": i, "start": i * capacity, "length": len(p) // 4, "ids_crc32": zlib.crc32(p)} for i, p in enumerate(parts)])
            yield pd.Series(out)

    return docs.select(F.col(id_col), F.explode(cut(F.col(text_col).cast("binary"))).alias("_p")).select(id_col, "_p.*")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack whole documents into sequences of at most ``capacity`` tokens; one row per piece.

    Columns as ``token_pieces`` gives them, with sequence_id and offset, the piece's place there.
    """
    pieces = saved(token_pieces(docs, tokenizer, capacity, end_id, id_col=id_col, text_col=text_col), "token-pieces")
    return pack(pieces, capacity, [id_col, "piece"])
