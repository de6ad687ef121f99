"""Token counts by a compiled transducer instead of a tokenizer run.

A byte-pair tokenizer is a finite machine: what follows depends only on the last bytes and on the
tokens that end before them. ``CountTransducer`` is that machine. Each of its transitions, one byte
long, carries how many more tokens the text then has, so reading a piece and adding up counts it.
Transitions are compiled when first needed.

A text falls into chunks that can be counted apart. ``summarise`` maps a chunk to what it does to any
text before it, and ``joined`` composes two such maps. The composition is associative, so chunks of
one text can be counted in any grouping, as in a parallel prefix scan.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlake.llm.words import WordValues, blocks, words_in

#: How byte-level tokenizers of this kind cut text into pieces before merging bytes.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A space before a byte that surely starts no white space: a piece always starts there.
BREAK = re.compile(rb" (?=[!-~\xc3-\xdf])")
#: Characters up to here have the same classes in every Unicode version.
SETTLED = "ɏ"
#: Bytes of text counted as one chunk.
CHUNK = 1 << 16
#: Compiled transitions to keep; beyond them compilation starts afresh.
MOST_STATES = 220_000


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class CountTransducer:
    """Counts the tokens of a piece of text, given as byte letters.

    A state lists the places at which the next token may have begun: the letters since, the last token
    before it and how many tokens the text has beyond that place.
    """

    def __init__(self, vocabulary: list[str], split):
        """``split`` gives the tokens of a string of byte letters."""
        self.tokens = set(vocabulary)
        self.begun = {t[:i] for t in vocabulary for i in range(len(t))}
        self.split = split
        self.reset()

    def reset(self) -> None:
        first = (("", "", 0),)
        self.start: dict = {}
        self.places = {id(self.start): first}
        self.states = {first: self.start}
        self.shared: dict[tuple, tuple] = {}
        self.follows: dict[tuple[str, str], bool] = {}

    def _can_follow(self, before: str, token: str) -> bool:
        key = before, token
        if key not in self.follows:
            self.follows[key] = self.split(before + token) == [t for t in key if t]
        return self.follows[key]

    def _compile(self, state: dict, letter: str) -> tuple[dict, int]:
        longer = [(begun + letter, before, more) for begun, before, more in self.places[id(state)]]
        token, more = next((t, m) for t, before, m in longer if t in self.tokens and self._can_follow(before, t))
        added = 1 - more
        now = [(t, before, m + added) for t, before, m in longer if t in self.begun]
        places = tuple(self.shared.setdefault(p, p) for p in (*now, ("", token, 0)))
        if places not in self.states:
            self.states[places] = {}
            self.places[id(self.states[places])] = places
        step = state[letter] = self.states[places], added
        return step

    def count(self, piece: str) -> int:
        if len(self.states) > MOST_STATES:
            self.reset()
        state, total = self.start, 0
        for letter in piece:
            step = state.get(letter) or self._compile(state, letter)
            state = step[0]
            total += step[1]
        return total


class Chunk(NamedTuple):
    """What a chunk adds to a text: ``tokens`` between its first and last break, and the bytes outside them.

    ``tail`` is None for a chunk without a break; all its bytes are in ``head``.
    """

    head: bytes
    tokens: int
    tail: bytes | None


class TokenCounter:
    """Counts tokens as the tokenizer in a ``tokenizers`` JSON file does, special strings included."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.letters = byte_letters()
        self.latin = {i: x for i, x in enumerate(self.letters)}
        self.pieces = tokenizer.pre_tokenizer.pre_tokenize_str
        self.transducer = CountTransducer(list(spec["model"]["vocab"]), lambda s: [t.value for t in tokenizer.model.tokenize(s)])
        special = [t["content"] for t in spec["added_tokens"]]
        self.special = re.compile("|".join(map(re.escape, special)).encode()) if special else None
        self.words = WordValues(self._word, 1, np.int32)
        self.gaps: dict[tuple[bytes, bool], int] = {}

    def count_plain(self, text: bytes) -> int:
        """Tokens of a text, read as a whole."""
        if self.special and self.special.search(text):
            parts = self.special.split(text)
            return len(parts) - 1 + sum(map(self.count_plain, parts))
        count, plain = self.transducer.count, text.decode("utf-8", "replace")
        if plain.isascii():
            return sum([count(p.translate(self.latin)) for p in PIECES.findall(plain)])
        if max(plain) <= SETTLED:
            return sum([count(p.encode().decode("latin-1").translate(self.latin)) for p in PIECES.findall(plain)])
        return sum([count(p) for p, _ in self.pieces(plain)])

    def summarise(self, chunk: bytes) -> Chunk:
        head, *words = BREAK.split(chunk)
        if not words:
            return Chunk(head, 0, None)
        tail = words.pop()
        return Chunk(head, sum([self.count_plain(b" " + w) for w in words]), b" " + tail)

    def joined(self, a: Chunk, b: Chunk) -> Chunk:
        """The summary of two adjacent chunks."""
        if a.tail is None and b.tail is None:
            return self._open(a.head + b.head, 0)
        if a.tail is None:
            return self._closed(a.head + b.head, b)
        if b.tail is None:
            rest = self._open(a.tail + b.head, 1)
            return Chunk(a.head, a.tokens + rest.tokens + (self.count_plain(rest.head) if rest.tail is not None else 0), rest.tail if rest.tail is not None else rest.head)
        seam = self._open(a.tail + b.head, 1)
        between = self.count_plain(seam.head) + (seam.tokens + self.count_plain(seam.tail) if seam.tail is not None else 0)
        return Chunk(a.head, a.tokens + between + b.tokens, b.tail)

    def _open(self, text: bytes, skip: int) -> Chunk:
        """A seam's summary: joining may have put a space before its word. A break at the start is no news."""
        found = self.summarise(text[skip:])
        return found._replace(head=text[:skip] + found.head)

    def _closed(self, head: bytes, b: Chunk) -> Chunk:
        seam = self._open(head, 0)
        return Chunk(seam.head, b.tokens + (seam.tokens + self.count_plain(seam.tail) if seam.tail is not None else 0), b.tail)

    def count(self, text: bytes) -> int:
        """Tokens of a whole text, composed from the summaries of its chunks."""
        whole = reduce(self.joined, (self.summarise(text[i : i + CHUNK]) for i in range(0, len(text), CHUNK)), Chunk(b"", 0, None))
        return self.count_plain(whole.head) + whole.tokens + (self.count_plain(whole.tail) if whole.tail is not None else 0)

    def _word(self, word: bytes) -> int:
        """Tokens of a word with the space before it, if any; -1 if white space around it may join with its own."""
        text = word.decode("utf-8", "replace").removeprefix(" ")
        if text != text.strip() or self.special and self.special.search(word):
            return -1
        return self.count_plain(word)

    def _gap(self, gap: bytes, spaced: bool) -> int:
        """Tokens of the white space before a word, without the space that belongs to the word."""
        key = gap, spaced
        if key not in self.gaps:
            if len(self.gaps) > 10_000:
                self.gaps.clear()
            self.gaps[key] = self.count_plain(gap + b"a") - self.count_plain(b" a" if spaced else b"a")
        return self.gaps[key]

    def counts(self, texts: Sequence[bytes | None]) -> np.ndarray:
        """Tokens of each whole text.

        Between words every chunk boundary is a break, so the words' counts, each looked up, just add up.
        Texts with special strings or unusual white space are composed from longer chunks.
        """
        out, texts = np.zeros(len(texts), np.int64), [t or b"" for t in texts]
        for first, last in blocks(texts):
            own = texts[first:last]
            words = words_in(own)
            begin = np.cumsum([1, *(len(t) + 1 for t in own)])
            before = np.concatenate([[0], words.end[:-1]])
            before = np.maximum(before, begin[words.of])
            spaced = (words.start > before) & (words.data[words.start - 1] == 32)
            found = self.words(words, np.where(spaced, words.hash ^ np.uint64(1), words.hash), spaced.astype(np.int64))[:, 0]
            total = np.bincount(words.of, found, len(own)).astype(np.int64)
            data = words.data.tobytes()
            for i in np.flatnonzero(words.start - before > spaced):
                total[words.of[i]] += self._gap(data[before[i] : words.start[i]], bool(spaced[i]))
            ends = begin[:-1].copy()
            ends[words.of] = words.end
            for i in np.flatnonzero(ends < begin[1:] - 1):
                total[i] += self.count_plain(data[ends[i] : begin[i + 1] - 1])
            for i in np.unique(words.of[found < 0]):
                total[i] = self.count(own[i])
            out[first:last] = total
        return out


@lru_cache(maxsize=1)
def token_counter(path: str) -> TokenCounter:
    """The counter of a tokenizer file, kept for the next task in the same process."""
    return TokenCounter(path)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, n_bytes, n_tokens and over_limit (more than ``limit`` tokens) of every whole text.

    ``tokenizer`` is the path, on every machine, of a byte-level byte-pair tokenizer. No begin, end or
    padding tokens are counted. Null and empty texts have 0 bytes and 0 tokens.
    """

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = token_counter(tokenizer)
        for texts in batches:
            yield pd.Series(counter.counts(texts))

    n_bytes = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long")
    return docs.select(F.col(id_col), n_bytes.alias("n_bytes"), tokens(F.col(text_col).cast("binary")).alias("n_tokens")).withColumn("over_limit", F.col("n_tokens") > limit)
