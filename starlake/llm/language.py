"""Language identification by cross-parsing: in which language's text does a document repeat itself best?

For each language a suffix automaton holds all substrings of some labelled text. A word is parsed
greedily into the longest phrases that occur there; fewer phrases mean a closer language. The
language with the fewest phrases per character over the whole document wins.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlake.llm.words import WordValues, blocks, words_in

UNKNOWN = "und"


class SuffixAutomaton:
    """All substrings of a text, as the smallest automaton that reads them.

    A state is the dictionary of the states that follow it, by character. States refer to each other,
    so the automaton takes them apart when it goes, instead of leaving them to the garbage collector.
    """

    def __init__(self, text: str):
        self.start: dict = {}
        self.states = states = [self.start]
        link, length, last = [-1], [0], 0
        number = {id(self.start): 0}

        def add(follows: dict, linked: int, long: int) -> int:
            states.append(follows)
            link.append(linked)
            length.append(long)
            number[id(follows)] = len(states) - 1
            return len(states) - 1

        for char in text:
            new, at = add({}, 0, length[last] + 1), last
            last = new
            while at >= 0 and char not in states[at]:
                states[at][char] = states[new]
                at = link[at]
            if at < 0:
                continue
            target = number[id(states[at][char])]
            if length[target] != length[at] + 1:
                long, old = target, states[target]
                target = add(dict(old), link[long], length[at] + 1)
                link[long] = target
                while at >= 0 and states[at].get(char) is old:
                    states[at][char] = states[target]
                    at = link[at]
            link[new] = target

    def __del__(self):
        for state in self.states:
            state.clear()

    def phrases(self, text: str) -> int:
        """Longest matches into which ``text`` falls, read from the left; an unseen character is one."""
        count, start = 1, self.start
        at = start
        for char in text:
            follows = at.get(char)
            if follows is None:
                count += 1
                follows = start.get(char, start)
            at = follows
        return count


def _plain(word: str) -> str:
    """The letters of a word in lower case, between spaces."""
    word = word.lower()
    if not word.isalpha():
        word = "".join(filter(str.isalpha, word))
    return f" {word} "


class LanguageModel:
    """One suffix automaton for each language of ``samples`` (language to text)."""

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(samples)
        automata = [SuffixAutomaton(" ".join(_plain(w).strip() for w in samples[x].split())) for x in self.languages]

        def counts(word: bytes) -> list[int]:
            """Letters of a word and its phrases in each language."""
            plain = _plain(word.decode("utf-8", "replace"))
            return [len(plain) - 2, *(a.phrases(plain) for a in automata)] if len(plain) > 2 else [0] * (len(automata) + 1)

        self.counts = WordValues(counts, len(samples) + 1, np.int32, limit=1 << 19)

    def predict(self, texts: Sequence[bytes | None]) -> pd.DataFrame:
        """lang_pred and score of each text: 0.5 if the next language is as close, towards 1 as it is farther."""
        totals = np.zeros((len(texts), len(self.languages) + 1))
        texts = [t or b"" for t in texts]
        for first, last in blocks(texts):
            words = words_in(texts[first:last])
            counts = self.counts(words)
            for i in range(totals.shape[1]):
                totals[first:last, i] = np.bincount(words.of, counts[:, i], last - first)
        known = (totals[:, 0] > 0) & bool(self.languages)
        phrases = np.column_stack([totals[:, 1:], np.full(len(texts), np.inf)])
        best = phrases.argmin(1)
        least, second = np.partition(np.column_stack([phrases, np.full(len(texts), np.inf)]), 1, 1)[:, :2].T
        with np.errstate(invalid="ignore"):
            score = np.where(np.isinf(second), 1.0, second / (second + least))
        names = np.array([*self.languages, UNKNOWN], object)
        return pd.DataFrame({"lang_pred": np.where(known, names[best], UNKNOWN), "score": np.where(known, score, 0.0)})


def language_samples(docs: DataFrame, per_language: int = 100, chars: int = 25_000, *, text_col: str = "text", lang_col: str = "lang") -> dict[str, str]:
    """Labelled text to learn from: up to ``chars`` characters of each language from ``per_language`` documents.

    Documents are chosen by a hash of their text and share ``chars`` equally, so the fewer there are, the
    more each gives.
    """
    text = F.substring(text_col, 1, chars)
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}")).select(lang_col, F.xxhash64(text_col).alias("_h"), text.alias("_text"))
    language = Window.partitionBy(lang_col)
    chosen = labelled.withColumn("_n", F.row_number().over(language.orderBy("_h"))).where(F.col("_n") <= per_language)
    share = F.greatest(F.lit(1), F.lit(chars) / F.count(F.lit(1)).over(language)).cast("int")
    chosen = chosen.withColumn("_share", share).select(lang_col, F.substring("_text", F.lit(1), F.col("_share")).alias("_text"))
    samples: dict[str, list[str]] = {}
    for lang, text in chosen.collect():
        samples.setdefault(lang, []).append(text)
    return {k: " ".join(v) for k, v in samples.items()}


def predicted_language(samples: dict[str, str], text: Column) -> Column:
    """Struct (lang_pred, score) of a text column; ``und`` and 0 for a text without a letter, or null."""

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = LanguageModel(samples)
        for texts in batches:
            yield model.predict(texts)

    return predict(text.cast("binary"))


def identify_languages(docs: DataFrame, samples: dict[str, str], *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, lang_pred and score of every whole text."""
    return docs.select(F.col(id_col), predicted_language(samples, F.col(text_col)).alias("_found")).select(id_col, "_found.lang_pred", "_found.score")
