"""Toxicity by multiple-instance learning: documents carry labels, sentences carry the blame.

A sentence's score is logistic in its words and their letter groups. A document is toxic unless all
its sentences are clean, so its probability is the noisy-or of theirs. Training fits that noisy-or to
document labels; afterwards the sentence scores tell where the offence is.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlake.llm.words import WordValues, blocks, words_in

#: Letters in a group; invented and inflected forms of a slur share groups with it.
GROUP = 4
_ENDS = (b".", b"!", b"?")


def parts(word: bytes) -> list[str]:
    """A word in lower case between edge marks, and its groups of ``GROUP`` letters."""
    plain = "".join(filter(str.isalnum, word.decode("utf-8", "replace").lower()))
    edged = f"<{plain}>"
    return [edged, *(edged[i : i + GROUP] for i in range(len(edged) - GROUP + 1))] if len(edged) > GROUP else [edged]


@dataclass(frozen=True)
class ToxicityModel:
    """Log-odds that a part of a word adds to its sentence, and those of a sentence without any."""

    weights: dict[str, float]
    bias: float

    def word_score(self, word: bytes) -> tuple[float, bool]:
        """What a word adds to its sentence, and whether it ends the sentence."""
        weights = self.weights
        return sum([weights[p] for p in parts(word) if p in weights]), word.endswith(_ENDS)


class ToxicityScorer:
    """Scores whole texts with a model. Sentences end after a full stop, exclamation or question mark."""

    def __init__(self, model: ToxicityModel):
        self.bias, self.values = model.bias, WordValues(model.word_score, 2, np.float32)

    def __call__(self, texts: Sequence[bytes | None]) -> pd.DataFrame:
        """score, the noisy-or over the sentences, and toxic_sentences, those of 0.5 or more, from 0."""
        texts, clean, blamed = [t or b"" for t in texts], np.zeros(len(texts)), [[] for _ in texts]
        for first, last in blocks(texts):
            words = words_in(texts[first:last])
            if not len(words.of):
                continue
            score, ends = self.values(words).T
            starts = np.flatnonzero(np.concatenate([[True], (ends[:-1] > 0) | (words.of[1:] != words.of[:-1])]))
            logits, of = np.add.reduceat(score.astype(float), starts) + self.bias, words.of[starts]
            clean[first:last] = np.bincount(of, np.logaddexp(0, logits), last - first)
            before = np.searchsorted(of, of)
            for i in np.flatnonzero(logits >= 0):
                blamed[first + of[i]].append(int(i - before[i]))
        return pd.DataFrame({"score": -np.expm1(-clean), "toxic_sentences": blamed})


def telling_parts(texts: list[bytes], toxic: np.ndarray, table: dict[bytes, list[str]], least: int = 4, times: float = 3.0) -> list[str]:
    """Parts in at least ``least`` toxic texts and ``times`` as common there as in clean ones."""
    found = {0: Counter(), 1: Counter()}
    for text, label in zip(texts, toxic):
        found[int(label)].update(set().union(*map(table.__getitem__, set(text.split()))))
    ratio = times * toxic.sum() / max(1, (1 - toxic).sum())
    return sorted(p for p, n in found[1].items() if n >= least and n > ratio * (found[0][p] + 0.5))


def train(texts: list[bytes], toxic: list[int], rounds: int = 300, rate: float = 0.5, decay: float = 1e-5) -> ToxicityModel:
    """Fit the noisy-or of sentence scores to document labels by full-batch adaptive gradient steps.

    Both labels weigh the same in total. Without documents of both labels nothing is learned, and every
    text scores near 0.
    """
    y, bias = np.array(toxic, float), -9.0
    if not len(y) or y.min() == y.max():
        return ToxicityModel({}, bias)
    table = {w: parts(w) for w in set().union(*(t.split() for t in texts))}
    names = telling_parts(texts, y, table)
    number = {p: i for i, p in enumerate(names)}
    numbers = {w: [number[p] for p in own if p in number] for w, own in table.items()}
    feature, sentence, doc = [], [], []
    for d, text in enumerate(texts):
        ended = True
        for word in text.split():
            if ended:
                doc.append(d)
            ended = word.endswith(_ENDS)
            if own := numbers[word]:
                feature += own
                sentence += [len(doc) - 1] * len(own)
    x, sentence, doc, n = np.array(feature, np.int64), np.array(sentence, np.int64), np.array(doc, np.int64), len(doc)
    balance = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean())) / len(y)
    w, seen, seen_bias = np.zeros(len(names)), np.full(len(names), 1e-10), 1e-10
    for _ in range(rounds):
        logits = np.bincount(sentence, w[x], n) + bias
        clean = np.minimum(np.bincount(doc, np.logaddexp(0, logits), len(y)), 50)
        # Slope of the loss in ``clean``, minus the log of the chance that no sentence is toxic.
        slope = balance * np.where(y == 1, -1 / np.maximum(np.expm1(clean), 1e-3), 1.0)
        by_sentence = slope[doc] / (1 + np.exp(-np.clip(logits, -50, 50)))
        grad, grad_bias = np.bincount(x, by_sentence[sentence], len(names)) + decay * w, by_sentence.sum()
        seen, seen_bias = seen + grad**2, seen_bias + grad_bias**2
        w -= rate * grad / np.sqrt(seen)
        bias -= 0.1 * rate * grad_bias / np.sqrt(seen_bias)
    return ToxicityModel(dict(zip(names, w.tolist())), float(bias))


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int, *, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> tuple[list[bytes], list[int]]:
    """Texts and labels of up to ``per_label`` documents of each label, chosen by a hash of their ids."""
    pick = Window.partitionBy(label_col).orderBy(F.xxhash64(id_col), id_col)
    chosen = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).select(id_col, label_col).withColumn("_n", F.row_number().over(pick)).where(F.col("_n") <= per_label)
    wanted = {r[0]: int(r[1]) for r in chosen.collect()}
    if not wanted:
        return [], []
    ids = docs.sparkSession.createDataFrame([(k,) for k in wanted], docs.select(id_col).schema)
    rows = docs.select(id_col, F.coalesce(text_col, F.lit("")).cast("binary").alias("_text")).join(F.broadcast(ids), id_col).collect()
    return [bytes(r[1]) for r in rows], [wanted[r[0]] for r in rows]


def score_toxicity(docs: DataFrame, model: ToxicityModel, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score whole texts: ``id_col``, score, predicted (1 from 0.5 on) and toxic_sentences.

    toxic_sentences numbers, from 0, the sentences whose own score is 0.5 or more. Null and empty texts
    have no sentence and score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("score double, toxic_sentences array<int>")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = ToxicityScorer(shared.value)
        for texts in batches:
            yield scorer(texts)

    return docs.select(F.col(id_col), score(F.col(text_col).cast("binary")).alias("_found")).select(
        id_col, "_found.score", (F.col("_found.score") >= 0.5).cast("int").alias("predicted"), "_found.toxic_sentences"
    )
