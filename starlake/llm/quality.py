"""Quality filter by weak supervision: rules vote or abstain, and what they agree on weighs them.

No rule decides alone. Each looks at one figure of a text and votes good, bad or not at all.
Expectation-maximisation over the counts of vote patterns estimates how often each rule is right,
without labels, and a text is kept if its posterior probability of being good is high enough.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlake.llm.tables import saved

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
#: Words in a window that counts as repeated.
REPEAT_WORDS = 8


def let(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words_of(text: Column) -> Column:
    """The words of a text, cut at ASCII white space."""
    return F.array_remove(F.split(text, SPACE), "")


def window_hashes(words: Column, width: int) -> Column:
    """A 64-bit hash of each run of ``width`` words; empty if there are fewer words."""

    def runs(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - width)
        return F.when(F.size(hashes) < width, F.array().cast("array<bigint>")).otherwise(F.transform(starts, lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(width)))))

    return let(F.transform(words, lambda w: F.xxhash64(w)), runs)


def repeated_words(hashes: Column, width: int = REPEAT_WORDS) -> Column:
    """Words that lie in a window found twice or more, from the hashes of all windows of ``width`` words."""

    def covered(ordered: Column) -> Column:
        same = lambda x, i: F.get(ordered, i)["h"].eqNullSafe(x["h"])
        twice = F.filter(ordered, lambda x, i: same(x, i - 1) | same(x, i + 1))
        places = F.array_sort(F.transform(twice, lambda x: x["i"]))
        return let(places, lambda at: F.aggregate(F.transform(at, lambda p, i: F.least(F.lit(width), F.coalesce(F.get(at, i + 1) - p, F.lit(width)))), F.lit(0), lambda a, b: a + b))

    by_hash = lambda hs: F.array_sort(F.transform(hs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return let(hashes, lambda hs: F.when(F.size(F.array_distinct(hs)) == F.size(hs), F.lit(0)).otherwise(let(by_hash(hs), covered)))


def text_figures(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts that quality rules look at, one row per input row; all 0 for a null or empty text.

    n_words; word_chars, the code points in words; n_symbols, characters of ``SYMBOLS``; n_letters; n_capitals;
    n_lines with a word and n_dup_lines, those equal to an earlier one; n_repeat_words, words in windows
    of ``REPEAT_WORDS`` words found twice or more in the text, the first time included.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    without = lambda pattern: F.length(F.regexp_replace(text, pattern, "")).cast("long")
    length = F.length(text).cast("long")
    figures = let(
        words_of(text),
        lambda w: F.struct(F.size(w).cast("long").alias("n_words"), repeated_words(window_hashes(w, REPEAT_WORDS)).cast("long").alias("n_repeat_words")),
    )
    line_counts = let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    return docs.select(
        F.col(id_col),
        figures.alias("_words"),
        without(SPACE).alias("word_chars"),
        (length - without(f"[{SYMBOLS}]")).alias("n_symbols"),
        (length - without(r"\p{L}+")).alias("n_letters"),
        (length - without(r"\p{Lu}+")).alias("n_capitals"),
        line_counts.alias("_lines"),
    ).select(id_col, "_words.n_words", "word_chars", "n_symbols", "_lines.n_dup_lines", "_words.n_repeat_words", "_lines.n_lines", "n_letters", "n_capitals")


@dataclass(frozen=True)
class Rule:
    """Votes 1 (good) where ``good`` holds, 0 (bad) where ``bad`` holds, else abstains (-1); both are SQL."""

    name: str
    good: str
    bad: str

    def vote(self) -> Column:
        return F.when(F.expr(self.bad), 0).when(F.expr(self.good), 1).otherwise(-1)


#: Rules on the figures of ``text_figures``, with the limits that published web-text filters use.
RULES = (
    Rule("word_length", "word_chars between 3 * n_words and 10 * n_words", "word_chars < 2 * n_words or word_chars > 14 * n_words"),
    Rule("symbols", "100 * n_symbols <= n_words", "10 * n_symbols > n_words"),
    Rule("capitals", "5 * n_capitals <= word_chars", "2 * n_capitals > word_chars"),
    Rule("letters", "100 * n_letters >= 93 * word_chars", "100 * n_letters < 88 * word_chars"),
    Rule("repeated_lines", "n_lines >= 5 and n_dup_lines = 0", "n_lines >= 5 and 10 * n_dup_lines > 3 * n_lines"),
    Rule("repeated_words", "20 * n_repeat_words <= n_words", "4 * n_repeat_words > n_words"),
    Rule("length", "n_words >= 50", "n_words < 20"),
)


def fit_votes(patterns: dict[tuple[int, ...], int], rounds: int = 200, prior: float = 0.8) -> tuple[float, list[tuple[float, float]]]:
    """Share of good texts, and each rule's chance of voting good on a good and on a bad text.

    ``patterns`` counts the texts by their votes. An abstention carries no evidence. A bad text mostly
    breaks only some rules, so at the start half of the votes on bad texts are good ones, and nine in
    ten of those on good texts. Two pseudo-votes each way keep every estimate inside (0, 1).
    """
    n = len(next(iter(patterns), ()))
    share, chances = prior, [(0.9, 0.5)] * n
    total = sum(patterns.values())
    for _ in range(rounds if total else 0):
        good = {votes: posterior(votes, share, chances) for votes in patterns}
        weight = sum(good[v] * c for v, c in patterns.items())
        new = (weight + 2) / (total + 4)
        found = []
        for j in range(n):
            voted = [(good[v], v[j], c) for v, c in patterns.items() if v[j] >= 0]
            on_good = (sum(g * c * x for g, x, c in voted) + 2) / (sum(g * c for g, _, c in voted) + 4)
            on_bad = (sum((1 - g) * c * x for g, x, c in voted) + 2) / (sum((1 - g) * c for g, _, c in voted) + 4)
            found.append((on_good, min(on_good, on_bad)))
        moved = abs(new - share)
        share, chances = new, found
        if moved < 1e-9:
            break
    return share, chances


def posterior(votes: tuple[int, ...], share: float, chances: list[tuple[float, float]]) -> float:
    """Probability that a text with these votes is good."""
    odds = math.log(share / (1 - share)) + sum(math.log(g / b) if v else math.log((1 - g) / (1 - b)) for v, (g, b) in zip(votes, chances) if v >= 0)
    return 1 / (1 + math.exp(-max(-500.0, min(500.0, odds))))


def weak_supervision(figures: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``p_good``, the posterior probability that a row is good by the votes of ``rules``.

    The rules are weighed over all rows: at most 3 ** len(rules) counts of vote patterns reach the
    driver. ``figures`` is read twice, so pass a stored table. No rows give no rows.
    """
    votes = [r.vote().alias(f"_vote{i}") for i, r in enumerate(rules)]
    counted = figures.select(*votes).groupBy(*(f"_vote{i}" for i in range(len(rules)))).count().collect()
    share, chances = fit_votes({tuple(r)[:-1]: r["count"] for r in counted})
    odds = F.lit(math.log(share / (1 - share)))
    for rule, (g, b) in zip(rules, chances):
        vote = rule.vote()
        odds = odds + F.when(vote == 1, math.log(g / b)).when(vote == 0, math.log((1 - g) / (1 - b))).otherwise(0.0)
    return figures.withColumn("p_good", 1 / (1 + F.exp(-odds)))


def quality_verdicts(docs: DataFrame, keep_from: float = 0.5, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The figures of every text with base_failed, p_good and kept.

    base_failed: fewer than 20 words, or over 30 % of the words repeated in long windows. Such texts are
    never kept; others are if p_good is ``keep_from`` or more. Null and empty texts fail.
    """
    figures = saved(text_figures(docs, id_col=id_col, text_col=text_col), "text-figures")
    failed = F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words")
    return weak_supervision(figures).withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("p_good") >= keep_from))
