"""Shared lines, periodic runs and conversation repair against brute force. All texts are made up for the tests."""

from __future__ import annotations

import heapq
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from starlake.llm.conversations import cheapest_edits, repair_conversations
from starlake.llm.lines import drop_shared_lines
from starlake.llm.periodic import mismatch, periodic_runs, runs_in

LONG = ["Subscribe to our newsletter for more of this and that", "All rights reserved by the owners of this made-up site", "çé " * 14, "x" * 39]


def test_lines_equal_brute_force(spark):
    pick = random.Random(5)
    texts = [None, "", "\n", "\n\n", LONG[0]] + ["\n".join(pick.choice([*LONG, "short", "", f"\t{LONG[0].upper()} \r", f"own line number {i} of this text, which nobody else has"]) for _ in range(pick.randint(1, 200 if i < 3 else 9))) for i in range(40)]
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(7, texts[7], 0), (None, LONG[0], 0), (None, f"{LONG[0]}\nmore", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, dropped int")
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    holders = defaultdict(set)
    for i, t, _ in rows:
        for line in (t or "").split("\n"):
            if len(key(line)) >= 40:
                holders[key(line)].add(-1 if i is None else i)
    expected = []
    for i, t, _ in rows:
        lines = (t or "").split("\n")
        left = [x for x in lines if len(holders[key(x)]) < 5 or max(holders[key(x)]) == i]
        expected.append((i, len(lines), len(lines) - len(left), "\n".join(left)))
    got = [tuple(r) for r in drop_shared_lines(docs).select("doc_id", "n_lines", "n_dropped", "kept").collect()]
    order = lambda r: (r[0] is None, r[0] or 0, r[3])
    assert sorted(got, key=order) == sorted(expected, key=order)
    assert any(r[2] for r in expected)
    assert drop_shared_lines(docs.limit(0)).count() == 0


def test_copies_within_one_document_count_once(spark):
    texts = [f"{LONG[0]}\nbetween\n{LONG[0]}", *[LONG[0]] * 3, *[f"{LONG[1]}\n{i}" for i in range(5)], "\n".join([LONG[2]] * 5)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_dropped, r.kept) for r in drop_shared_lines(docs).collect()}
    assert got == {i: (1, str(i - 4)) if 4 <= i < 8 else (0, t) for i, t in enumerate(texts)}


def plain_runs(words):
    """Every run by its definition, comparing each word with the one a period before."""
    n, found = len(words), {}
    for q in range(1, n // 3 + 1):
        i = q
        while i < n:
            if words[i] != words[i - q]:
                i += 1
                continue
            start = i - q
            while i < n and words[i] == words[i - q]:
                i += 1
            if i - start >= max(24, 3 * q):
                found.setdefault((start, i - start), q)
    return sorted((s, l, q) for (s, l), q in found.items())


def sample_words(seed):
    pick = random.Random(seed)
    words = []
    while len(words) < pick.randint(0, 500):
        kind = pick.random()
        unit = [pick.randrange(3 if kind < 0.5 else 1000) for _ in range(pick.randint(1, 60))]
        words += unit * pick.choice([1, 1, 2, 3, 4, 9]) + unit[: pick.randrange(len(unit))]
    return words


@pytest.mark.parametrize("exact", [False, True])
def test_runs_equal_brute_force(exact):
    cases = [sample_words(i) for i in range(150)] + [[0] * 1000, [0] * 23, [0] * 24, list(range(8)) * 3, [i % 100 for i in range(299)]]
    thue = [bin(i).count("1") % 2 for i in range(4096)]
    for words in [*cases, thue + thue[:2048] + thue]:
        assert [tuple(r) for r in runs_in(np.array(words, np.uint64), exact).tolist()] == plain_runs(words)


def test_convolution_is_exact():
    words = np.random.default_rng(1).integers(0, 50, 400).astype(np.uint64)
    starts = np.array([0, 64, 128])
    plain = [[int(((words[s : s + 32].astype(int) - words[s + d : s + d + 32].astype(int)) ** 2).sum()) for d in range(64)] for s in starts]
    assert mismatch(words, starts, 32).tolist() == plain


def test_runs_of_texts(spark):
    texts = [None, "", " \n", "one", "la " * 30, " ".join(["a b c"] * 8 + ["end"]), "x " * 23, "x", "é ü\t" * 12] + [" ".join(map(str, sample_words(i))) for i in range(60)]
    docs = spark.createDataFrame([(i, t, "z") for i, t in enumerate([*texts, texts[5]])], "doc_id long, text string, runs string")
    for row in periodic_runs(docs).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", ([*texts, texts[5]][row.doc_id]) or "")
        runs = plain_runs(words)
        gone = {i for s, l, q in runs for i in range(s + q, s + l)}
        assert (row.n_words, [tuple(r) for r in row.runs]) == (len(words), runs)
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert periodic_runs(docs.limit(0)).count() == 0


def plain_repair(roles, faults):
    """Cheapest edits by a one-sided search that carries whole audits."""
    heap, seen = [(0, "", 0, "")], set()
    while heap:
        cost, audit, at, last = heapq.heappop(heap)
        if at == len(roles) and last in ("", "a"):
            return cost, audit
        if (at, last) in seen:
            continue
        seen.add((at, last))
        follow = "a" if last == "u" else "u"
        heapq.heappush(heap, (cost + 2, audit + "I", at, follow))
        if at < len(roles):
            heapq.heappush(heap, (cost + 3, audit + "D", at + 1, last))
            if faults[at] not in "bd":
                cut = faults[at] == "t"
                heapq.heappush(heap, (cost + 2 + cut, audit + "R", at + 1, follow))
                if roles[at] == follow or (roles[at] == "s" and not last):
                    heapq.heappush(heap, (cost + cut, audit + "K", at + 1, roles[at]))


def test_repair_is_the_cheapest_and_least():
    pick = random.Random(3)
    for _ in range(3000):
        size = pick.randint(0, 12)
        roles, faults = ("".join(pick.choice(c) for _ in range(size)) for c in ("suauaua-", "   tbd"))
        assert cheapest_edits(roles, faults) == plain_repair(roles, faults)


def test_conversations(spark):
    rows = [
        (1, 0, "user", "Hello."), (1, 1, "assistant", "Hi!"), (1, 1, "assistant", "Hi!"), (1, 4, "user", "cut sh"), (1, 5, "user", " "),
        (2, None, "system", "Be kind."), (2, 3, "user", "What?"), (2, 9000, "assistant", "This."),
        (3, 0, None, None), (4, 1, "user", "Why?"), (None, 0, "assistant", "Yes."), (None, None, "user", "No?"),
    ]
    report, repaired = repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert {r[0]: tuple(r)[1:] for r in report.collect()} == {
        1: (2, 1, 1, 1, 2, 9, "KKDDD"),
        2: (8996, 0, 0, 0, 0, 0, "KKK"),
        3: (0, 1, 0, 0, 0, 3, "D"),
        4: (0, 0, 0, 0, 0, 2, "KI"),
        None: (0, 0, 0, 0, 0, 0, "KK"),
    }
    turns = defaultdict(list)
    for r in repaired.orderBy("place").collect():
        turns[r.conv_id].append((r.role, r.text))
    assert turns[1] == [("user", "Hello."), ("assistant", "Hi!")] and turns[4] == [("user", "Why?"), ("assistant", "")]
    assert turns[None] == [("user", "No?"), ("assistant", "Yes.")] and 3 not in turns
    assert repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").where(F.lit(False)))[0].count() == 0
