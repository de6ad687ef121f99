"""Corpus operators against brute force on small invented texts, with odd rows among them."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from starlake.llm import contamination, hilbert, jobs, language, licenses, packing, quality, repeats, similarity, token_count, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int, score double"


def prose(seed: int, words: int) -> str:
    """Made-up words, so that texts of different seeds share no five of them."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abdegiklmnorstu") for _ in range(pick.randint(2, 7))) for _ in range(words))


ODD = [None, "", "   \n ", "one", "two words", "ñ 中文 🙂   x", "<|endoftext|> it's", "same same " * 300, "a" * 3000]


def table(spark, texts):
    """Documents with columns whose names clash with those of results."""
    rows = [(i, t, None if i % 5 == 0 else "xx", f"src{i % 3}", len(t or ""), 7, 0.5) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def docs(spark):
    base = [prose(i, 60 + 7 * i) for i in range(12)]
    near = [b.replace(" ", "  ", 1) + " end" for b in base[:4]]
    shared = prose(99, 120)
    return table(spark, ODD + base + near + base[:2] + [f"{prose(50, 9)} {shared} {prose(51, 9)}", f"{prose(52, 9)} {shared}"])


def texts_of(docs):
    return {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()}


@pytest.mark.parametrize("length", [250, 400])
def test_repeats_equal_brute_force(spark, docs, length):
    passages = [prose(70 + i, 200)[: length - 2 + i] for i in range(5)]  # some just too short to be cut
    around = [f"{prose(100 + i, 5 + 9 * (i % 12))} {passages[i % 5][i % 3 :]}{'' if i % 4 else prose(200 + i, 60)}" for i in range(60)]
    docs = docs.union(table(spark, around).withColumn("doc_id", F.col("doc_id") + 100))
    texts = {k: v.encode() for k, v in texts_of(docs).items()}
    seen = Counter(t[i : i + length] for t in texts.values() for i in range(len(t) - length + 1))
    for row in repeats.remove_repeats(docs, length).collect():
        text = texts[row.doc_id]
        covered = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] > 1:
                covered[i : i + length] = True
        kept = bytes(b for b, c in zip(text, covered) if not c)
        runs = int((np.diff(np.concatenate([[0], covered.astype(int)])) == 1).sum())
        assert (row.n_bytes, row.n_removed, row.n_spans, hashlib.sha256(row.kept).digest()) == (len(text), int(covered.sum()), runs, hashlib.sha256(kept).digest())


def test_shorter_passages_are_counted_and_stay(spark, docs, tmp_path):
    passages = [prose(600 + i, 200)[:n] for i, n in enumerate([249, 250, 320, 399, 400, 700])]
    texts = [f"{prose(610 + i, 30)} {p} {prose(630 + i, 9 * (i % 3))}" for i, p in enumerate(passages * 2)] + [passages[2], prose(650, 300)]
    docs = docs.union(table(spark, texts + texts[:1]).withColumn("doc_id", F.col("doc_id") + 100))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    texts = {k: v.encode() for k, v in texts_of(docs).items()}
    covered = {k: {} for k in texts}
    for length in (250, 400):
        seen = Counter(t[i : i + length] for t in texts.values() for i in range(len(t) - length + 1))
        for k, t in texts.items():
            covered[k][length] = len({j for i in range(len(t) - length + 1) if seen[t[i : i + length]] > 1 for j in range(i, i + length)})
    rows = jobs.repeated_passages(spark, str(tmp_path)).collect()
    assert {r.doc_id: {250: r.n_repeated, 400: r.n_removed} for r in rows} == covered
    assert covered[102][250] >= 320 and covered[102][400] == 0


def test_longest_repeats_equal_all_pairs():
    pick = random.Random(3)
    for _ in range(300):
        n = pick.randint(2, 12)
        pairs = sorted(("".join(pick.choice("ab") for _ in range(8)).encode(), "".join(pick.choice("ab") for _ in range(8)).encode()) for _ in range(n))
        after, before = [p[0] for p in pairs], [p[1] for p in pairs]
        left, right = repeats.longest_repeats(before, after, 7)
        for i in range(n):
            found = [(a, b) for j in range(n) if j != i for a, b in [(repeats.common(before[i], before[j]), repeats.common(after[i], after[j]))] if a + b >= 7]
            assert (left[i], right[i]) == (max((a for a, _ in found), default=0), max((b for _, b in found), default=0))


def shingle_set(text):
    words = text.split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_find_every_similar_pair(docs):
    rows = {r.doc_id: r for r in similarity.near_duplicates(docs).collect()}
    sets = {k: shingle_set(v) for k, v in texts_of(docs).items()}
    assert len(rows) == docs.count()
    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b]:
                similar = len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= 0.8
                assert similar == (rows[a].class_id == rows[b].class_id), (a, b)
    assert rows[0].class_id == 0 and rows[1].class_id == 1


def family(pairs):
    """Texts that share most of their words: 0.78 between strangers, 0.86 between the two of each pair."""
    common = prose(1000, 204)
    both = [prose(2000 + i, 11) for i in range(pairs)]
    return [f"{both[i % pairs]} {common} {prose(10_000 + i, 17)}" for i in range(2 * pairs)]


def test_pairs_in_a_family_of_less_similar_texts_are_linked(spark):
    n = 700
    texts = family(n)
    sets = [shingle_set(texts[i]) for i in (0, n, 1)]
    assert [len(sets[0] & s) / len(sets[0] | s) >= 0.8 for s in sets[1:]] == [True, False]
    rows = similarity.near_duplicates(table(spark, texts)).collect()
    assert [(r.doc_id, r.class_id, r.n_links) for r in sorted(rows) if (r.class_id, r.n_links) != (r.doc_id % n, 1)] == []


def test_crowds_sorted_apart_give_the_same_classes(spark, monkeypatch):
    monkeypatch.setattr(similarity, "CROWD", 40)
    rows = similarity.near_duplicates(table(spark, family(150))).collect()
    assert [(r.doc_id, r.class_id, r.n_links) for r in sorted(rows) if (r.class_id, r.n_links) != (r.doc_id % 150, 1)] == []


def test_links_of_many_similar_texts_are_all_counted(spark):
    common = prose(1, 150).split()
    texts = [" ".join(common[i % 20 :] + prose(i + 5, i % 23).split()) for i in range(600)]
    sets = [shingle_set(t) for t in texts]
    links = [sum(len(a & b) / len(a | b) >= 0.8 for b in {*map(frozenset, sets)} if a != b) for a in sets]
    rows = sorted(similarity.near_duplicates(table(spark, texts)).where("n_same = 1").collect())
    assert len(rows) > 500 and [r.n_links for r in rows] == [links[r.doc_id] for r in rows]


def test_items_are_found_inside_long_documents(spark):
    items = [(i, prose(200 + i, n)) for i, n in enumerate([4, 5, 6, 9, 17, 40, 90])] + [(7, None), (8, "")]
    texts = [f"{prose(300 + i, 400 + 13 * i)} {t or ''} {prose(400 + i, 900)}" for i, t in items]
    found = contamination.contamination(table(spark, texts + ODD), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.containment) for r in found.collect()} == {(i, i, 1.0) for i in range(7)}


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_counts_equal_the_library(spark, docs):
    from tokenizers import Tokenizer

    path = tokenizer("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    for row in token_count.count_tokens(docs, path, 50).join(docs.select("doc_id", "text"), "doc_id").collect():
        n = len(library.encode(row.text or "", add_special_tokens=False).ids)
        assert (row.n_tokens, row.n_bytes, row.over_limit) == (n, len((row.text or "").encode()), n > 50)


def test_chunk_summaries_join_in_any_grouping():
    counter = token_count.TokenCounter(tokenizer("byte_bpe_50k.json"))
    pick = random.Random(1)
    for _ in range(500):
        text = "".join(pick.choice([" ", "  ", "\n", "'", "s", "The", "é", "中", "1", "!", "ing", "x"]) for _ in range(14)).encode()
        cuts = sorted(pick.randint(0, len(text)) for _ in range(3))
        a, b, c, d = (counter.summarise(text[i:j]) for i, j in zip([0, *cuts], [*cuts, len(text)]))
        join = counter.joined
        for whole in (join(join(a, b), join(c, d)), join(a, join(b, join(c, d)))):
            assert counter.count_plain(whole.head) + whole.tokens + counter.count_plain(whole.tail or b"") == counter.count_plain(text)


def test_packing_places_every_token_once(docs):
    from tokenizers import Tokenizer

    path = tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rows = packing.pack_documents(docs, path, capacity=128).collect()
    lengths = {k: len(library.encode(v, add_special_tokens=False).ids) + 1 for k, v in texts_of(docs).items()}
    total = Counter()
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id] and r.start == 128 * r.piece
        ends[r.sequence_id] += r.length
        total[r.doc_id] += r.length
    assert total == Counter(lengths) and max(ends.values()) <= 128
    assert len(ends) <= -(-sum(lengths.values()) // 128) + 2


def test_shards_are_even_and_neighbours_on_the_curve_touch(spark, docs):
    n = docs.count()
    rows = hilbert.hilbert_shards(docs, ["lang", "source", "n_chars"], 4).collect()
    by_shard = Counter(r.shard for r in rows)
    assert sum(by_shard.values()) == n and max(by_shard.values()) - min(by_shard.values()) <= 1
    assert all(sorted(r.slot for r in rows if r.shard == s) == list(range(k)) for s, k in by_shard.items())
    cube = spark.range(512).select(*((F.col("id") / 8**i).cast("int") % 8 for i in range(3))).toDF("x", "y", "z")
    walk = cube.withColumn("at", hilbert.hilbert_index([F.col("x"), F.col("y"), F.col("z")], 3)).orderBy("at").collect()
    assert [r["at"] for r in walk] == list(range(512))
    assert all(sum(abs(a[i] - b[i]) for i in range(3)) == 1 for a, b in zip(walk, walk[1:]))


def test_filters_on_metadata_skip_shards(spark):
    pick = random.Random(3)
    rows = [(i, "x" * (i % 7), pick.choice(["aa", "bb", "cc", "dd"]), f"src{pick.randrange(20)}", pick.randrange(10_000)) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    found = {r.doc_id: r for r in hilbert.hilbert_shards(docs, ["lang", "source", "n_chars"], 16).collect()}
    assert all((found[i].size, found[i].text_crc32) == (len(text) + 1, zlib.crc32(text.encode())) for i, text, *_ in rows)
    for value in (lambda r: r[2], lambda r: r[3], lambda r: r[4] // 1000):
        shards = {}
        for r in rows:
            shards.setdefault(value(r), set()).add(found[r[0]].shard)
        read = [len(s) for s in shards.values()]
        assert sum(read) / len(read) <= 9 and max(read) <= 12  # a range astride a border of the curve's squares touches more


def test_languages_and_texts_without_letters(spark):
    vocabulary = {"aa": "lorim bastu kelwa nodri", "bb": "xyqua fjord wizth pyckx"}
    write = lambda lang, seed, n: " ".join(random.Random(seed).choices(vocabulary[lang].split(), k=n))
    samples = {x: write(x, 1, 500) for x in vocabulary}
    texts = [write("aa", 5, 30), write("bb", 6, 30), None, "", "123 !", write("bb", 7, 20_000)]
    rows = sorted(language.identify_languages(table(spark, texts), samples).collect())
    assert [r.lang_pred for r in rows] == ["aa", "bb", "und", "und", "und", "bb"]
    assert all(0 <= r.score <= 1 for r in rows)


def test_automaton_counts_longest_matches():
    text = "abracadabra arcade"
    automaton = language.SuffixAutomaton(text)
    pick = random.Random(2)
    for _ in range(300):
        word, count, at = "".join(pick.choices("abcdre", k=10)), 0, 0
        while at < len(word):
            end = at + 1
            while end < len(word) and word[at : end + 1] in text:
                end += 1
            count, at = count + 1, end
        assert automaton.phrases(word) == count


def test_toxic_sentence_is_located(spark):
    # "grobble" stands for an insult; only documents are labelled.
    clean = [f"{prose(i, 9)}. {prose(i + 500, 9)}." for i in range(60)]
    toxic = [f"{prose(i + 900, 9)}. you grobble {prose(i, 3)}." for i in range(60)]
    model = toxicity.train([t.encode() for t in clean + toxic], [0] * 60 + [1] * 60)
    rows = sorted(toxicity.score_toxicity(table(spark, [f"{prose(7000, 5)}. {prose(7001, 5)}. what a grobble.", prose(7002, 900), None, ""]), model).collect())
    assert [r.predicted for r in rows] == [1, 0, 0, 0] and rows[0].toxic_sentences == [2]


def test_license_notices_equal_a_comparison_with_every_notice(spark):
    library = licenses.standard_notices() | {"three words": "All rights reserved.", "no words": "...", "null": None}
    plain = lambda text: re.sub(r"[^\w\s]+(?=\s|$)", "", (text or "").lower()).split()
    runs = lambda words, n: {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}
    texts = [f"{prose(i, 30)} {t}. {prose(i + 50, 30)}" for i, t in enumerate(library.values())] + ODD
    texts += [prose(99, 9) + " " + " ".join(library["ISC-text"].split()[: -n]) for n in (5, 40)]  # enough of the license, and too little
    expected = set()
    for name, notice in library.items():
        width = min(5, len(plain(notice)))
        own = runs(plain(notice), width) if width else set()
        expected |= {(i, name) for i, text in enumerate(texts) if own and len(own & runs(plain(text), width)) >= 0.8 * len(own)}
    templates = spark.createDataFrame(list(library.items()), "notice string, text string")
    found = {(r.doc_id, r.notice) for r in licenses.license_notices(table(spark, texts), templates).collect()}
    assert found == expected and {(i, n) for i, n in enumerate(library) if n not in ("no words", "null")} <= found


def test_quality_figures_and_verdicts(docs):
    texts = texts_of(docs)
    for r in quality.quality_verdicts(docs).collect():
        words = texts[r.doc_id].split()
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        repeated = {i + k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(8)}
        if r.doc_id != 5:  # holds a no-break space, at which str.split also cuts
            assert (r.n_words, r.n_repeat_words) == (len(words), len(repeated))
            assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (r.kept and r.base_failed)


def test_no_documents_give_no_rows(spark):
    empty = table(spark, ["x"]).where("false")
    items = spark.createDataFrame([(1, prose(1, 9))], "item_id long, text string")
    results = [
        repeats.remove_repeats(empty),
        similarity.near_duplicates(empty),
        contamination.contamination(empty, items),
        token_count.count_tokens(empty, tokenizer("byte_bpe_50k.json"), 9),
        packing.pack_documents(empty, tokenizer("word_bpe_49k.json")),
        hilbert.hilbert_shards(empty, ["lang", "n_chars"]),
        language.identify_languages(empty, language.language_samples(empty)),
        toxicity.score_toxicity(empty, toxicity.train([], [])),
        licenses.license_notices(empty, licenses.notices(spark)),
        quality.quality_verdicts(empty),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_pipeline_keeps_clean_documents_and_drops_the_rest(spark, tmp_path):
    import corpus_pipeline

    item, passage = prose(900, 30), prose(901, 150)
    texts = [prose(i, 80) for i in range(6)]
    texts += [texts[0], texts[1] + " more", None, "12 34", f"{prose(20, 50)} {item} {prose(21, 50)}", f"{prose(22, 50)} {passage}", f"{prose(23, 50)} {passage}"]
    table(spark, texts).select("doc_id", "text", "lang", "source", "n_chars").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == {*range(6), 11, 12}


def test_unlabelled_documents_with_letters_are_kept(spark):
    import corpus_pipeline

    docs = table(spark, [prose(1, 40), None, "", "12 34 !", "ñ 1"]).withColumn("lang", F.lit(None).cast("string"))
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == {0, 4}


def test_one_row_of_repeated_and_unnumbered_copies_is_kept(spark):
    import corpus_pipeline

    a, b, c, d = (prose(i, 120) for i in range(4))
    rows = [(1, a), (1, a), (1, a), (None, b), (None, b), (None, b + " end"), (None, c), (5, c), (6, d), (6, prose(9, 120))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_chars", F.length("text").cast("long"))
    kept = corpus_pipeline.keep_one_of_similar(spark, docs, "")
    assert Counter((r.doc_id, r.text[:60]) for r in kept.collect()) == Counter([(1, a[:60]), (None, b[:60]), (5, c[:60]), (6, d[:60]), (6, prose(9, 120)[:60])])
    assert corpus_pipeline.cut_repeats(spark, kept, "").count() == 5


def test_short_items_are_found_whole(spark):
    docs = table(spark, ["alpha beta gamma delta", "beta gamma", "beta  gamma\ndelta", "gamma beta", "beta", None, prose(1, 50) + " beta gamma delta"])
    items = spark.createDataFrame([(1, "beta gamma delta"), (2, "beta"), (3, ""), (4, "beta x")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in contamination.contamination(docs, items).collect()}
    assert found == {(0, 1), (2, 1), (6, 1), *((i, 2) for i in (0, 1, 2, 3, 4, 6))}


def test_a_language_known_from_one_document_gives_all_its_text(spark):
    texts = [prose(1, 400), *(prose(i, 400) for i in range(2, 12))]
    docs = spark.createDataFrame([(t, "one" if i == 0 else "ten") for i, t in enumerate(texts)], "text string, lang string")
    samples = language.language_samples(docs, per_language=10, chars=10_000)
    assert samples["one"] == texts[0] and len(samples["ten"]) == 10 * 1000 + 9


def test_contaminated_rows_go_whatever_their_ids(spark, tmp_path):
    import corpus_pipeline

    item = prose(5, 30)
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, f"a {item} b"), (None, prose(6, 40)), (7, f"c {item}"), (7, prose(8, 40))]
    kept = corpus_pipeline.drop_contaminated(spark, spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path))
    assert sorted(r.text for r in kept.collect()) == sorted([rows[1][1], rows[3][1]])
