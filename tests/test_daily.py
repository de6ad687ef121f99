"""Faults by path, live extraction, field profiles, streamed marts and the daily run, on invented documents."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starlake import session
from starlake.functions import date_partition, parse_json
from starlake.jobs import extraction, lake, warehouse
from starlake.operators.incremental import replace_keys
from starlake.plans.extraction import request_report, run_extraction
from starlake.plans.fields import payload_fields
from starlake.plans.marts import Marts
from starlake.plans.store import TableStore
from starlake.plans.warehouse import Warehouse
from starlake.sources.fetch import logged_answer, request_log, waits, with_logged_answers
from starlake.sources.lake import read_lake_files
from starlake.sources.tables import LEDGER_SCHEMA
from starlake.streaming.warehouse_stream import rebuild_aggregate, start_marts
from tests import golden

RUN = dt.datetime(2024, 6, 30, 6, tzinfo=dt.timezone.utc)


def changed(doc, **fields):
    return json.dumps({**doc, **fields})


def test_a_text_is_one_json_value_or_none(spark):
    texts = ['{"a": 1}', " [1] ", '{"a": 1} x', "{} {}", "{},{}", "{}]", "", "x", None, "7"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_json("t").isNotNull())
    assert [r[0] for r in rows.collect()] == [True, True, *[False] * 7, True]


def test_fields_at_any_depth(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    docs = [('{"a": {"b": [1, "x", {"B": null}]}, "c.d": true}', day(1)), ('{"a": [], "a2": 1.5e3}', day(3)), ('{"a": {"b": [[false]]}}', day(2)), ("[1]", day(4)), ("{} x", day(5)), ('{"n": NaN}', day(6))]
    ledger = spark.createDataFrame([(1, text, "f", at) for text, at in docs], LEDGER_SCHEMA)
    found = {(r.field, r.json_type): (r.n_documents, r.first_loaded_at.day, r.last_loaded_at.day) for r in payload_fields({"item": ledger}).collect()}
    assert found == {
        ("a", "object"): (2, 1, 2), ("a", "array"): (1, 3, 3), ("a2", "number"): (1, 3, 3), ("c.d", "boolean"): (1, 1, 1),
        ("a.b", "array"): (2, 1, 2), ("a.b[]", "number"): (1, 1, 1), ("a.b[]", "string"): (1, 1, 1), ("a.b[]", "object"): (1, 1, 1),
        ("a.b[].B", "null"): (1, 1, 1), ("a.b[]", "array"): (1, 2, 2), ("a.b[][]", "boolean"): (1, 2, 2),
    }


def listing(spark, *ids):
    body = json.dumps({"results": [golden.link("item", i, "x") for i in ids] + [{"name": "odd", "url": f"{golden.API}/item/odd/"}]})
    return spark.createDataFrame([("page", body)], "page_url string, body string")


def test_extraction_over_a_transport_with_failures(spark, tmp_path):
    url = lambda entity, i: f"{golden.API}/{entity}/{i}/"
    anvil, grit = json.dumps(golden.item_doc(*golden.ITEMS[0])), json.dumps(golden.trait_doc(1, "grit"))
    answers = [(url("item", 1), 1, 503, "busy"), (url("item", 1), 2, 200, "<html>"), (url("item", 1), 3, 200, anvil), (url("item", 2), 1, 200, '{"id": 2}'), (url("trait", 1), 2, 200, grit)]
    answers = spark.createDataFrame(answers, "url string, attempt int, status int, body string")
    empty = {e: spark.createDataFrame([], LEDGER_SCHEMA) for e in ("item", "category", "trait")}
    logs = []

    def respond(urls):
        path = f"{tmp_path}/log-{len(logs)}"
        request_log(with_logged_answers(urls, answers), logged_answer, sleep=lambda seconds: None).write.parquet(path)
        logs.append(spark.read.parquet(path))
        return logs[-1]

    outcomes = run_extraction(spark, listing(spark, 1, 2), empty, respond, str(tmp_path), RUN)
    report = {}
    for r in request_report(logs[0].unionByName(logs[1]), outcomes).orderBy("attempt").collect():
        report.setdefault((r.entity, r.id), []).append((r.status, r.wait_seconds, r.outcome))
    lost = [(None, w, "retry") for w in (0, 2, 2, 4)] + [(None, 8, "failed")]
    assert report == {
        ("item", 1): [(503, 0, "retry"), (200, 2, "retry"), (200, 2, "landed")],
        ("item", 2): [(200, 0, "rejected")],
        ("category", 1): lost, ("category", 3): lost, ("trait", 2): lost,
        ("trait", 1): [(None, 0, "retry"), (200, 2, "landed")],
    }
    assert {r.line for r in read_lake_files(spark, f"{tmp_path}/lake").collect()} - {""} == {anvil, grit}
    assert [r.url for r in spark.read.parquet(f"{tmp_path}/quarantine/listed_urls").collect()] == [url("item", "odd")]
    assert waits(9) == 10


def test_documents_fetched_today_reach_the_marts(spark, tmp_path):
    ledgers = golden.ledgers(spark)
    base = {e: f"{tmp_path}/{e}" for e in ledgers}
    for e, ledger in ledgers.items():
        ledger.write.parquet(base[e])
    wh = Warehouse(spark, f"{tmp_path}/wh", base)
    wh.full_build(wh.ledgers())
    before = wh.marts()
    new, renamed = golden.item_doc(9, "gust", *golden.ITEMS[1][2:]), golden.item_doc(1, "anvil-2", *golden.ITEMS[0][2:])
    log = spark.createDataFrame([(f"{golden.API}/item/9/", 1, 200, json.dumps(new))], "url string, attempt int, status int, body string")
    run_extraction(spark, listing(spark, 1, 9), wh.ledgers(), lambda urls: log, wh.root, RUN)
    fetched = read_lake_files(spark, f"{wh.root}/lake")
    waiting = "item/year=2024/month=06/day=29/a.jsonl"
    lines = [(waiting, i + 1, json.dumps(d)) for i, d in enumerate([renamed, {"name": "nobody"}])]
    loaded = wh.load(fetched.unionByName(spark.createDataFrame(lines, fetched.schema)), dt.datetime(2024, 7, 1, 3))
    wh.refresh(wh.ledgers())
    changes = {(r.id, r.name, r.change, r.source_file == waiting) for r in wh.changes(loaded, before).collect()}
    assert changes == {(9, "gust", "added", False), (1, "anvil-2", "updated", True), (None, "nobody", "added", True)}
    assert {"gust", "anvil-2"} <= {r.item_name for r in wh.mart("dim_item").collect()}


def test_streamed_marts_equal_a_full_build(spark, tmp_path):
    ledgers, store = golden.ledgers(spark), TableStore(spark, f"{tmp_path}/tables")
    older = golden.item_doc(1, "anvil-0", 1, 1, 1, golden.ITEMS[0][5], (1, 2, 3), ((3, 1, False),))
    bare = {**golden.item_doc(*golden.ITEMS[2]), "stats": [], "types": []}
    later = lambda d, day: (d.get("id"), json.dumps(d), "item/z", dt.datetime(2024, 1, day))
    batches = [ledgers["item"], spark.createDataFrame([later(bare, 5), later({"name": "a"}, 3)], LEDGER_SCHEMA), spark.createDataFrame([(1, json.dumps(older), "item/a", dt.datetime(2023, 1, 1)), later({"name": "b"}, 4)], LEDGER_SCHEMA)]
    for batch in batches:  # each start resumes from the checkpoint of the one before
        batch.coalesce(1).write.mode("append").parquet(f"{tmp_path}/item")
        start_marts(spark, f"{tmp_path}/item", store, "item", f"{tmp_path}/checkpoint").awaitTermination()
    for entity in ("category", "trait"):
        ledgers[entity].write.parquet(f"{tmp_path}/{entity}")
        start_marts(spark, f"{tmp_path}/{entity}", store, entity, f"{tmp_path}/checkpoint-{entity}").awaitTermination()
    rebuild_aggregate(store)
    full = Warehouse(spark, f"{tmp_path}/full", {e: f"{tmp_path}/{e}" for e in ledgers})
    full.full_build(full.ledgers())
    for name in Marts.NAMES:
        assert Counter(store.read(name).collect()) == Counter(full.mart(name).collect()), name


def test_null_is_a_key_when_rows_are_replaced(spark):
    rows = lambda *r: spark.createDataFrame(r, "k long, v string")
    found = replace_keys(rows((1, "a"), (None, "b"), (2, "c")), rows((None, "new")), rows((None, ""), (2, "")), "k")
    assert Counter(map(tuple, found.collect())) == Counter([(1, "a"), (None, "new")])


@pytest.mark.parametrize(("time", "expected"), [("2024-02-29 23:59:59", "year=2024/month=02/day=29"), ("1969-12-31 00:00:00", "year=1969/month=12/day=31")])
def test_date_partition(spark, time, expected):
    assert spark.range(1).select(date_partition(F.lit(time).cast("timestamp"))).first()[0] == expected


def test_jobs_store_what_they_build_and_reject(spark, tmp_path, monkeypatch):
    for entity, ledger in golden.ledgers(spark).items():
        ledger.write.parquet(f"{tmp_path}/{entity}_ledger.parquet")
    log = [(f"{golden.API}/item/8/", 1, 200, '{"id": 8}'), (f"{golden.API}/trait/1/", 1, 200, json.dumps(golden.trait_doc(1, "grit")))]
    spark.createDataFrame(log, "url string, attempt int, status int, body string").write.parquet(f"{tmp_path}/fetch_responses.parquet")
    root = f"{tmp_path}/shared"
    monkeypatch.setattr(session, "checkpoint_root", lambda spark: root)
    assert {r.url[-7:]: r.valid for r in extraction.contract_split(spark, str(tmp_path)).collect()} == {"item/8/": False, "rait/1/": True}
    assert warehouse.agg_category_stats(spark, str(tmp_path)).count() == 5
    assert lake.raw_delta_load(spark, str(tmp_path)).count() == 0  # no lake: a warning only
    (rejected,) = spark.read.parquet(f"{root}/starlake/contracts-*/quarantine/documents").collect()
    assert rejected.payload == '{"id": 8}' and rejected.violations
    assert spark.read.parquet(f"{root}/starlake/agg_category_stats-*/tables/dim_category/v=1").count() == 5
