"""Builds that fail or skip on failed checks, quarantine tables and lake reconciliation, on invented rows."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from starlake.plans.checks import QualityCheckFailed
from starlake.plans.extraction import extraction_phase
from starlake.plans.loading import reconcile
from starlake.plans.matchups import item_matchups
from starlake.plans.warehouse import Warehouse
from starlake.sources.tables import LEDGER_SCHEMA

DAY = dt.datetime(2024, 6, 22)
FILE = "category/year=2024/month=06/day=21/a.jsonl"


def ledger(spark, *documents, source_file=FILE):
    return spark.createDataFrame([(d.get("id"), json.dumps(d), source_file, DAY) for d in documents], LEDGER_SCHEMA)


def test_a_failed_check_fails_the_build_and_keeps_its_tables(spark, tmp_path):
    lines = [(FILE, i, json.dumps({"id": i, "name": "red"})) for i in (1, 2)]
    wh = Warehouse(spark, str(tmp_path))
    with pytest.raises(QualityCheckFailed, match="dim_category.category_name"):
        wh.build(spark.createDataFrame(lines, "source_file string, line_no int, line string"), DAY)
    assert wh.mart("dim_category").count() == 2


@pytest.mark.parametrize(("names", "failed", "skipped"), [(("red", "blue"), {}, set()), (("red", "red"), {"dim_category": 1}, {"agg_category_stats"})])
def test_the_aggregate_waits_for_sound_marts(spark, tmp_path, names, failed, skipped):
    empty = ledger(spark)
    wh = Warehouse(spark, str(tmp_path))
    wh.full_build({"item": empty, "category": empty, "trait": empty})
    categories = ledger(spark, *({"id": i, "name": n} for i, n in enumerate(names)))
    assert wh.gated_build({"item": empty, "category": categories, "trait": empty}) == (failed, skipped)
    assert wh.mart("agg_category_stats").count() == (0 if skipped else 2)


def test_rejected_documents_are_set_aside_with_reasons(spark, tmp_path):
    requests = spark.createDataFrame([("category", 1, "u/1"), ("category", 2, "u/2")], "entity string, id long, url string")
    good = {"id": 1, "name": "red", "members": [], "damage_relations": {f"{a}_damage_{b}": [] for a in ("no", "half", "double") for b in ("to", "from")}}
    answers = [("u/1", True, 1, json.dumps(good), 200), ("u/2", True, 2, '{"id": 2}', 200)]
    fetched = spark.createDataFrame(answers, "url string, ok boolean, attempts int, payload string, status int")
    outcomes = extraction_phase(spark, requests, fetched, str(tmp_path), DAY.replace(tzinfo=dt.timezone.utc), ("category",))
    assert {r["url"]: r["outcome"] for r in outcomes.collect()} == {"u/1": "landed", "u/2": "rejected"}
    assert [r["value"] for r in spark.read.text(f"{tmp_path}/lake/category").collect()] == [json.dumps(good)]
    (rejected,) = spark.read.parquet(f"{tmp_path}/quarantine/documents").collect()
    assert rejected["payload"] == '{"id": 2}' and any(v.startswith("name") for v in rejected["violations"])


def test_lake_files_are_compared_with_their_loaded_rows(spark):
    lines = [("item/a", 1, " x "), ("item/a", 2, "x"), ("item/b", 1, " "), ("trait/c", 1, "z"), ("trait/d", 1, "z")]
    rows = lambda *r: spark.createDataFrame([(None, text, file, DAY) for text, file in r], LEDGER_SCHEMA)
    ledgers = {"item": rows(("x", "item/a"), ("y", "item/a"), ("x", "item/gone"), ("z", "trait/d")), "trait": rows(("z", "trait/c"))}
    found = reconcile(spark.createDataFrame(lines, "source_file string, line_no int, line string"), ledgers)
    assert sorted(map(tuple, found.collect())) == [
        ("item/a", "item", 2, 2, 1, 1, "changed"),
        ("item/b", "item", 0, 0, 0, 0, "not loaded"),
        ("trait/c", "trait", 1, 1, 0, 0, "same"),
        ("trait/d", "trait", 1, 0, 1, 0, "not loaded"),
    ]


def test_damage_multiplies_over_the_categories_of_an_item(spark):
    water = {"id": 1, "name": "water", "damage_relations": {"double_damage_from": [{"name": "grass"}, {"name": "grass"}, {"name": 7}], "half_damage_from": [{"name": "fire"}]}}
    earth = {"id": 2, "name": "earth", "damage_relations": {"double_damage_from": [{"name": "grass"}, {"name": "water"}], "no_damage_from": [{"name": "storm"}]}}
    bridge = spark.createDataFrame([(1, "water"), (1, "earth"), (1, "earth"), (2, "water"), (None, "water"), (3, "none")], "item_id long, category_name string")
    found = {(r["item_id"], r["attacker_category"]): r["multiplier"] for r in item_matchups(bridge, ledger(spark, water, earth)).collect()}
    assert found == {(1, "grass"): 4.0, (1, "fire"): 0.5, (1, "water"): 2.0, (1, "storm"): 0.0, (2, "grass"): 2.0, (2, "fire"): 0.5}
