"""Reloaded files, changes of check failures, the categories' history and the best counters, on invented documents."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import Counter

from starlake.plans.category_history import category_stats_history
from starlake.plans.checks import failure_changes
from starlake.plans.marts import Marts
from starlake.plans.matchups import best_counters, item_matchups
from starlake.plans.warehouse import Warehouse
from starlake.sources.lake import LINES_SCHEMA
from starlake.sources.tables import LEDGER_SCHEMA
from tests import golden

RUN = dt.datetime(2024, 7, 1, 3)


def warehouse(spark, tmp_path, rows):
    """A warehouse with all marts built from the golden ledgers and some more item rows."""
    base = {e: f"{tmp_path}/{e}" for e in ("item", "category", "trait")}
    for e, ledger in golden.ledgers(spark).items():
        ledger.write.parquet(base[e])
    spark.createDataFrame(rows, LEDGER_SCHEMA).write.mode("append").parquet(base["item"])
    wh = Warehouse(spark, f"{tmp_path}/wh", base)
    wh.full_build(wh.ledgers())
    return wh


def item(n, **fields):
    return json.dumps({**golden.item_doc(*golden.ITEMS[n]), **fields})


def test_rewritten_files_correct_ledgers_and_marts(spark, tmp_path):
    day = lambda n: dt.datetime(2024, 6, n)
    wrong, right, newest = item(0, weight=1), item(0, weight=2), item(1, weight=7)
    rows = [(1, wrong, "item/a", day(1)), (2, item(1), "item/a", day(1)), (2, newest, "item/b", day(9)), (3, item(2), "item/c", day(2)), (3, item(2), "item/c", day(2))]
    rows += [(9, item(3, id=9), "item/gone", day(3)), (4, item(3, weight=3), "item/bad", day(4))]
    wh = warehouse(spark, tmp_path, rows)
    lines = {"item/a": [right, item(1, weight=5)], "item/b": [newest], "item/c": [item(2), " "], "item/gone": [""], "item/bad": [item(3), "{"], "item/new": [item(4)]}
    table = spark.createDataFrame([(f, i, text) for f, texts in lines.items() for i, text in enumerate(texts)], LINES_SCHEMA)
    changes = Counter((r.change, r.entity, r.id, r.raw_payload, r.source_file, r.loaded_at) for r in wh.reload_changed(table, RUN).collect())
    assert changes == Counter([
        ("removed", "item", 1, wrong, "item/a", day(1)), ("added", "item", 1, right, "item/a", day(1)),
        ("removed", "item", 2, item(1), "item/a", day(1)), ("added", "item", 2, item(1, weight=5), "item/a", day(1)),
        ("removed", "item", 3, item(2), "item/c", day(2)), ("removed", "item", 9, item(3, id=9), "item/gone", day(3)),
    ])
    assert {r.item_id: r.weight for r in wh.mart("dim_item").collect()} == {1: 2, 2: 7, 3: 2100, 4: 3, 5: 450, 6: 700}
    assert [r.source_file for r in spark.read.parquet(f"{wh.quarantine_root}/files").collect()] == ["item/bad"]
    full = Warehouse(spark, f"{tmp_path}/full")
    full.full_build(wh.ledgers())
    for name in Marts.NAMES:
        assert Counter(wh.mart(name).select(full.mart(name).columns).collect()) == Counter(full.mart(name).collect()), name
    assert wh.reload_changed(table, RUN + dt.timedelta(days=1)).count() == 0
    refilled = spark.createDataFrame([("item/gone", 1, item(3, id=9))], LINES_SCHEMA)
    assert wh.load(refilled, RUN + dt.timedelta(days=2)).count() == 1 and wh.ledger("item").where("id = 9").count() == 1


def test_failures_that_a_run_brings_changes_or_cures(spark, tmp_path):
    wh = warehouse(spark, tmp_path, [(7, item(0, id=7), "item/a", dt.datetime(2024, 1, 2)), (8, item(1, id=8, height=None), "item/a", dt.datetime(2024, 1, 2))])
    before = wh.marts()
    high = [{"base_stat": 999, "effort": 0, "stat": golden.link("stat", 1, "hp")}]
    new = [item(0, id=7, name="unique"), item(0, id=9, name="brook", stats=high, types=[{"slot": 1, "type": golden.link("category", 77, "Tide ")}])]
    wh.load(spark.createDataFrame([("item/b", i, text) for i, text in enumerate(new)], LINES_SCHEMA), RUN)
    wh.refresh(wh.ledgers())
    assert {tuple(r) for r in failure_changes(before, wh.marts()).select("table_name", "column_name", "check_name", "value", "n_before", "n_after").collect()} == {
        ("dim_item", "item_name", "unique", "anvil", 2, 0),
        ("dim_item", "item_name", "unique", "brook", 2, 3),
        ("bridge_item_category", "category_name", "relationships", "Tide ", 0, 1),
        ("fact_item_stats", "*", "stat_bounds", "9", 0, 1),
    }


def test_categories_month_by_month(spark):
    row = lambda i, text, month, day=1: (i, text, "f", dt.datetime(2024, month, day))
    types = lambda *names: [{"slot": n, "type": golden.link("category", 1, name)} for n, name in enumerate(names, 1)]
    stats = lambda hp: [{"base_stat": hp, "effort": 0, "stat": golden.link("stat", 1, "hp")}]
    items = [
        row(1, item(0, types=types("red", "red", None), stats=stats(10)), 1, 1), row(1, item(0, types=types("blue"), stats=stats(5)), 1, 31),
        row(1, item(0, types=types("red", "red"), stats=stats(20)), 3), row(2, item(1, types=types("red"), stats=stats(35)), 3),
        row(2, item(1, types=types("red"), stats=[]), 5), row(None, item(2, types=types("red"), stats=stats(99)), 3),
    ]
    categories = [row(1, '{"name": "red"}', 1), row(2, '{"name": "blue"}', 2), row(2, '{"name": "navy"}', 5), row(3, "{}", 5)]
    found = category_stats_history(spark.createDataFrame(items, LEDGER_SCHEMA), spark.createDataFrame(categories, LEDGER_SCHEMA))
    assert {(r.month.month, r.category_name): (r.total_items, r.avg_hp) for r in found.collect()} == {
        (1, "red"): (0, None), (2, "red"): (0, None), (2, "blue"): (1, 5.0), (3, "red"): (2, 25.0), (3, "blue"): (0, None),
        (5, "red"): (2, 20.0), (5, "navy"): (0, None), (5, None): (0, None),
    }
    nothing = spark.createDataFrame([], LEDGER_SCHEMA)
    assert category_stats_history(nothing, nothing).count() == 0


def test_best_counters_equal_a_comparison_of_all_pairs(spark):
    pick, names = random.Random(4), ["red", "blue", "green", "grey", "odd"]
    lists = ("no_damage_from", "half_damage_from", "double_damage_from")
    documents = [{"name": n, "damage_relations": {k: [{"name": x} for x in pick.sample(names[:4], 2)] for k in lists}} for n in names[:3]]
    categories = spark.createDataFrame([(i, json.dumps(d), "f", RUN) for i, d in enumerate(documents)], LEDGER_SCHEMA)
    for count in (3, 60):  # with few items, those that do no damage are ranked too
        attack = {i: pick.choice([0, 10, 20, 40]) for i in range(count)}
        held = {i: set(pick.sample([*names, None], pick.randint(0, 2))) for i in attack}
        items = spark.createDataFrame([(i,) for i in [*attack, None]], "item_id long")
        fact = spark.createDataFrame([*attack.items(), (None, 90)], "item_id long, stat_attack long")
        bridge = spark.createDataFrame([(i, n) for i, own in held.items() for n in own] + [(None, "red")], "item_id long, category_name string")
        factor = {(r.item_id, r.attacker_category): r.multiplier for r in item_matchups(bridge, categories).collect()}
        expected = {}
        for i in attack:
            hits = sorted((-attack[a] * max((factor.get((i, n), 1.0) for n in held[a]), default=1.0), a) for a in attack if a != i)
            expected |= {(i, rank): (a, -hit) for rank, (hit, a) in enumerate(hits[:5], 1)}
        found = {(r.item_id, r["rank"]): (r.attacker_id, r.strength) for r in best_counters(items, fact, bridge, categories).collect()}
        assert found == expected
