"""Tables in hash buckets: merges touch only the buckets of their keys and give what whole tables give."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import pytest

from starlake.jobs import incremental
from starlake.operators.incremental import replace_keys, upsert
from starlake.plans.checks import quality_suite
from starlake.plans.marts import Marts
from starlake.plans.running_checks import TALLIES
from starlake.plans.store import BucketStore, TableStore
from starlake.plans.warehouse import Warehouse
from tests import golden

ROWS = "id long, name string"


def test_a_merge_leaves_other_buckets_alone(spark, tmp_path):
    store = BucketStore(spark, f"{tmp_path}/t", {"items": "id"}, buckets=8)
    items = spark.createDataFrame([(i, "old") for i in range(100)] + [(None, "nobody")], ROWS)
    store.write("items", items)
    before = store.bucket_folders("items")
    assert len(before) == 8
    batch = spark.createDataFrame([(7, "new"), (7, "new"), (None, "somebody")], ROWS)
    store.merge("items", batch, lambda current: upsert(current, batch, ["id"]))
    after = store.bucket_folders("items")
    assert 1 <= sum(after[b] != before[b] for b in before) <= 2
    assert Counter(store.read("items").collect()) == Counter(upsert(items, batch, ["id"]).collect())
    nothing = batch.limit(0)
    store.merge("items", nothing, lambda current: upsert(current, nothing, ["id"]))
    assert store.bucket_folders("items") == after


def test_buckets_may_run_empty(spark, tmp_path):
    store = BucketStore(spark, f"{tmp_path}/t", {"items": "id"}, buckets=4)
    items = spark.createDataFrame([(1, "a"), (2, "b")], ROWS)
    store.write("items", items)
    left = store.merge("items", items, lambda current: replace_keys(current, items.limit(0), items, "id"))
    assert left.columns == ["id", "name"] and left.count() == 0
    assert store.merge("items", items, lambda current: upsert(current, items, ["id"])).count() == 2
    assert store.write("items", items.limit(0)).count() == 0


def test_a_merge_may_only_change_the_keys_it_names(spark, tmp_path):
    store = BucketStore(spark, f"{tmp_path}/t", {"items": "id"}, buckets=64)
    items = spark.createDataFrame([(i, "a") for i in range(50)], ROWS)
    store.write("items", items)
    with pytest.raises(Exception, match="had not named"):
        store.merge("items", items.where("id = 1"), lambda current: upsert(current, items, ["id"]))
    assert store.read("items").count() == 50  # the failed version does not count


def test_a_whole_table_moves_into_buckets_with_its_first_merge(spark, tmp_path):
    items = spark.createDataFrame([(i, "a") for i in range(9)], ROWS)
    TableStore(spark, f"{tmp_path}/t").write("items", items)
    store = BucketStore(spark, f"{tmp_path}/t", {"items": "id"}, buckets=4)
    assert store.read("items").count() == 9 and not store.bucket_folders("items")
    one = items.where("id = 1")
    assert store.merge("items", one, lambda current: upsert(current, one, ["id"])).count() == 9
    assert len(store.bucket_folders("items")) == 4


@pytest.mark.parametrize("replaced", [[], ["bridge_item_category"]])
def test_a_refresh_in_buckets_equals_one_of_whole_tables(spark, tmp_path, replaced):
    ledgers = golden.ledgers(spark)
    changed = {**golden.item_doc(*golden.ITEMS[0]), "types": []}
    late = [(changed["id"], json.dumps(changed), "item/z", dt.datetime(2024, 3, 1)), (None, '{"name": "a"}', "item/z", dt.datetime(2024, 3, 1))]
    later = ledgers | {"item": ledgers["item"].unionByName(spark.createDataFrame(late, ledgers["item"].schema))}
    whole, split = Warehouse(spark, f"{tmp_path}/whole"), Warehouse(spark, f"{tmp_path}/split", buckets=4)
    for wh in (whole, split):
        wh.full_build(ledgers)
        wh.refresh(later, replace_children_of=replaced)
    for name in Marts.NAMES:
        assert Counter(split.mart(name).collect()) == Counter(whole.mart(name).collect()), name


def test_checks_follow_the_changes_of_the_marts(spark, tmp_path):
    ledgers = golden.ledgers(spark)
    wh = Warehouse(spark, f"{tmp_path}/wh", buckets=4)
    full = lambda: Counter(quality_suite(spark, wh.marts()).collect())
    wh.full_build(ledgers)
    assert Counter(wh.check().collect()) == full()
    first = golden.item_doc(*golden.ITEMS[0])
    wrong = {**first, "name": golden.ITEMS[1][1], "weight": None, "stats": [{**s, "base_stat": 999} for s in first["stats"]]}
    states = []
    for day, docs in enumerate([[wrong, {"name": "a"}, {"name": "a"}], [first]], 1):  # one load spoils item 1, the next mends it
        rows = [(d.get("id"), json.dumps(d), f"item/{day}", dt.datetime(2024, 3, day)) for d in docs]
        ledgers["item"] = ledgers["item"].unionByName(spark.createDataFrame(rows, ledgers["item"].schema))
        wh.refresh(ledgers)
        states.append(Counter(wh.check().collect()))
        assert states[-1] == full()
    assert states[0] != states[1]
    wh.store.write("dim_trait", wh.mart("dim_trait").limit(0))  # all links to traits lose their parents
    assert Counter(wh.check().collect()) == full()
    wh.store.write(TALLIES, wh.store.read(TALLIES).limit(0))  # as after a check that never committed its state
    assert Counter(wh.check().collect()) == full() == Counter(wh.check().collect())


def test_a_load_rewrites_the_buckets_of_its_items(spark, data_root):
    rows = incremental.bucketed_upsert(spark, f"{data_root}/sf0.001").collect()
    assert len(rows) == 64 and any(r.rewritten for r in rows)
    assert all(r.rewritten or r.n_changed == 0 for r in rows)
