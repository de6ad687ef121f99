"""A six-item warehouse with known answers. All names and values are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

DAY1 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
API = "https://api.example.test/v2"

CATEGORIES = {1: "ember", 2: "tide", 3: "stone", 4: "gale", 5: "void"}
TRAITS = {1: "grit", 2: "glow", 3: "flow"}
STAT_NAMES = ("hp", "attack", "defense", "special-attack", "special-defense", "speed")

# id, name, height, weight, base_experience, six stats, category ids by slot, traits as (id, slot, hidden)
ITEMS = [
    (1, "anvil", 10, 900, 50, (50, 120, 60, 40, 40, 30), (1, 3), ((1, 1, False), (2, 3, True))),
    (2, "brook", 5, 100, None, (60, 100, 50, 70, 70, 90), (2,), ((3, 1, False),)),
    (3, "crag", 20, 2100, 80, (80, 102, 80, 30, 50, 20), (3,), ((1, 1, False),)),
    (4, "dart", 3, 20, 40, (30, 130, 40, 60, 30, 140), (1, 4), ((2, 1, False),)),
    (5, "eddy", 8, 450, 60, (70, 55, 90, 80, 85, 50), (2, 3), ((3, 1, False), (1, 3, True))),
    (6, "flint", 12, 700, 70, (65, 101, 101, 45, 45, 60), (3,), ((1, 1, False),)),
]


def link(entity: str, i: int, name: str) -> dict:
    return {"name": name, "url": f"{API}/{entity}/{i}/"}


def item_doc(i, name, height, weight, base_exp, stats, cats, traits) -> dict:
    return {
        "id": i,
        "name": name,
        "height": height,
        "weight": weight,
        "base_experience": base_exp,
        "abilities": [
            {"ability": link("trait", t, TRAITS[t]), "is_hidden": hidden, "slot": slot} for t, slot, hidden in traits
        ],
        "stats": [
            {"base_stat": v, "effort": 0, "stat": link("stat", k + 1, STAT_NAMES[k])} for k, v in enumerate(stats)
        ],
        "types": [{"slot": s + 1, "type": link("category", c, CATEGORIES[c])} for s, c in enumerate(cats)],
    }


def category_doc(i: int, name: str) -> dict:
    lists = ["no_damage_to", "half_damage_to", "double_damage_to", "no_damage_from", "half_damage_from", "double_damage_from"]
    return {"id": i, "name": name, "damage_relations": {k: [] for k in lists}, "members": []}


def trait_doc(i: int, name: str) -> dict:
    return {
        "id": i,
        "name": name,
        "is_main_series": name != "flow",
        "generation": {"name": "generation-i", "url": f"{API}/generation/1/"},
        "effect_entries": [],
        "flavor_text_entries": [],
        "members": [],
    }


def ledger_rows(entity: str, docs: list[dict], loaded_at=DAY1) -> list[tuple]:
    source = f"{entity}/year=2024/month=01/day=01/extract_1704067200.jsonl"
    return [(d.get("id"), json.dumps(d), source, loaded_at) for d in docs]


def ledgers(spark):
    schema = "id bigint, raw_payload string, source_file string, loaded_at timestamp"
    return {
        "item": spark.createDataFrame(ledger_rows("item", [item_doc(*r) for r in ITEMS]), schema),
        "category": spark.createDataFrame(ledger_rows("category", [category_doc(i, n) for i, n in CATEGORIES.items()]), schema),
        "trait": spark.createDataFrame(ledger_rows("trait", [trait_doc(i, n) for i, n in TRAITS.items()]), schema),
    }
