"""Staging: the latest typed version of each entity, read from its raw ledger.

Each model first keeps the newest ledger row per id (loaded_at, then source_file, then
raw_payload, all descending) and only then parses JSON, so only one document per id is parsed.
Payload leaves are parsed as text and coerced with the lax contract rules, because a document
that passed the contract may hold ``"7"`` or ``7.0`` for an integer and ``"true"`` for a boolean.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlake.functions import lax_bool, lax_int
from starlake.operators.dedup import latest_per_key

# Ledger order of versions: newest load first, then the greater file, then the greater text.
VERSION_ORDER = ("loaded_at", "source_file", "raw_payload")

# Parts of an item document that staging reads; every leaf is text, typed afterwards.
ITEM_DOC_SCHEMA = (
    "name string, height string, weight string, base_experience string, "
    "stats array<struct<base_stat:string, stat:struct<name:string>>>, "
    "types array<struct<slot:string, type:struct<name:string>>>, "
    "abilities array<struct<ability:struct<name:string>, is_hidden:string, slot:string>>"
)
CATEGORY_DOC_SCHEMA = "name string"
TRAIT_DOC_SCHEMA = "name string, is_main_series string"


def latest_versions(ledger: DataFrame) -> DataFrame:
    """Newest row of each id of a raw ledger, the four envelope columns unchanged."""
    latest = latest_per_key(ledger.select("id", *VERSION_ORDER), ["id"], VERSION_ORDER)
    return latest.select("id", "raw_payload", "source_file", "loaded_at")


def parse_item(versions: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Type item ledger rows into the staging shape (one output row per input row).

    Columns named in ``keep`` are passed through after the staging columns.
    """
    doc = F.from_json("raw_payload", ITEM_DOC_SCHEMA)
    parsed = versions.select(
        F.col("id").alias("item_id"), doc.alias("d"), F.col("loaded_at").alias("ingested_at"), *keep
    )
    stats = F.transform(
        "d.stats",
        lambda s: F.struct(s["stat"]["name"].alias("stat_name"), lax_int(s["base_stat"]).alias("base_stat")),
    )
    types = F.transform(
        "d.types",
        lambda t: F.struct(lax_int(t["slot"]).alias("slot"), t["type"]["name"].alias("category_name")),
    )
    traits = F.transform(
        "d.abilities",
        lambda a: F.struct(
            lax_int(a["slot"]).alias("slot"),
            a["ability"]["name"].alias("trait_name"),
            lax_bool(a["is_hidden"]).alias("is_hidden"),
        ),
    )
    return parsed.select(
        "item_id",
        F.col("d.name").alias("item_name"),
        lax_int("d.height").alias("height"),
        lax_int("d.weight").alias("weight"),
        lax_int("d.base_experience").alias("base_experience"),
        stats.alias("stats"),
        types.alias("types"),
        traits.alias("traits"),
        "ingested_at",
        *keep,
    )


def stg_item(item_ledger: DataFrame) -> DataFrame:
    """Latest typed version of each item, with stats, categories and traits as arrays."""
    return parse_item(latest_versions(item_ledger))


def stg_category(category_ledger: DataFrame) -> DataFrame:
    """Latest version of each category: ``(category_id, category_name, ingested_at)``."""
    latest = latest_versions(category_ledger)
    doc = F.from_json("raw_payload", CATEGORY_DOC_SCHEMA)
    return latest.select(
        F.col("id").alias("category_id"),
        doc["name"].alias("category_name"),
        F.col("loaded_at").alias("ingested_at"),
    )


def stg_trait(trait_ledger: DataFrame) -> DataFrame:
    """Latest typed version of each trait: ``(trait_id, trait_name, is_main_series, ingested_at)``."""
    latest = latest_versions(trait_ledger)
    doc = F.from_json("raw_payload", TRAIT_DOC_SCHEMA)
    return latest.select(
        F.col("id").alias("trait_id"),
        doc["name"].alias("trait_name"),
        lax_bool(doc["is_main_series"]).alias("is_main_series"),
        F.col("loaded_at").alias("ingested_at"),
    )
