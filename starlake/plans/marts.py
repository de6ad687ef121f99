"""Star-schema marts: three dimensions, the stats fact, two bridges and the category aggregate.

Every model is a function from staging (or other marts) to a DataFrame; writing is the caller's
choice. None of them shuffles except the aggregate: the fact pivots each item's stats array in
place with higher-order functions, and the bridges unnest arrays row by row.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlake.functions import round_half_away

# Stat names pivoted into fact columns, in column order (name in the document -> fact column).
STAT_COLUMNS = (
    ("hp", "stat_hp"),
    ("attack", "stat_attack"),
    ("defense", "stat_defense"),
    ("special-attack", "stat_special_attack"),
    ("special-defense", "stat_special_defense"),
    ("speed", "stat_speed"),
)
STAT_FIELDS = tuple(column for _, column in STAT_COLUMNS)


def dim_item(stg_item: DataFrame) -> DataFrame:
    """Item dimension, one row per staged item (overwrite-in-place, key ``item_id``)."""
    return stg_item.select("item_id", "item_name", "height", "weight", "base_experience", "ingested_at")


def dim_category(stg_category: DataFrame) -> DataFrame:
    """Category dimension (key ``category_id``)."""
    return stg_category.select("category_id", "category_name", "ingested_at")


def dim_trait(stg_trait: DataFrame) -> DataFrame:
    """Trait dimension (key ``trait_id``)."""
    return stg_trait.select("trait_id", "trait_name", "is_main_series", "ingested_at")


def stat_sum(stats: Column, name: str) -> Column:
    """Sum of ``base_stat`` over elements named exactly ``name``; 0 when there is none."""
    return F.aggregate(
        stats,
        F.lit(0).cast("bigint"),
        lambda acc, s: acc + F.when(s["stat_name"] == name, F.coalesce(s["base_stat"].cast("bigint"), F.lit(0))).otherwise(0),
    )


def fact_item_stats(stg_item: DataFrame) -> DataFrame:
    """One row per item with a non-empty stats array: the six named stats pivoted to columns.

    A repeated name is summed, a missing one is 0 and unknown names are ignored.
    """
    with_stats = stg_item.where(F.size("stats") > 0)
    return with_stats.select(
        "item_id",
        *[stat_sum(F.col("stats"), name).alias(column) for name, column in STAT_COLUMNS],
        "ingested_at",
    )


def bridge_item_category(stg_item: DataFrame) -> DataFrame:
    """One row per category link of each item; ``is_primary`` marks slot 1."""
    links = stg_item.select("item_id", F.explode("types").alias("t"), "ingested_at")
    return links.select(
        "item_id",
        F.col("t.category_name").alias("category_name"),
        F.col("t.slot").alias("category_slot"),
        (F.col("t.slot") == 1).alias("is_primary"),
        "ingested_at",
    )


def bridge_item_trait(stg_item: DataFrame) -> DataFrame:
    """One row per trait link of each item, with its hidden flag and slot."""
    links = stg_item.select("item_id", F.explode("traits").alias("t"), "ingested_at")
    return links.select(
        "item_id",
        F.col("t.trait_name").alias("trait_name"),
        F.col("t.is_hidden").alias("is_hidden"),
        F.col("t.slot").alias("trait_slot"),
        "ingested_at",
    )


def agg_category_stats(dim_category: DataFrame, bridge: DataFrame, fact: DataFrame) -> DataFrame:
    """Per-category profile: distinct linked items and rounded average stats over all slots.

    Links are joined to facts and aggregated per category name first; only the small per-name
    result meets the dimension's distinct names, in a right join that keeps empty categories
    (count 0, NULL averages). Links to names the dimension lacks drop out there.
    """
    joined = bridge.select("item_id", "category_name").join(
        fact.select("item_id", "stat_hp", "stat_attack", "stat_defense", "stat_speed"), "item_id", "left"
    )
    per_name = joined.groupBy("category_name").agg(
        F.count_distinct("item_id").alias("total_items"),
        F.avg("stat_hp").alias("avg_hp"),
        F.avg("stat_attack").alias("avg_attack"),
        F.avg("stat_defense").alias("avg_defense"),
        F.avg("stat_speed").alias("avg_speed"),
    )
    names = dim_category.select("category_name").distinct()
    profile = per_name.join(names, "category_name", "right")
    return profile.select(
        "category_name",
        F.coalesce("total_items", F.lit(0)).cast("bigint").alias("total_items"),
        *[round_half_away(c).alias(c) for c in ("avg_hp", "avg_attack", "avg_defense", "avg_speed")],
    )


def trait_profile(dim_trait: DataFrame, bridge: DataFrame) -> DataFrame:
    """Per trait: distinct linked items and distinct items holding it as hidden."""
    per_name = bridge.groupBy("trait_name").agg(
        F.count_distinct("item_id").alias("total_items"),
        F.count_distinct(F.when(F.col("is_hidden"), F.col("item_id"))).alias("hidden_items"),
    )
    profile = dim_trait.select("trait_id", "trait_name").join(per_name, "trait_name", "left")
    return profile.select(
        "trait_id",
        "trait_name",
        F.coalesce("total_items", F.lit(0)).cast("bigint").alias("total_items"),
        F.coalesce("hidden_items", F.lit(0)).cast("bigint").alias("hidden_items"),
    )


@dataclass
class Marts:
    """The seven mart tables of one warehouse state."""

    dim_item: DataFrame
    dim_category: DataFrame
    dim_trait: DataFrame
    fact_item_stats: DataFrame
    bridge_item_category: DataFrame
    bridge_item_trait: DataFrame
    agg_category_stats: DataFrame

    NAMES = (
        "dim_item",
        "dim_category",
        "dim_trait",
        "fact_item_stats",
        "bridge_item_category",
        "bridge_item_trait",
        "agg_category_stats",
    )

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in self.NAMES}


def full_build(stg_item_df: DataFrame, stg_category_df: DataFrame, stg_trait_df: DataFrame) -> Marts:
    """All marts built in full from staging (the first run of a warehouse)."""
    dim_c = dim_category(stg_category_df)
    bridge_c = bridge_item_category(stg_item_df)
    fact = fact_item_stats(stg_item_df)
    return Marts(
        dim_item=dim_item(stg_item_df),
        dim_category=dim_c,
        dim_trait=dim_trait(stg_trait_df),
        fact_item_stats=fact,
        bridge_item_category=bridge_c,
        bridge_item_trait=bridge_item_trait(stg_item_df),
        agg_category_stats=agg_category_stats(dim_c, bridge_c, fact),
    )


def all_rows(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Rows of all marts in one table: table_name and every mart's columns, NULL where a mart lacks one."""
    named = [mart.select(F.lit(name).alias("table_name"), "*") for name, mart in marts.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), named)
