"""How strongly each attacking category hits each item, and which items use that best."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Lists of a category's damage relations that name its attackers, and the share of damage these deal.
DAMAGE_TAKEN = {"no_damage_from": 0.0, "half_damage_from": 0.5, "double_damage_from": 2.0}


def damage_factors(categories: DataFrame) -> DataFrame:
    """Distinct ``(category_name, attacker_category, factor)`` of category documents in ``raw_payload``.

    Absent lists and links without a string name add nothing; documents of one name count as one category.
    """
    doc = F.try_parse_json("raw_payload")

    def attackers(name: str, factor: float) -> F.Column:
        links = F.coalesce(F.try_variant_get(doc, f"$.damage_relations.{name}", "array<variant>"), F.array().cast("array<variant>"))
        named = F.filter(links, lambda v: F.schema_of_variant(F.try_variant_get(v, "$.name", "variant")) == "STRING")
        return F.transform(named, lambda v: F.struct(F.try_variant_get(v, "$.name", "string").alias("attacker_category"), F.lit(factor).alias("factor")))

    every = F.concat(*(attackers(name, factor) for name, factor in DAMAGE_TAKEN.items()))
    rows = categories.select(F.from_json("raw_payload", "name string")["name"].alias("category_name"), F.explode(every).alias("a"))
    return rows.select("category_name", "a.*").distinct()


def item_matchups(bridge: DataFrame, categories: DataFrame) -> DataFrame:
    """``(item_id, attacker_category, multiplier)``: the product of the factors over the item's categories."""
    held = bridge.where("item_id is not null").select("item_id", "category_name").distinct()
    hits = held.join(damage_factors(categories), "category_name")
    return hits.groupBy("item_id", "attacker_category").agg(F.product("factor").alias("multiplier"))


def _first_per(df: DataFrame, group: str, order: list[F.Column], k: int) -> DataFrame:
    """The first ``k`` rows of each group; Spark keeps no more than ``k`` per task before its shuffle."""
    return df.withColumn("_at", F.row_number().over(Window.partitionBy(group).orderBy(*order))).where(F.col("_at") <= k)


def best_counters(dim_item: DataFrame, fact: DataFrame, bridge: DataFrame, categories: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` other items that hit each item hardest: ``(item_id, rank, attacker_id, strength)``.

    Strength is an attacker's attack (never negative) times the greatest multiplier among its categories; a category
    that the item's documents do not list, or none at all, has 1. Equal strengths rank by id.

    Items never meet one by one. Those with the same categories share one list of attackers, and for such
    a list only the ``k + 1`` strongest attackers of each category can matter (one may be the item itself),
    with the ``k + 1`` smallest ids for categories that do no damage. All lists are as small as the lookup of categories.
    """
    factors = damage_factors(categories)
    listed = [r[0] for r in factors.select("attacker_category").distinct().orderBy("attacker_category").collect()]
    place = lambda name: F.coalesce(F.array_position(F.array(*map(F.lit, listed)).cast("array<string>"), F.col(name)), F.lit(0)).cast("int")

    links = bridge.select("item_id", place("category_name").alias("attack_type"))
    attackers = fact.where("item_id is not null").select("item_id", "stat_attack").join(links, "item_id", "left")
    attackers = attackers.select(F.col("item_id").alias("attacker_id"), "stat_attack", F.coalesce("attack_type", F.lit(0)).alias("attack_type")).distinct()
    strongest = _first_per(attackers, "attack_type", [F.desc("stat_attack"), F.asc("attacker_id")], k + 1)
    candidates = strongest.unionByName(_first_per(attackers, "attack_type", [F.asc("attacker_id")], k + 1)).drop("_at")

    held = bridge.join(factors.select("category_name").distinct(), "category_name", "left_semi")
    held = held.groupBy("item_id").agg(F.array_sort(F.collect_set("category_name")).alias("held"))
    items = dim_item.where("item_id is not null").select("item_id").join(held, "item_id", "left")
    items = items.select("item_id", F.coalesce("held", F.array().cast("array<string>")).alias("held"))
    defences = items.select("held").distinct()
    multipliers = item_matchups(defences.select(F.col("held").alias("item_id"), F.explode("held").alias("category_name")), categories)
    multipliers = multipliers.select(F.col("item_id").alias("held"), place("attacker_category").alias("attack_type"), "multiplier")
    every = defences.select("held", F.explode(F.sequence(F.lit(0), F.lit(len(listed)))).alias("attack_type"))
    hits = every.join(multipliers, ["held", "attack_type"], "left").join(candidates, "attack_type")
    best = hits.groupBy("held", "attacker_id", "stat_attack").agg(F.max(F.coalesce("multiplier", F.lit(1.0))).alias("factor"))
    best = best.select("held", "attacker_id", (F.col("stat_attack") * F.col("factor")).alias("strength"))
    ranked = _first_per(best, "held", [F.desc("strength"), F.asc("attacker_id")], k + 1)
    lists = ranked.groupBy("held").agg(F.array_sort(F.collect_list(F.struct("_at", "attacker_id", "strength"))).alias("attackers"))
    others = F.slice(F.filter("attackers", lambda a: a["attacker_id"] != F.col("item_id")), 1, k)
    rows = items.join(lists, "held").select("item_id", F.posexplode(others).alias("at", "a"))
    return rows.select("item_id", (F.col("at") + 1).alias("rank"), "a.attacker_id", "a.strength")
