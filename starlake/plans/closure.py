"""Reachability over the links between documents, from the listing outwards.

Nodes are (entity, id). Items link to their categories and traits; categories and traits link
back to their member items. Edges come from the latest document of each id. The search is a
breadth-first loop of joins: each round joins the frontier with the edge table and keeps nodes
not seen before. The number of rounds is the graph's depth, not its size, and the visited set is
checkpointed every round so its lineage stays short.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlake.functions import url_id
from starlake.plans.extraction import known_ids
from starlake.plans.staging import latest_versions

# (source entity, array of links, path of the URL inside an element, target entity)
LINK_PATHS = (
    ("item", "$.types", "$.type.url", "category"),
    ("item", "$.abilities", "$.ability.url", "trait"),
    ("category", "$.members", "$.item.url", "item"),
    ("trait", "$.members", "$.item.url", "item"),
)


def edges(ledgers: dict[str, DataFrame]) -> DataFrame:
    """Distinct edges ``(entity, id, dst_entity, dst_id)`` from the latest document of every id."""
    frames = []
    latest = {e: latest_versions(df).where(F.col("id").isNotNull()) for e, df in ledgers.items()}
    for source, array_path, url_path, target in LINK_PATHS:
        doc = F.try_parse_json("raw_payload")
        elements = latest[source].select("id", F.explode(F.try_variant_get(doc, array_path, "array<variant>")).alias("e"))
        url = F.try_variant_get("e", url_path, "variant")
        frames.append(
            elements.where(F.schema_of_variant(url) == "STRING").select(
                F.lit(source).alias("entity"),
                "id",
                F.lit(target).alias("dst_entity"),
                url_id(F.try_variant_get("e", url_path, "string")).alias("dst_id"),
            )
        )
    return reduce(DataFrame.unionByName, frames).where(F.col("dst_id").isNotNull()).distinct()


def reachable(starts: DataFrame, graph: DataFrame) -> DataFrame:
    """Nodes reachable from ``starts (entity, id)`` with their fewest-edge ``depth``."""
    visited = starts.select("entity", "id").distinct().withColumn("depth", F.lit(0)).checkpoint()
    frontier, depth = visited, 0
    while True:
        depth += 1
        step = frontier.join(graph, ["entity", "id"], "inner").select(
            F.col("dst_entity").alias("entity"), F.col("dst_id").alias("id")
        )
        new = step.distinct().join(visited, ["entity", "id"], "left_anti").withColumn("depth", F.lit(depth)).checkpoint()
        if new.isEmpty():
            return visited
        visited = visited.unionByName(new)
        frontier = new


def link_closure(listed_ids: DataFrame, ledgers: dict[str, DataFrame]) -> DataFrame:
    """Every node reachable from the listed item ids, with depth and whether its ledger has the id."""
    starts = listed_ids.where(F.col("item_id").isNotNull()).select(F.lit("item").alias("entity"), F.col("item_id").alias("id"))
    nodes = reachable(starts, edges(ledgers).checkpoint())
    documented = known_ids(ledgers).withColumn("has_document", F.lit(True))
    return nodes.join(documented, ["entity", "id"], "left").select(
        "entity", "id", F.col("depth").cast("int").alias("depth"), F.coalesce("has_document", F.lit(False)).alias("has_document")
    )
