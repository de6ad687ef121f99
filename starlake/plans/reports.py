"""The three analysis reports and the documented ad-hoc top-k query.

Every ordering ends in key tie-breakers and puts NULL last, so the rows kept at a limit are
always the same. Limits are planned as ``TakeOrderedAndProject``: each task keeps its own top
rows and only those reach the final merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlake.functions import round_half_away, safe_ratio
from starlake.operators.topk import top_k


def report_top_category(agg: DataFrame) -> DataFrame:
    """The category with the highest average attack, with its member count (links of all slots)."""
    best = agg.orderBy(F.col("avg_attack").desc_nulls_last(), F.col("category_name").asc()).limit(1)
    return best.select("category_name", "total_items", "avg_attack")


def _primary_links(bridge: DataFrame) -> DataFrame:
    return bridge.where(F.col("is_primary")).select("item_id", F.col("category_name").alias("primary_category"))


def report_heaviest(dim_item: DataFrame, bridge: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` heaviest items with their primary category; two primary links list an item twice."""
    joined = dim_item.select("item_id", "item_name", "weight").join(_primary_links(bridge), "item_id", "inner")
    order = [F.col("weight").desc_nulls_last(), F.col("item_id").asc(), F.col("primary_category").asc()]
    return top_k(joined.select("item_id", "item_name", "weight", "primary_category"), order, k)


def report_ratio(dim_item: DataFrame, fact: DataFrame, bridge: DataFrame, k: int = 5, min_attack: int = 100) -> DataFrame:
    """Highest attack/defense ratios among items with attack strictly above ``min_attack``.

    The ratio is rounded to two places before ordering; a zero defense gives NULL, ranked last.
    """
    strong = fact.where(F.col("stat_attack") > min_attack).select(
        "item_id", F.col("stat_attack").alias("attack"), F.col("stat_defense").alias("defense")
    )
    joined = (
        dim_item.select("item_id", "item_name")
        .join(strong, "item_id", "inner")
        .join(_primary_links(bridge), "item_id", "inner")
        .withColumn("ratio", round_half_away(safe_ratio("attack", "defense")))
    )
    order = [F.col("ratio").desc_nulls_last(), F.col("item_id").asc(), F.col("primary_category").asc()]
    cols = ["item_id", "item_name", "primary_category", "attack", "defense", "ratio"]
    return top_k(joined.select(*cols), order, k)


def top_k_report(df: DataFrame, measure: str, tie_breaker: str, k: int = 5) -> DataFrame:
    """Top ``k`` rows of a mart by ``measure`` (descending, NULL last), ties by ``tie_breaker``."""
    order = [F.col(measure).desc_nulls_last(), F.col(tie_breaker).asc()]
    return top_k(df, order, k)
