"""Monitoring and analysis jobs over the raw ledgers and full-build marts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlake.plans import approximate, category_history, closure, fields, history, marts, monitoring, staging
from starlake.sources.listing import listing_urls
from starlake.sources.tables import ENTITIES, read_input_ledger, read_table

# Freshness is judged at this time against this limit.
CHECK_TIME = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
FRESHNESS_LIMIT = dt.timedelta(hours=24)


def _ledgers(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {e: read_input_ledger(spark, data_dir, e) for e in ENTITIES}


def payload_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field and JSON type in all loaded documents, with their number and their first and last load."""
    return fields.payload_fields(_ledgers(spark, data_dir))


def ledger_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents loaded more than once per id."""
    return monitoring.ledger_duplicates(_ledgers(spark, data_dir))


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledgers whose newest load is older than 24 hours at the check time."""
    return monitoring.source_freshness(spark, _ledgers(spark, data_dir), CHECK_TIME, FRESHNESS_LIMIT)


def daily_volume_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load days below the previous seven days' average, per entity."""
    return monitoring.daily_volume_drop(_ledgers(spark, data_dir))


def approx_top_refreshed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item ids holding at least 1% of the item ledger's rows."""
    return monitoring.refresh_hot_spots(read_input_ledger(spark, data_dir, "item"), 0.01)


def approx_daily_distinct_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and estimated distinct ids per entity and UTC load date."""
    return monitoring.approx_daily_distinct_ids(_ledgers(spark, data_dir))


def approx_category_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct items per category name of the item-category bridge."""
    bridge = marts.bridge_item_category(staging.stg_item(read_input_ledger(spark, data_dir, "item")))
    return approximate.approx_members(bridge, "category_name", "item_id")


def approx_stat_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of attack per primary category."""
    stg = staging.stg_item(read_input_ledger(spark, data_dir, "item"))
    primary = marts.bridge_item_category(stg).where(F.col("is_primary")).select("item_id", "category_name")
    joined = marts.fact_item_stats(stg).select("item_id", "stat_attack").join(primary, "item_id", "inner")
    result = approximate.approx_quantiles(joined, "category_name", "stat_attack", {"p50_attack": 0.5, "p90_attack": 0.9})
    return result.select("category_name", F.col("n").cast("bigint").alias("n"), "p50_attack", "p90_attack")


def item_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change history of every item's descriptive attributes."""
    return history.item_versions(read_input_ledger(spark, data_dir, "item"))


def category_stats_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member count and average stats of each category at the end of every month with a load."""
    return category_history.category_stats_history(read_input_ledger(spark, data_dir, "item"), read_input_ledger(spark, data_dir, "category"))


def link_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entities reachable from the listing through document links, with their depth."""
    from starlake.session import checkpoint_root

    checkpoint_root(spark)
    listed = listing_urls(read_table(spark, data_dir, "listing_pages"))
    return closure.link_closure(listed, _ledgers(spark, data_dir))
