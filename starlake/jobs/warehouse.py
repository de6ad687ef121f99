"""Jobs of the warehouse built in full from the raw ledgers: staging, marts, reports and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starlake.jobs.lake import input_warehouse
from starlake.plans import checks, marts, matchups, reports, staging
from starlake.plans.warehouse import AGGREGATE_SOURCES
from starlake.sources.tables import read_input_ledger


def _item_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input_ledger(spark, data_dir, "item")


def _full_marts(spark: SparkSession, data_dir: str) -> marts.Marts:
    return marts.full_build(
        staging.stg_item(_item_ledger(spark, data_dir)),
        staging.stg_category(read_input_ledger(spark, data_dir, "category")),
        staging.stg_trait(read_input_ledger(spark, data_dir, "trait")),
    )


def _stored(spark: SparkSession, data_dir: str, name: str, *sources: str) -> DataFrame:
    wh = input_warehouse(spark, data_dir, name)
    wh.full_build(wh.ledgers(), only=[*sources, name])
    return wh.mart(name)


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest item ledger row per id, four envelope columns unchanged."""
    return staging.latest_versions(_item_ledger(spark, data_dir))


def stg_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest typed version of each item."""
    return staging.stg_item(_item_ledger(spark, data_dir))


def stg_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest version of each category."""
    return staging.stg_category(read_input_ledger(spark, data_dir, "category"))


def stg_trait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest typed version of each trait."""
    return staging.stg_trait(read_input_ledger(spark, data_dir, "trait"))


def dim_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item dimension, built in full and stored as a table."""
    return _stored(spark, data_dir, "dim_item")


def dim_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category dimension, built in full and stored as a table."""
    return _stored(spark, data_dir, "dim_category")


def dim_trait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trait dimension, built in full and stored as a table."""
    return _stored(spark, data_dir, "dim_trait")


def fact_item_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stats fact, built in full and stored as a table."""
    return _stored(spark, data_dir, "fact_item_stats")


def bridge_item_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item-category bridge, built in full and stored as a table."""
    return _stored(spark, data_dir, "bridge_item_category")


def bridge_item_trait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item-trait bridge, built in full and stored as a table."""
    return _stored(spark, data_dir, "bridge_item_trait")


def agg_category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-category profile, built in full and stored as a table with the marts that it reads."""
    return _stored(spark, data_dir, "agg_category_stats", *sorted(AGGREGATE_SOURCES))


def trait_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-trait counts of linked and hidden-linked items."""
    stg = stg_item(spark, data_dir)
    return marts.trait_profile(marts.dim_trait(stg_trait(spark, data_dir)), marts.bridge_item_trait(stg))


def item_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Damage multiplier of each attacking category against each item."""
    categories = staging.latest_versions(read_input_ledger(spark, data_dir, "category"))
    return matchups.item_matchups(marts.bridge_item_category(stg_item(spark, data_dir)), categories)


def best_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five items that hit each item hardest."""
    stg = stg_item(spark, data_dir)
    categories = staging.latest_versions(read_input_ledger(spark, data_dir, "category"))
    return matchups.best_counters(marts.dim_item(stg), marts.fact_item_stats(stg), marts.bridge_item_category(stg), categories)


def report_top_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category with the highest average attack."""
    return reports.report_top_category(_full_marts(spark, data_dir).agg_category_stats)


def report_heaviest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five heaviest items with their primary category."""
    stg = stg_item(spark, data_dir)
    return reports.report_heaviest(marts.dim_item(stg), marts.bridge_item_category(stg))


def report_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five highest attack/defense ratios among items with attack above 100."""
    stg = stg_item(spark, data_dir)
    return reports.report_ratio(marts.dim_item(stg), marts.fact_item_stats(stg), marts.bridge_item_category(stg))


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five categories of the aggregate by average attack."""
    return reports.top_k_report(_full_marts(spark, data_dir).agg_category_stats, "avg_attack", "category_name", 5)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated values in the seven unique columns of the full-build marts."""
    return checks.check_unique(_full_marts(spark, data_dir).as_dict())


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of the fourteen not-null columns of the full-build marts."""
    return checks.check_not_null(_full_marts(spark, data_dir).as_dict())


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphan child values of the five relationships of the full-build marts."""
    return checks.check_relationships(_full_marts(spark, data_dir).as_dict())


def check_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows with a stat outside 1..255."""
    return checks.check_bounds(marts.fact_item_stats(stg_item(spark, data_dir)))


def quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 27 data checks of the full-build marts."""
    return checks.quality_suite(spark, _full_marts(spark, data_dir).as_dict())


# The documented ad-hoc query: top categories of the aggregate by average attack.
CATALOG_EXAMPLE = (
    "SELECT category_name, total_items, avg_attack FROM agg_category_stats "
    "ORDER BY avg_attack DESC NULLS LAST, category_name LIMIT 5"
)


def catalog_sql(spark: SparkSession, data_dir: str, query: str = CATALOG_EXAMPLE) -> DataFrame:
    """Register raw, staging and mart tables as views and run ``query`` over them."""
    from starlake.plans.catalog import register

    ledgers = {e: read_input_ledger(spark, data_dir, e) for e in ("item", "category", "trait")}
    register(spark, ledgers)
    return spark.sql(query)
