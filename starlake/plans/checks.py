"""The warehouse's declared data checks: 7 unique, 14 not-null, 5 relationships and the stat bounds."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlake.operators import quality
from starlake.plans.marts import STAT_FIELDS

UNIQUE_TESTS = (
    ("dim_item", "item_id"),
    ("dim_item", "item_name"),
    ("dim_category", "category_id"),
    ("dim_category", "category_name"),
    ("dim_trait", "trait_id"),
    ("dim_trait", "trait_name"),
    ("fact_item_stats", "item_id"),
)

NOT_NULL_TESTS = (
    ("dim_item", "item_id"),
    ("dim_item", "item_name"),
    ("dim_item", "height"),
    ("dim_item", "weight"),
    ("dim_category", "category_id"),
    ("dim_category", "category_name"),
    ("dim_trait", "trait_id"),
    ("dim_trait", "trait_name"),
    ("fact_item_stats", "item_id"),
    ("fact_item_stats", "stat_hp"),
    ("bridge_item_category", "item_id"),
    ("bridge_item_category", "category_name"),
    ("bridge_item_trait", "item_id"),
    ("bridge_item_trait", "trait_name"),
)

# (child table, child column, parent table, parent column); bridges point at names, not ids.
RELATIONSHIP_TESTS = (
    ("fact_item_stats", "item_id", "dim_item", "item_id"),
    ("bridge_item_category", "item_id", "dim_item", "item_id"),
    ("bridge_item_category", "category_name", "dim_category", "category_name"),
    ("bridge_item_trait", "item_id", "dim_item", "item_id"),
    ("bridge_item_trait", "trait_name", "dim_trait", "trait_name"),
)

# Every stat of the fact must lie in 1..255.
STAT_LOW, STAT_HIGH = 1, 255
BOUNDS_TESTS = (("stat_bounds", "fact_item_stats", STAT_FIELDS, STAT_LOW, STAT_HIGH),)


def check_unique(marts: Mapping[str, DataFrame]) -> DataFrame:
    return quality.duplicate_values(marts, UNIQUE_TESTS)


def check_not_null(marts: Mapping[str, DataFrame]) -> DataFrame:
    return quality.null_counts(marts, NOT_NULL_TESTS)


def check_relationships(marts: Mapping[str, DataFrame]) -> DataFrame:
    return quality.orphan_values(marts, RELATIONSHIP_TESTS)


def check_bounds(fact: DataFrame) -> DataFrame:
    return quality.out_of_bounds(fact.select("item_id", *STAT_FIELDS), STAT_FIELDS, STAT_LOW, STAT_HIGH)


def quality_suite(spark: SparkSession, marts: Mapping[str, DataFrame]) -> DataFrame:
    """All 27 checks, one row each, with failure count and verdict."""
    return quality.suite(spark, marts, UNIQUE_TESTS, NOT_NULL_TESTS, RELATIONSHIP_TESTS, BOUNDS_TESTS)


def failing_values(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Every value that fails a check and its rows: ``(table_name, column_name, check_name, value, n)``.

    The value is NULL for a not-null check and the item id for the stat bounds.
    """
    nulls = check_not_null(marts).where("failures > 0").withColumnsRenamed({"failures": "n"}).withColumn("value", F.lit(None).cast("string"))
    bounds = check_bounds(marts["fact_item_stats"]).groupBy(F.col("item_id").cast("string").alias("value")).agg(F.count(F.lit(1)).alias("n"))
    bounds = bounds.select(F.lit("fact_item_stats").alias("table_name"), F.lit("*").alias("column_name"), "value", "n")
    found = {quality.UNIQUE: check_unique(marts), quality.NOT_NULL: nulls, quality.RELATIONSHIPS: check_relationships(marts), BOUNDS_TESTS[0][0]: bounds}
    return reduce(DataFrame.unionByName, (rows.withColumn("check_name", F.lit(name)) for name, rows in found.items()))


def failure_changes(before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]) -> DataFrame:
    """Values whose failures differ between two states of the marts, with ``n_before`` and ``n_after`` (0: sound)."""
    sides = failing_values(before).withColumn("late", F.lit(0)).unionByName(failing_values(after).withColumn("late", F.lit(1)))
    count = lambda late: F.sum(F.when(F.col("late") == late, F.col("n")).otherwise(0)).cast("bigint")
    counted = sides.groupBy("table_name", "column_name", "check_name", "value").agg(count(0).alias("n_before"), count(1).alias("n_after"))
    return counted.where("n_before <> n_after")


class QualityCheckFailed(RuntimeError):
    """Raised by a build when any data check fails; the tables written before stay."""
