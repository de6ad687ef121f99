"""Data-quality checks. Each returns offending rows; no rows means the check passes.

The checks of many columns and tables are evaluated together: all uniqueness tests are one
aggregate over a union of (table, column, value) rows, all relationship tests one anti join,
and all not-null tests one scan per table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

UNIQUE = "unique"
NOT_NULL = "not_null"
RELATIONSHIPS = "relationships"


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _values(tables: Mapping[str, DataFrame], table: str, column: str) -> DataFrame:
    return tables[table].select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.col(column).cast("string").alias("value")
    )


def duplicate_values(tables: Mapping[str, DataFrame], tests: Sequence[tuple[str, str]]) -> DataFrame:
    """Non-null values occurring more than once, per (table, column) test: ``(table_name, column_name, value, n)``."""
    values = _union([_values(tables, t, c) for t, c in tests]).where(F.col("value").isNotNull())
    counted = values.groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    return counted.where(F.col("n") > 1)


def null_counts(tables: Mapping[str, DataFrame], tests: Sequence[tuple[str, str]]) -> DataFrame:
    """Rows where the column is NULL, per test: ``(table_name, column_name, failures)``, zeros included."""
    by_table: dict[str, list[str]] = {}
    for table, column in tests:
        by_table.setdefault(table, []).append(column)
    frames = []
    for table, columns in by_table.items():
        counts = tables[table].agg(
            *[F.count_if(F.col(c).isNull()).cast("bigint").alias(f"c{i}") for i, c in enumerate(columns)]
        )
        pairs = F.array(
            *[F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("failures")) for i, c in enumerate(columns)]
        )
        frames.append(counts.select(F.lit(table).alias("table_name"), F.inline(pairs)))
    return _union(frames)


def orphan_values(tables: Mapping[str, DataFrame], tests: Sequence[tuple[str, str, str, str]]) -> DataFrame:
    """Non-null child values with no parent: ``(table_name, column_name, value, n)``.

    ``tests`` holds (child table, child column, parent table, parent column). Values compare as
    text, so names match exactly (case and spaces count).
    """
    children = _union(
        [
            _values(tables, ct, cc).withColumn("test", F.lit(i))
            for i, (ct, cc, _pt, _pc) in enumerate(tests)
        ]
    ).where(F.col("value").isNotNull())
    children = children.groupBy("test", "table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    parents = _union(
        [
            tables[pt].select(F.lit(i).alias("test"), F.col(pc).cast("string").alias("value"))
            for i, (_ct, _cc, pt, pc) in enumerate(tests)
        ]
    ).where(F.col("value").isNotNull()).distinct()
    orphans = children.join(parents, ["test", "value"], "left_anti")
    return orphans.groupBy("table_name", "column_name", "value").agg(F.sum("n").alias("n"))


def out_of_bounds(df: DataFrame, columns: Sequence[str], low: int, high: int) -> DataFrame:
    """Rows where any of ``columns`` lies outside ``[low, high]``; a NULL never fails."""
    outside = [F.coalesce(~F.col(c).between(low, high), F.lit(False)) for c in columns]
    return df.where(reduce(lambda a, b: a | b, outside))


def suite(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    unique: Sequence[tuple[str, str]],
    not_null: Sequence[tuple[str, str]],
    relationships: Sequence[tuple[str, str, str, str]],
    bounds: Sequence[tuple[str, str, Sequence[str], int, int]],
) -> DataFrame:
    """Every test's failure count and verdict: ``(table_name, column_name, check_name, failures, passed)``.

    A uniqueness test fails once per repeated value, a not-null test once per NULL row, a
    relationship test once per orphan child row and a bounds test once per offending row.
    ``bounds`` holds (check name, table, columns, low, high) and reports column ``*``.
    """
    listed = (
        [(t, c, UNIQUE) for t, c in unique]
        + [(t, c, NOT_NULL) for t, c in not_null]
        + [(ct, cc, RELATIONSHIPS) for ct, cc, _pt, _pc in relationships]
        + [(t, "*", name) for name, t, _cols, _lo, _hi in bounds]
    )
    tests = spark.createDataFrame(listed, "table_name string, column_name string, check_name string")
    dup = duplicate_values(tables, unique).groupBy("table_name", "column_name").agg(
        F.count(F.lit(1)).alias("failures")
    ).withColumn("check_name", F.lit(UNIQUE))
    nulls = null_counts(tables, not_null).withColumn("check_name", F.lit(NOT_NULL))
    orphans = orphan_values(tables, relationships).groupBy("table_name", "column_name").agg(
        F.sum("n").alias("failures")
    ).withColumn("check_name", F.lit(RELATIONSHIPS))
    bound_rows = [
        out_of_bounds(tables[t], cols, lo, hi).agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit(t).alias("table_name"), F.lit("*").alias("column_name"), "failures", F.lit(name).alias("check_name")
        )
        for name, t, cols, lo, hi in bounds
    ]
    failures = _union([dup, nulls, orphans, *bound_rows]).select(
        "table_name", "column_name", "check_name", F.col("failures").cast("bigint")
    )
    joined = tests.join(failures, ["table_name", "column_name", "check_name"], "left")
    counted = F.coalesce(F.col("failures"), F.lit(0).cast("bigint"))
    return joined.select("table_name", "column_name", "check_name", counted.alias("failures"), (counted == 0).alias("passed"))
