"""Incremental maintenance: high-water marks and key-based upserts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# High-water mark of an empty target: everything in the source is newer.
EMPTY_MARK = dt.datetime(1900, 1, 1)


def high_water_marks(tables: dict[str, DataFrame], ts_col: str) -> dict[str, dt.datetime]:
    """Greatest ``ts_col`` of several tables, ``EMPTY_MARK`` for empty ones, in one job of one-row aggregates."""
    frames = [df.agg(F.max(ts_col).alias("m")).select(F.lit(name).alias("t"), "m") for name, df in tables.items()]
    rows = reduce(DataFrame.unionByName, frames).collect()
    return {r["t"]: (r["m"] if r["m"] is not None else EMPTY_MARK) for r in rows}


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Delete-then-insert merge: target rows whose key occurs in the batch are replaced by the batch.

    The batch is inserted whole and not deduplicated. NULL never equals anything, so NULL-key
    rows of the target stay and NULL-key rows of the batch are added. The delete is a left anti
    join on the batch's keys, which Spark plans as a broadcast when the batch is small and a
    shuffle join otherwise.
    """
    keys = list(keys)
    batch_keys = batch.select(*keys).where(F.expr(" and ".join(f"`{k}` is not null" for k in keys))).distinct()
    kept = target.join(batch_keys, on=keys, how="left_anti")
    return kept.unionByName(batch.select(*target.columns))


def replace_keys(target: DataFrame, rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Replace all rows of the given keys by ``rows``; unlike in ``upsert``, NULL is a key like any other.

    ``keys`` also lists keys that have no rows any more.
    """
    gone = keys.select(F.col(key).alias("_key")).distinct()
    return target.join(gone, F.col(key).eqNullSafe(F.col("_key")), "left_anti").unionByName(rows.select(*target.columns))


def replace_children(target: DataFrame, batch: DataFrame, parents: DataFrame, parent_key: str) -> DataFrame:
    """Replace every child row of the parents in ``parents`` by the batch's rows.

    ``parents`` lists the parent keys that have a new version, including parents whose new
    version has no children, so their old links are cleared too.
    """
    kept = target.join(parents.select(parent_key).where(F.col(parent_key).isNotNull()).distinct(), parent_key, "left_anti")
    return kept.unionByName(batch.select(*target.columns))
