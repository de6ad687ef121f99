"""Storing intermediate tables and numbering rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlake.session import scratch_dir

#: Parts into which the rows of one key are spread, so that no key ends up in one task.
SPREAD = 256


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet under the shared checkpoint folder and read back.

    Cuts the lineage: what follows neither repeats the work nor depends on the executors that did it.
    """
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(*columns: str, parts: int = SPREAD):
    """Part of a row within its key, from a hash of ``columns``."""
    return F.pmod(F.xxhash64(*columns), F.lit(parts)).cast("int")


def numbered(df: DataFrame, key: str, part: str, order: list[str], name: str, sizes: DataFrame | None = None) -> DataFrame:
    """Add ``name``: the row's number within ``key``, gapless from 0, by ``part`` and then ``order``.

    ``part`` splits a key over many tasks: each part numbers its own rows and starts where the parts
    before it end. ``key`` and ``part`` must not be null. ``sizes`` may give the rows of each key and
    part as ``rows`` where a cheaper source than ``df`` knows them.
    """
    sizes = df.groupBy(key, part).agg(F.count(F.lit(1)).alias("rows")) if sizes is None else sizes
    before = Window.partitionBy(key).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(key, part, F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("_start"))
    own = df.withColumn("_own", F.row_number().over(Window.partitionBy(key, part).orderBy(*order)) - 1)
    return own.join(starts, [key, part]).withColumn(name, F.col("_start") + F.col("_own")).drop("_start", "_own")
