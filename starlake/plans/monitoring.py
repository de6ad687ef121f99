"""Monitors over the raw ledgers: duplicates, freshness, daily volume, refresh hot spots, distinct ids."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlake.functions import utc_date
from starlake.operators.keys import split_by_keys


def tagged_ledgers(ledgers: dict[str, DataFrame]) -> DataFrame:
    """All ledgers as one table with an ``entity`` column."""
    frames = [df.select(F.lit(e).alias("entity"), *df.columns) for e, df in ledgers.items()]
    return reduce(DataFrame.unionByName, frames)


def ledger_duplicates(ledgers: dict[str, DataFrame]) -> DataFrame:
    """Documents loaded more than once per (entity, id, exact payload text); NULL ids group together.

    Most documents are loaded once. Hashes tell which may not be, and only the texts of those are shuffled
    and compared.
    """
    rows = tagged_ledgers(ledgers)
    key = F.xxhash64("entity", "id", "raw_payload")
    repeated = rows.groupBy(key.alias("key")).count().where(F.col("count") > 1).select("key")
    doubtful, _ = split_by_keys(rows, key, repeated)
    groups = doubtful.groupBy("entity", "id", "raw_payload").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("source_file").alias("n_files")
    )
    return groups.where(F.col("n_rows") > 1)


def source_freshness(spark: SparkSession, ledgers: dict[str, DataFrame], check_time: dt.datetime, limit: dt.timedelta) -> DataFrame:
    """Newest load per ledger and whether it is older than ``limit`` at ``check_time`` (or missing)."""
    newest = tagged_ledgers(ledgers).groupBy("entity").agg(F.max("loaded_at").alias("last_loaded_at"))
    names = spark.createDataFrame([(e,) for e in ledgers], "entity string")
    joined = names.join(newest, "entity", "left")
    stale = F.col("last_loaded_at").isNull() | (F.col("last_loaded_at") < F.lit(check_time - limit))
    return joined.select("entity", "last_loaded_at", stale.alias("stale"))


def daily_volume(ledgers: dict[str, DataFrame]) -> DataFrame:
    """Rows per entity and UTC load date, every date from the first to the last load (0 when none)."""
    per_day = tagged_ledgers(ledgers).groupBy("entity", utc_date("loaded_at").alias("load_date")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    spans = per_day.groupBy("entity").agg(F.min("load_date").alias("first"), F.max("load_date").alias("last"))
    calendar = spans.select("entity", F.explode(F.sequence("first", "last")).alias("load_date"))
    return calendar.join(per_day, ["entity", "load_date"], "left").select(
        "entity", "load_date", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows")
    )


def daily_volume_drop(ledgers: dict[str, DataFrame], days: int = 7) -> DataFrame:
    """Flag days whose row count is below the mean of the previous ``days`` dates.

    The window runs over one row per entity and date, a few hundred rows per entity.
    """
    volume = daily_volume(ledgers)
    previous = Window.partitionBy("entity").orderBy("load_date").rowsBetween(-days, -1)
    avg_prev = F.avg("n_rows").over(previous)
    flagged = volume.withColumn("avg_prev7", avg_prev.cast("double"))
    below = F.coalesce(F.col("n_rows") < F.col("avg_prev7"), F.lit(False))
    return flagged.select("entity", "load_date", "n_rows", "avg_prev7", below.alias("below_avg"))


def refresh_hot_spots(ledger: DataFrame, share: float = 0.01) -> DataFrame:
    """Ids holding at least ``share`` of the ledger rows with non-null id: ``(item_id, approx_rows)``.

    Counts are exact, which meets any error bound: one aggregate with map-side partial counts, so
    a hot id costs one row per task. The total is a single number fetched to the driver and
    applied as a filter, so no table is joined with it.
    """
    counts = ledger.where(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n").alias("t")).first()["t"] or 0
    hot = counts.where(F.col("n") >= F.lit(share * total))
    return hot.select(F.col("id").alias("item_id"), F.col("n").cast("double").alias("approx_rows"))


def approx_daily_distinct_ids(ledgers: dict[str, DataFrame], rsd: float = 0.005) -> DataFrame:
    """Exact rows and HyperLogLog distinct ids per entity and UTC load date."""
    rows = tagged_ledgers(ledgers)
    return rows.groupBy("entity", utc_date("loaded_at").alias("load_date")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("id", rsd).cast("double").alias("approx_ids"),
    )
