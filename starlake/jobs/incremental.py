"""Jobs that refresh marts incrementally and show the build is safe to rerun and resume.

Each run 1 builds its mart in full from ledger rows loaded before 2024-04-01; run 2 refreshes it
from the whole ledger past its own high-water mark. The whole-warehouse jobs start from a full
build on the input ledgers and load the lake at 2024-07-01 03:00 UTC.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlake.jobs.lake import LOAD_TIME, _lines, input_warehouse
from starlake.operators.incremental import upsert
from starlake.plans import checks, staging
from starlake.plans.store import TableStore
from starlake.plans.warehouse import MART_NAMES, Warehouse
from starlake.session import scratch_dir
from starlake.sources.tables import ENTITIES, read_input_ledger

CUTOFF = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)
RERUN_TIME = dt.datetime(2024, 7, 2, 3, 0, tzinfo=dt.timezone.utc)


def _ledgers(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {e: read_input_ledger(spark, data_dir, e) for e in ENTITIES}


def ledgers_before(ledgers: dict[str, DataFrame], cutoff: dt.datetime) -> dict[str, DataFrame]:
    """The ledgers as they were at ``cutoff``."""
    return {e: df.where(F.col("loaded_at") < F.lit(cutoff)) for e, df in ledgers.items()}


def _two_runs(spark: SparkSession, data_dir: str, name: str, replace: bool = False) -> DataFrame:
    ledgers = _ledgers(spark, data_dir)
    wh = Warehouse(spark, scratch_dir(spark, f"incremental-{name}"))
    wh.full_build(ledgers_before(ledgers, CUTOFF), only=[name])
    wh.refresh(ledgers, only=[name], replace_children_of=[name] if replace else [])
    return wh.mart(name)


def dim_item_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item dimension after a full run on early loads and an incremental run on all."""
    return _two_runs(spark, data_dir, "dim_item")


def dim_category_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category dimension refreshed incrementally."""
    return _two_runs(spark, data_dir, "dim_category")


def dim_trait_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trait dimension refreshed incrementally."""
    return _two_runs(spark, data_dir, "dim_trait")


def fact_item_stats_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stats fact refreshed incrementally; a new version without stats keeps the old row."""
    return _two_runs(spark, data_dir, "fact_item_stats")


def bridge_item_category_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item-category links merged on (item, category name)."""
    return _two_runs(spark, data_dir, "bridge_item_category")


def bridge_item_category_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item-category links, all links of each item with a new version replaced."""
    return _two_runs(spark, data_dir, "bridge_item_category", replace=True)


def bridge_item_trait_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item-trait links merged on (item, trait name)."""
    return _two_runs(spark, data_dir, "bridge_item_trait")


def upsert_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bridge rows merged on the two-column key (item_id, trait_name)."""
    return _two_runs(spark, data_dir, "bridge_item_trait")


def upsert_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Early newest-per-id ledger rows merged with every later row on ``id`` (delete, then insert)."""
    ledger = read_input_ledger(spark, data_dir, "item")
    store = TableStore(spark, scratch_dir(spark, "upsert"))
    target = store.write("items", staging.latest_versions(ledger.where(F.col("loaded_at") < F.lit(CUTOFF))))
    batch = ledger.where(F.col("loaded_at") >= F.lit(CUTOFF))
    return store.write("items", upsert(target, batch, ["id"]))


def bucketed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a refresh by the newest item load rewrites of an item dimension in 64 buckets, one row for each bucket."""
    ledger = read_input_ledger(spark, data_dir, "item")
    wh = Warehouse(spark, scratch_dir(spark, "buckets"), buckets=64)
    newest = ledger.agg(F.max("loaded_at")).first()[0]
    wh.full_build({"item": ledger.where(F.col("loaded_at") < F.lit(newest))}, only=["dim_item"])
    before = wh.store.bucket_folders("dim_item")
    wh.refresh({"item": ledger}, only=["dim_item"])
    after = wh.store.bucket_folders("dim_item")
    buckets = spark.createDataFrame([(b, after[b] != before[b]) for b in sorted(after)], "bucket int, rewritten boolean")
    bucket = F.regexp_extract(F.col("_metadata.file_path"), "_bucket=([0-9]+)", 1).cast("int").alias("bucket")
    changed = F.count_if(F.col("ingested_at") == F.lit(newest)).alias("n_changed")
    counts = wh.mart("dim_item").select(bucket, "ingested_at").groupBy("bucket").agg(F.count(F.lit(1)).alias("n_rows"), changed)
    return buckets.join(counts, "bucket", "left").fillna(0, ["n_rows", "n_changed"]).select("bucket", "n_rows", "n_changed", "rewritten")


def quality_suite_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 27 data checks after a refresh, brought up to date from the buckets that it changed."""
    ledgers = _ledgers(spark, data_dir)
    wh = Warehouse(spark, scratch_dir(spark, "running-checks"), buckets=16)
    newest = ledgers["item"].agg(F.max("loaded_at")).first()[0]
    wh.full_build(ledgers_before(ledgers, newest))
    wh.check()
    wh.refresh(ledgers)
    return wh.check()


def incremental_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids whose incrementally refreshed dimension rows differ from a full rebuild."""
    incremental = dim_item_incremental(spark, data_dir)
    full = staging.stg_item(read_input_ledger(spark, data_dir, "item")).select(*incremental.columns)
    return multiset_diff_by_key(incremental, full, "item_id")


def multiset_diff_by_key(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Keys whose rows differ as multisets between two tables of the same columns (NULL is a key).

    One union and two aggregates: count each distinct row on both sides, then fold per key.
    """
    cols = left.columns
    tagged = left.select(*cols, F.lit(1).alias("_l"), F.lit(0).alias("_r")).unionByName(
        right.select(*cols, F.lit(0).alias("_l"), F.lit(1).alias("_r"))
    )
    per_row = tagged.groupBy(*cols).agg(F.sum("_l").alias("nl"), F.sum("_r").alias("nr"))
    per_key = per_row.groupBy(key).agg(
        F.max(F.col("nl") != F.col("nr")).alias("differs"),
        F.sum("nl").alias("n_incremental"),
        F.sum("nr").alias("n_full"),
        F.max(F.when(F.col("nl") > 0, F.col("weight"))).alias("_wl"),
        F.max(F.when(F.col("nr") > 0, F.col("weight"))).alias("_wr"),
        F.max(F.when(F.col("nl") > 0, F.col("ingested_at"))).alias("_il"),
        F.max(F.when(F.col("nr") > 0, F.col("ingested_at"))).alias("_ir"),
    )
    single_l = F.col("n_incremental") == 1
    single_r = F.col("n_full") == 1
    return per_key.where("differs").select(
        key,
        F.col("n_incremental").cast("bigint").alias("n_incremental"),
        F.col("n_full").cast("bigint").alias("n_full"),
        F.when(single_l, F.col("_wl")).alias("weight_incremental"),
        F.when(single_r, F.col("_wr")).alias("weight_full"),
        F.when(single_l, F.col("_il")).alias("ingested_incremental"),
        F.when(single_r, F.col("_ir")).alias("ingested_full"),
    )


def started_warehouse(spark: SparkSession, data_dir: str, purpose: str) -> Warehouse:
    """A warehouse on the input ledgers with every mart built in full."""
    wh = input_warehouse(spark, data_dir, purpose)
    wh.full_build(wh.ledgers())
    return wh


def incremental_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """One whole build on top of a full build: load the lake, refresh every mart, run the 27 checks."""
    wh = started_warehouse(spark, data_dir, "warehouse")
    return wh.update(_lines(spark, data_dir), LOAD_TIME)


def check_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values whose data-check failures a build on top of a full build brought, changed or cured."""
    wh = started_warehouse(spark, data_dir, "check-changes")
    before = wh.marts()
    wh.load(_lines(spark, data_dir), LOAD_TIME)
    wh.refresh(wh.ledgers())
    return checks.failure_changes(before, wh.marts())


def reload_changed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows removed and added because lake files were rewritten after their load; the marts follow."""
    return started_warehouse(spark, data_dir, "reload").reload_changed(_lines(spark, data_dir), LOAD_TIME)


TABLES = tuple(f"{e}_ledger" for e in ENTITIES) + MART_NAMES


def _snapshot(spark: SparkSession, wh: Warehouse) -> dict[str, DataFrame]:
    """Tables of the warehouse as they are now, pinned to the files that hold them.

    Ledgers are pinned to their current files and marts to their current version folder, so the
    snapshot keeps its rows after later appends and new versions.
    """
    tables = {}
    for e in ENTITIES:
        ledger = wh.ledger(e)
        files = ledger.inputFiles()
        tables[f"{e}_ledger"] = spark.read.schema(ledger.schema).parquet(*files) if files else ledger
    for name in MART_NAMES:
        tables[name] = spark.read.parquet(wh.store.current_path(name))
    return tables


def table_differences(spark: SparkSession, before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows in each version and rows in one but not the other, with multiplicity.

    Rows are compared as their JSON text, so tables of any schema share one union and one
    aggregate: count each distinct row on both sides, then add up the differences per table.
    """
    frames = []
    for side, tables in (("before", before), ("after", after)):
        for name, df in tables.items():
            frames.append(
                df.select(
                    F.lit(name).alias("table_name"),
                    F.lit(side).alias("side"),
                    F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("row"),
                )
            )
    rows = reduce(DataFrame.unionByName, frames)
    per_row = rows.groupBy("table_name", "row").agg(
        F.count_if(F.col("side") == "before").alias("nb"), F.count_if(F.col("side") == "after").alias("na")
    )
    per_table = per_row.groupBy("table_name").agg(
        F.sum("nb").cast("bigint").alias("rows_before"),
        F.sum("na").cast("bigint").alias("rows_after"),
        F.sum(F.abs(F.col("nb") - F.col("na"))).cast("bigint").alias("rows_changed"),
    )
    names = spark.createDataFrame([(n,) for n in before], "table_name string")
    zero = F.lit(0).cast("bigint")
    return names.join(per_table, "table_name", "left").select(
        "table_name",
        F.coalesce("rows_before", zero).alias("rows_before"),
        F.coalesce("rows_after", zero).alias("rows_after"),
        F.coalesce("rows_changed", zero).alias("rows_changed"),
    )


def warehouse_rerun_noop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts and changed rows of every table across a second build with no new input."""
    wh = started_warehouse(spark, data_dir, "rerun")
    lines = _lines(spark, data_dir)
    wh.update(lines, LOAD_TIME)
    before = _snapshot(spark, wh)
    wh.update(lines, RERUN_TIME)
    return table_differences(spark, before, _snapshot(spark, wh))


def _marts_of(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {n: tables[n] for n in MART_NAMES}


def warehouse_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """A build stopped after its ledger append and rerun ends with the marts of an uninterrupted build."""
    lines = _lines(spark, data_dir)
    steady = started_warehouse(spark, data_dir, "uninterrupted")
    steady.update(lines, LOAD_TIME)
    resumed = started_warehouse(spark, data_dir, "restarted")
    resumed.load(lines, LOAD_TIME)
    resumed.update(lines, RERUN_TIME)
    diff = table_differences(spark, _marts_of(_snapshot(spark, resumed)), _marts_of(_snapshot(spark, steady)))
    return diff.select("table_name", F.col("rows_before").alias("n_rows"), F.col("rows_changed").alias("rows_differing"))
