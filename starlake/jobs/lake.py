"""Jobs on the lake: scanning, landing, finding unloaded files and loading them into the ledgers.

``lake_lines`` stands for the lake's files, one row per line. The bundled load runs at
2024-07-01 03:00 UTC.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlake.jobs.extraction import RUN_TIME, _fetched_docs
from starlake.plans import loading
from starlake.plans.contracts import check_by_entity
from starlake.plans.warehouse import Warehouse
from starlake.session import scratch_dir
from starlake.sources import fs, lake
from starlake.sources.tables import ENTITIES, ledger_name, read_input_ledger, read_table, table_path

log = logging.getLogger(__name__)

LOAD_TIME = dt.datetime(2024, 7, 1, 3, 0, tzinfo=dt.timezone.utc)
# The date range read by the partition-pruned scan.
RANGE_ENTITY = "item"
RANGE_FIRST, RANGE_LAST = dt.date(2024, 6, 21), dt.date(2024, 6, 25)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    if not fs.exists(spark, table_path(data_dir, "lake_lines")):
        log.warning("there is no lake in %s; nothing will be loaded", data_dir)
        return spark.createDataFrame([], lake.LINES_SCHEMA)
    return read_table(spark, data_dir, "lake_lines")


def lake_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-blank lake line as a document row."""
    return lake.scan_lines(_lines(spark, data_dir))


def lake_scan_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document rows of the item files dated 2024-06-21 to 2024-06-25 only."""
    return lake.scan_range(_lines(spark, data_dir), RANGE_ENTITY, RANGE_FIRST, RANGE_LAST)


def unloaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lake files not yet in their entity's ledger."""
    ledgers = {e: read_input_ledger(spark, data_dir, e) for e in ENTITIES}
    return loading.unloaded_files(_lines(spark, data_dir), ledgers)


def input_warehouse(spark: SparkSession, data_dir: str, purpose: str) -> Warehouse:
    """A warehouse in a fresh folder whose ledgers start as the input ledgers."""
    base = {e: table_path(data_dir, ledger_name(e)) for e in ENTITIES}
    return Warehouse(spark, scratch_dir(spark, purpose), base)


def raw_delta_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the documents of unloaded, well-formed lake files to the ledgers; the appended rows."""
    wh = input_warehouse(spark, data_dir, "load")
    return wh.load(_lines(spark, data_dir), LOAD_TIME)


def lake_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the documents the contracts accept under their run-date folders, then read them back."""
    root = scratch_dir(spark, "lake")
    checked = check_by_entity(_fetched_docs(spark, data_dir))
    valid = checked.where("valid").select("entity", "payload")
    lake.write_lake(spark, valid, root, RUN_TIME, sorted(set(ENTITIES)))
    lines = lake.read_lake_files(spark, root)
    docs = lines.where(F.col("line") != "").withColumnRenamed("line", "raw_payload")
    return docs.select(
        lake.entity_of().alias("entity"),
        F.regexp_extract("source_file", r"year=([^/]*)", 1).alias("year"),
        F.regexp_extract("source_file", r"month=([^/]*)", 1).alias("month"),
        F.regexp_extract("source_file", r"day=([^/]*)", 1).alias("day"),
        F.col("raw_payload").alias("payload"),
    )


def reconcile_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lake files against the ledger rows loaded from them."""
    return loading.reconcile(_lines(spark, data_dir), {e: read_input_ledger(spark, data_dir, e) for e in ENTITIES})
