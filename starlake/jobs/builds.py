"""Jobs that build a whole warehouse: from nothing, and with a gate between the marts and what they feed."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlake.jobs.extraction import RUN_TIME
from starlake.jobs.incremental import CUTOFF, ledgers_before, started_warehouse
from starlake.jobs.lake import LOAD_TIME
from starlake.plans.checks import QualityCheckFailed
from starlake.plans.extraction import run_extraction
from starlake.plans.marts import all_rows
from starlake.plans.warehouse import Warehouse, raise_on_failure
from starlake.session import scratch_dir
from starlake.sources.lake import read_lake_files
from starlake.sources.tables import ENTITIES, read_input_ledger, read_table

log = logging.getLogger(__name__)


def first_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every mart row of a warehouse that starts without ledgers and marts and loads the whole lake."""
    wh = Warehouse(spark, scratch_dir(spark, "first-build"))
    wh.update(read_table(spark, data_dir, "lake_lines"), LOAD_TIME)
    rows = all_rows(wh.marts())
    figures = rows.columns.index("total_items")  # the load time stands between the marts' own columns and the aggregate's
    before, after = ([c for c in part if c != "ingested_at"] for part in (rows.columns[:figures], rows.columns[figures:]))
    return rows.select(*before, "ingested_at", *after)


def gated_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """State of each mart after a rebuild that keeps the old aggregate where a mart it needs fails a check."""
    ledgers = {e: read_input_ledger(spark, data_dir, e) for e in ENTITIES}
    wh = Warehouse(spark, scratch_dir(spark, "gated-build"))
    wh.full_build(ledgers_before(ledgers, CUTOFF))
    failed, skipped = wh.gated_build(ledgers)
    frames = [
        mart.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"),
            F.lit("skipped" if name in skipped else "built").alias("status"),
            F.lit(failed.get(name, 0)).cast("bigint").alias("failed_checks"),
            "n_rows",
        )
        for name, mart in wh.marts().items()
    ]
    return reduce(DataFrame.unionByName, frames)


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a whole daily run changed in the dimensions: extraction, load, refresh of every mart, and checks.

    Requests are answered from the fetch log. The run ends as failed where a check fails; the marts stay
    written, and the failed checks are logged.
    """
    wh = started_warehouse(spark, data_dir, "daily-run")
    before = wh.marts()
    answers = read_table(spark, data_dir, "fetch_responses")
    run_extraction(spark, read_table(spark, data_dir, "listing_pages"), wh.ledgers(), lambda urls: answers, wh.root, RUN_TIME)
    fetched = read_lake_files(spark, f"{wh.root}/lake")
    loaded = wh.load(read_table(spark, data_dir, "lake_lines").select(*fetched.columns).unionByName(fetched), LOAD_TIME)
    wh.refresh(wh.ledgers())
    try:
        raise_on_failure(wh.check())
    except QualityCheckFailed as failed:
        log.error("the daily run failed: %s", failed)
    files = fetched.select("source_file", F.lit(True).alias("fetched")).distinct()
    changes = wh.changes(loaded, before).join(files, "source_file", "left")
    return changes.select("entity", "id", "name", "change", F.coalesce("fetched", F.lit(False)).alias("fetched"))
