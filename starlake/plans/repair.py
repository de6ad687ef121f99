"""Correcting ledgers whose lake files were rewritten after their load.

Ledgers are append-only, so a correction is a layer over them: a table of the rows that changed files hold
now. It hides what was loaded from those files before the correction. The table grows with the changed
files only, and reading a ledger costs one more join with its short list of files.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlake.plans.loading import reconcile
from starlake.sources.lake import scan_lines

LEDGER_COLUMNS = ("id", "raw_payload", "source_file", "loaded_at")
_FILE = ("entity", "source_file")


def changed_files(lines: DataFrame, ledgers: dict[str, DataFrame]) -> DataFrame:
    """Loaded files that differ from their ledger rows: ``(entity, source_file, n_lines, has_malformed)``."""
    changed = reconcile(lines, ledgers).where("status = 'changed'").select(*_FILE, "n_lines")
    docs = scan_lines(lines.join(changed.select("source_file"), "source_file", "left_semi"))
    malformed = docs.groupBy("source_file").agg(F.max(~F.col("is_json")).alias("has_malformed"))
    return changed.join(malformed, "source_file", "left").select(*_FILE, "n_lines", F.coalesce("has_malformed", F.lit(False)).alias("has_malformed"))


def file_corrections(lines: DataFrame, ledgers: dict[str, DataFrame], files: DataFrame, corrected_at: dt.datetime) -> DataFrame:
    """What the given files hold now, beside the ledger rows that they no longer hold.

    Returns ``(change, entity, id, raw_payload, source_file, loaded_at, corrected_at)``. Equal texts are paired one to
    one: a pair is an unchanged ledger row (``change`` NULL), a lone ledger row is 'removed', a lone line
    'added'. Added rows get the file's first load time, so versions from later loads still win.
    """
    copies = Window.partitionBy(*_FILE, "raw_payload")
    here = scan_lines(lines.join(files.select("source_file"), "source_file", "left_semi"))
    here = here.select(*_FILE, "raw_payload", F.col("id").alias("line_id"), F.lit(True).alias("in_lake"), F.row_number().over(copies.orderBy("line_no")).alias("copy"))
    loaded = reduce(DataFrame.unionByName, (ledger.withColumn("entity", F.lit(entity)) for entity, ledger in ledgers.items()))
    loaded = loaded.join(files.select(*_FILE), [*_FILE], "left_semi")
    loaded = loaded.select("*", F.lit(True).alias("in_ledger"), F.row_number().over(copies.orderBy("loaded_at", "id")).alias("copy"))
    first = loaded.groupBy(*_FILE).agg(F.min("loaded_at").alias("first_load"))
    paired = here.join(loaded, [*_FILE, "raw_payload", "copy"], "full").join(first, [*_FILE])
    return paired.select(
        F.when(F.col("in_lake").isNull(), "removed").when(F.col("in_ledger").isNull(), "added").alias("change"),
        "entity",
        F.when(F.col("in_ledger"), F.col("id")).otherwise(F.col("line_id")).alias("id"),
        "raw_payload",
        "source_file",
        F.coalesce("loaded_at", "first_load").alias("loaded_at"),
        F.lit(corrected_at).alias("corrected_at"),
    )


def merge_corrections(corrections: DataFrame, newer: DataFrame) -> DataFrame:
    """All corrections, each file with its newest ones only."""
    return corrections.join(newer.select(*_FILE).distinct(), [*_FILE], "left_anti").unionByName(newer)


def corrected(ledger: DataFrame, corrections: DataFrame) -> DataFrame:
    """A ledger with the current rows of corrected files in place of those loaded before the correction."""
    files = corrections.groupBy(F.col("source_file").alias("_file")).agg(F.max("corrected_at").alias("_at"))
    kept = ledger.join(files, (F.col("source_file") == F.col("_file")) & (F.col("loaded_at") <= F.col("_at")), "left_anti")
    return kept.unionByName(corrections.where("change is null or change = 'added'").select(*LEDGER_COLUMNS))
