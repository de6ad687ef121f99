"""Loading the lake into the raw ledgers, once per file.

A file's identity is its path relative to the lake root: a file rewritten after its load is not
loaded again. Candidates are lake files whose path is in no ledger row of their entity (a left
anti join, which ignores NULL paths in the ledger). A candidate holding a line that is not a JSON
object is quarantined whole, so a file is either loaded completely or not at all.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlake.sources.lake import entity_of, file_summary, scan_lines, trimmed_lines


def loaded_files(ledgers: dict[str, DataFrame]) -> DataFrame:
    """Distinct ``(entity, source_file)`` already in the ledgers."""
    frames = [
        ledger.where(F.col("source_file").isNotNull()).select(F.lit(entity).alias("entity"), "source_file")
        for entity, ledger in ledgers.items()
    ]
    return reduce(DataFrame.unionByName, frames).distinct()


def unloaded_files(lines: DataFrame, ledgers: dict[str, DataFrame]) -> DataFrame:
    """Lake files not yet in their entity's ledger: ``(entity, source_file, n_lines, has_malformed)``."""
    paths = lines.select(entity_of().alias("entity"), "source_file").distinct()
    new = paths.join(loaded_files(ledgers), ["entity", "source_file"], "left_anti").select("source_file")
    return file_summary(lines.join(new, "source_file", "left_semi"))


def delta_rows(lines: DataFrame, ledgers: dict[str, DataFrame], loaded_at: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Rows to append and files to quarantine for one load run.

    Returns ``(rows, quarantined)``: rows ``(entity, id, raw_payload, source_file, loaded_at)``
    for every non-blank line of each well-formed unloaded file (repeated lines stay repeated),
    and the unloaded files holding a malformed line.
    """
    candidates = unloaded_files(lines, ledgers)
    good = candidates.where(~F.col("has_malformed")).select("source_file")
    quarantined = candidates.where(F.col("has_malformed"))
    docs = scan_lines(lines.join(good, "source_file", "left_semi"))
    rows = docs.select("entity", "id", "raw_payload", "source_file", F.lit(loaded_at).alias("loaded_at"))
    return rows, quarantined


def reconcile(lines: DataFrame, ledgers: dict[str, DataFrame]) -> DataFrame:
    """Each lake file against the ledger rows loaded from it, to find files changed after their load.

    Returns ``(source_file, entity, n_lines, n_loaded, only_in_lake, only_in_ledger, status)``. Equal
    texts are paired one to one; only their digests are shuffled. Files of blank lines have no lines.
    """
    def side(rows: DataFrame, entity: F.Column, text: F.Column, lake: int, loaded: int) -> DataFrame:
        return rows.select(entity.alias("entity"), "source_file", F.sha2(text, 256).alias("text"), F.lit(lake).alias("lake"), F.lit(loaded).alias("loaded"))

    known = lines.select(entity_of().alias("entity"), "source_file").distinct()
    sides = [side(trimmed_lines(lines), entity_of(), F.col("raw_payload"), 1, 0)]
    sides += [side(ledger, F.lit(entity), F.col("raw_payload"), 0, 1) for entity, ledger in ledgers.items()]
    texts = reduce(DataFrame.unionByName, sides).groupBy("entity", "source_file", "text").agg(F.sum("lake").alias("lake"), F.sum("loaded").alias("loaded"))
    files = texts.groupBy("entity", "source_file").agg(
        F.sum("lake").alias("n_lines"),
        F.sum("loaded").alias("n_loaded"),
        F.sum(F.greatest(F.col("lake") - F.col("loaded"), F.lit(0))).alias("only_in_lake"),
        F.sum(F.greatest(F.col("loaded") - F.col("lake"), F.lit(0))).alias("only_in_ledger"),
    )
    counts = known.join(files, ["entity", "source_file"], "left").na.fill(0)
    status = F.when(F.col("n_loaded") == 0, "not loaded").when(F.col("only_in_lake") + F.col("only_in_ledger") == 0, "same").otherwise("changed")
    return counts.select("source_file", "entity", "n_lines", "n_loaded", "only_in_lake", "only_in_ledger", status.alias("status"))
