"""The warehouse: raw ledgers, versioned marts, and the build that keeps them current.

A build loads unseen lake files into the ledgers, refreshes every mart incrementally and runs
the data checks. Each mart has its own high-water mark, the newest ``ingested_at`` it holds;
its batch is the staging rows of ledger versions loaded strictly after that mark. Filtering the
ledger by the mark before taking the newest version per id gives the same rows as filtering
staging afterwards (an id's newest version is newer than the mark exactly when one of its
versions is), and lets the filter reach the Parquet scan.

Dimensions and the fact are upserted on their key; bridges on (item, name), keeping links a
newer version dropped, or, with ``replace_children``, replacing all links of every item with a
new version. The category aggregate is rebuilt in full. A rerun with nothing new appends nothing
and writes no table.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlake.operators.incremental import high_water_marks, replace_children, replace_keys, upsert
from starlake.plans import checks, marts, repair, running_checks, staging
from starlake.plans.loading import delta_rows
from starlake.plans.store import BucketStore, TableStore
from starlake.sources.tables import ENTITIES, read_ledger


log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ItemMart:
    """How one item-derived mart is computed from staging and merged."""

    model: Callable[[DataFrame], DataFrame]
    keys: tuple[str, ...]


ITEM_MARTS = {
    "dim_item": ItemMart(marts.dim_item, ("item_id",)),
    "fact_item_stats": ItemMart(marts.fact_item_stats, ("item_id",)),
    "bridge_item_category": ItemMart(marts.bridge_item_category, ("item_id", "category_name")),
    "bridge_item_trait": ItemMart(marts.bridge_item_trait, ("item_id", "trait_name")),
}
LOOKUP_MARTS = {
    "dim_category": ("category", staging.stg_category, marts.dim_category, ("category_id",)),
    "dim_trait": ("trait", staging.stg_trait, marts.dim_trait, ("trait_id",)),
}
DIMENSIONS = {"item": ("dim_item", "item_id"), "category": ("dim_category", "category_id"), "trait": ("dim_trait", "trait_id")}
AGGREGATE = "agg_category_stats"
AGGREGATE_SOURCES = {"dim_category", "bridge_item_category", "fact_item_stats"}
MART_NAMES = tuple(marts.Marts.NAMES)
#: The column whose hash places a mart's rows where marts are stored in buckets.
BUCKET_KEYS = {name: mart.keys[0] for name, mart in ITEM_MARTS.items()} | {name: keys[0] for name, (*_, keys) in LOOKUP_MARTS.items()}
BUCKET_KEYS[running_checks.TALLIES] = "value"
CORRECTIONS = "ledger_corrections"


class Warehouse:
    """Ledgers and marts under one root folder.

    ``base_ledgers`` maps an entity to an existing ledger table (read-only, may be absent); loads
    append to ``<root>/ledgers/entity=<entity>``, and an entity's ledger is the union of both, with the
    corrections of files that were reloaded. With ``buckets``, marts are stored in that many hash buckets, and
    a refresh rewrites only those that hold a changed key.
    """

    def __init__(self, spark: SparkSession, root: str, base_ledgers: dict[str, str] | None = None, buckets: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base_ledgers = dict(base_ledgers or {})
        tables = f"{self.root}/tables"
        self.store = BucketStore(spark, tables, BUCKET_KEYS, buckets) if buckets else TableStore(spark, tables)
        self.appended_root = f"{self.root}/ledgers"
        self.quarantine_root = f"{self.root}/quarantine"

    # ledgers -----------------------------------------------------------------------------------

    def ledger(self, entity: str) -> DataFrame:
        paths = [p for p in (self.base_ledgers.get(entity), f"{self.appended_root}/entity={entity}") if p]
        rows = read_ledger(self.spark, paths)
        if not self.store.exists(CORRECTIONS):
            return rows
        return repair.corrected(rows, self.store.read(CORRECTIONS).where(F.col("entity") == entity))

    def ledgers(self) -> dict[str, DataFrame]:
        return {e: self.ledger(e) for e in ENTITIES}

    def load(self, lines: DataFrame, loaded_at: dt.datetime) -> DataFrame:
        """Append the documents of unseen, well-formed lake files; return the appended rows.

        The rows are first stored as the table ``last_load``; one write then appends all entities
        (partitioned by entity). Files with a malformed line are recorded under the quarantine folder
        instead. The number of rows appended to each ledger is logged.
        """
        rows, quarantined = delta_rows(lines, self.ledgers(), loaded_at)
        rows = self.store.write("last_load", rows)
        counts = {r["entity"]: r["count"] for r in rows.groupBy("entity").count().collect()}
        for entity in ENTITIES:
            log.info("%s ledger: %d rows appended", entity, counts.get(entity, 0))
        if counts:
            rows.write.mode("append").partitionBy("entity").parquet(self.appended_root)
        bad = quarantined.withColumn("quarantined_at", F.lit(loaded_at))
        if not bad.isEmpty():
            bad.write.mode("append").parquet(f"{self.quarantine_root}/files")
        return rows

    def reload_changed(self, lines: DataFrame, corrected_at: dt.datetime) -> DataFrame:
        """Correct ledgers and marts where lake files were rewritten after their load; return the changed ledger rows.

        Changed files with a malformed line are recorded under the quarantine folder, and their rows stay.
        Only the ids of changed rows are built again in the marts, each from its newest version, so rows
        behind a mart's high-water mark count too. A second run finds nothing to correct.
        """
        ledgers = self.ledgers()
        files = self.store.write("changed_files", repair.changed_files(lines, ledgers))
        bad = files.where("has_malformed").withColumn("quarantined_at", F.lit(corrected_at))
        if not bad.isEmpty():
            bad.select("entity", "source_file", "n_lines", "has_malformed", "quarantined_at").write.mode("append").parquet(f"{self.quarantine_root}/files")
        rows = self.store.write("last_correction", repair.file_corrections(lines, ledgers, files.where("not has_malformed"), corrected_at))
        changes = rows.where("change is not null")
        entities = [r.entity for r in changes.select("entity").distinct().collect()]
        if entities:
            self.store.write(CORRECTIONS, repair.merge_corrections(self.store.read(CORRECTIONS), rows) if self.store.exists(CORRECTIONS) else rows)
        for entity in entities:
            ids = changes.where(F.col("entity") == entity).select("id").distinct()
            ledger = self.ledger(entity)
            touched = ledger.join(ids.withColumnRenamed("id", "_id"), F.col("id").eqNullSafe(F.col("_id")), "left_semi")
            versions = self.store.write(f"corrected_{entity}", staging.latest_versions(touched))
            replace_versions(self.store, entity, versions, ids)
        if entities:
            self.rebuild_aggregate()
        return changes.select("change", "entity", *repair.LEDGER_COLUMNS)

    # marts -------------------------------------------------------------------------------------

    def mart(self, name: str) -> DataFrame:
        return self.store.read(name)

    def marts(self) -> dict[str, DataFrame]:
        return {name: self.store.read(name) for name in MART_NAMES if self.store.exists(name)}

    def full_build(self, ledgers: dict[str, DataFrame], only: Iterable[str] = MART_NAMES) -> None:
        """Build the chosen marts in full from the given ledgers (the first run)."""
        only = list(only)
        stg_item = staging.stg_item(ledgers["item"]).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for name in only:
                if name in ITEM_MARTS:
                    self.store.write(name, ITEM_MARTS[name].model(stg_item))
            for name, (entity, stage, model, _keys) in LOOKUP_MARTS.items():
                if name in only:
                    self.store.write(name, model(stage(ledgers[entity])))
            if AGGREGATE in only:
                self.rebuild_aggregate()
        finally:
            stg_item.unpersist()

    def rebuild_aggregate(self) -> None:
        """Replace the category aggregate with a full rebuild from the current marts."""
        self.store.write(
            AGGREGATE,
            marts.agg_category_stats(
                self.mart("dim_category"), self.mart("bridge_item_category"), self.mart("fact_item_stats")
            ),
        )

    def refresh(
        self,
        ledgers: dict[str, DataFrame],
        only: Iterable[str] = MART_NAMES,
        replace_children_of: Iterable[str] = (),
    ) -> dict[str, int]:
        """Refresh the chosen marts incrementally; returns how many marts got a new version.

        A mart that does not exist yet is built in full.

        ``replace_children_of`` names bridges refreshed by replacing all links of each item with
        a new version instead of merging on (item, name).
        """
        only = set(only)
        replace = set(replace_children_of)
        missing = [name for name in MART_NAMES if name in only and not self.store.exists(name)]
        if missing:
            self.full_build(ledgers, missing)
            only -= set(missing)
        written = dict.fromkeys(missing, 1)
        item_marts = [n for n in ITEM_MARTS if n in only]
        lookups = [n for n in LOOKUP_MARTS if n in only]
        # One job finds every mart's mark and every ledger's newest load; a ledger with nothing
        # newer than a mark gives that mart an empty batch, which is skipped without a write.
        probes = {name: self.mart(name).select("ingested_at") for name in item_marts + lookups}
        sources = {"item"} if item_marts else set()
        sources |= {LOOKUP_MARTS[n][0] for n in lookups}
        probes.update({f"ledger:{e}": ledgers[e].select(F.col("loaded_at").alias("ingested_at")) for e in sources})
        marks = high_water_marks(probes, "ingested_at") if probes else {}

        by_mark: dict[dt.datetime, list[str]] = {}
        for name in item_marts:
            if marks["ledger:item"] > marks[name]:
                by_mark.setdefault(marks[name], []).append(name)
        for mark, names in by_mark.items():
            delta = ledgers["item"].where(F.col("loaded_at") > F.lit(mark))
            batch = staging.stg_item(delta).persist(StorageLevel.MEMORY_AND_DISK)
            try:
                for name in names:
                    spec = ITEM_MARTS[name]
                    rows = spec.model(batch)
                    if name in replace:
                        parents = batch.select("item_id")
                        self.store.merge(name, parents, lambda current: replace_children(current, rows, parents, "item_id"))
                    else:
                        self.store.merge(name, rows, lambda current: upsert(current, rows, spec.keys))
                    written[name] = 1
            finally:
                batch.unpersist()
        for name in lookups:
            entity, stage, model, keys = LOOKUP_MARTS[name]
            if marks[f"ledger:{entity}"] <= marks[name]:
                continue
            delta = ledgers[entity].where(F.col("loaded_at") > F.lit(marks[name]))
            rows = model(stage(delta))
            self.store.merge(name, rows, lambda current: upsert(current, rows, keys))
            written[name] = 1
        if AGGREGATE in only and written:
            self.rebuild_aggregate()
            written[AGGREGATE] = 1
        return written

    def check(self) -> DataFrame:
        """The 27 data checks on the current marts; where they are in buckets, only changed buckets are read."""
        if isinstance(self.store, BucketStore) and all(self.store.bucket_folders(name) for name in running_checks.TABLES):
            return running_checks.running_suite(self.store)
        return checks.quality_suite(self.spark, self.marts())

    def update(self, lines: DataFrame, loaded_at: dt.datetime) -> DataFrame:
        """Load new lake files, refresh every mart and return the check results, failed ones included."""
        self.load(lines, loaded_at)
        self.refresh(self.ledgers())
        return self.check()

    def changes(self, loaded: DataFrame, before: dict[str, DataFrame]) -> DataFrame:
        """What a load wrote to the dimensions: ``(entity, id, name, change, source_file)``.

        ``loaded`` are the rows it appended, ``before`` the dimensions as they were. A row is updated where
        the dimension held its id, else added, as are rows without an id.
        """
        frames = []
        for entity, (name, key) in DIMENSIONS.items():
            newest = staging.latest_versions(loaded.where(F.col("entity") == entity))
            known = before[name].select(F.col(key).alias("id"), F.lit("updated").alias("change")).where("id is not null").distinct()
            label = F.from_json("raw_payload", "name string")["name"]
            rows = newest.select("id", label.alias("name"), "source_file").join(known, "id", "left")
            frames.append(rows.select(F.lit(entity).alias("entity"), "id", "name", F.coalesce("change", F.lit("added")).alias("change"), "source_file"))
        return reduce(DataFrame.unionByName, frames)

    def build(self, lines: DataFrame, loaded_at: dt.datetime) -> DataFrame:
        """``update`` that ends in ``QualityCheckFailed`` if a check fails; the tables written stay."""
        return raise_on_failure(self.update(lines, loaded_at))

    def gated_build(self, ledgers: dict[str, DataFrame]) -> tuple[dict[str, int], set[str]]:
        """Rebuild and check the marts; rebuild the aggregate only if all that it reads pass.

        Returns the number of failed checks of each mart that fails any, and the marts skipped.
        """
        self.full_build(ledgers, [name for name in MART_NAMES if name != AGGREGATE])
        counts = self.check().where(~F.col("passed")).groupBy("table_name").count().collect()
        failed = {r["table_name"]: r["count"] for r in counts}
        if failed.keys() & AGGREGATE_SOURCES:
            return failed, {AGGREGATE}
        self.rebuild_aggregate()
        return failed, set()


def replace_versions(store: TableStore, entity: str, versions: DataFrame, ids: DataFrame) -> None:
    """Replace what the marts of an entity hold of ``ids`` by rows made of their newest ledger ``versions``."""
    if entity == "item":
        staged = staging.parse_item(versions)
        models = {name: (mart.model(staged), "item_id") for name, mart in ITEM_MARTS.items()}
    else:
        models = {name: (model(stage(versions)), keys[0]) for name, (of, stage, model, keys) in LOOKUP_MARTS.items() if of == entity}
    for name, (rows, key) in models.items():
        if store.exists(name):
            gone = ids.select(F.col("id").alias(key))
            store.merge(name, gone, lambda current: replace_keys(current, rows, gone, key))
        else:
            store.write(name, rows)


def raise_on_failure(results: DataFrame) -> DataFrame:
    """Raise ``QualityCheckFailed`` when any check failed; otherwise return the results."""
    failed = results.where(~F.col("passed")).select("table_name", "column_name", "check_name", "failures").collect()
    if failed:
        listed = ", ".join(f"{r.check_name}({r.table_name}.{r.column_name})={r.failures}" for r in failed)
        raise checks.QualityCheckFailed(f"{len(failed)} data checks failed: {listed}")
    return results
