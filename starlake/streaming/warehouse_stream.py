"""Marts kept current from the raw ledgers read as streams.

Spark's state store holds the newest version of every id, so a micro-batch brings only the ids it
touched, each with its newest version of all batches so far. Those rows replace what the marts hold of
the same ids. A batch that is replayed after a failure writes the same rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starlake.plans import marts, staging
from starlake.plans.store import TableStore
from starlake.plans.warehouse import AGGREGATE, replace_versions
from starlake.sources.tables import LEDGER_SCHEMA
from starlake.streaming.upsert_stream import parquet_table_stream


def newest_versions(ledger: DataFrame) -> DataFrame:
    """Ledger stream reduced to the newest row of each id, in update mode."""
    newest = ledger.groupBy("id").agg(F.max(F.struct(*staging.VERSION_ORDER)).alias("v"))
    return newest.select("id", "v.raw_payload", "v.source_file", "v.loaded_at")


class MartSink:
    """``foreachBatch`` sink that replaces the rows of an entity's changed ids in every mart made of them."""

    def __init__(self, store: TableStore, entity: str):
        self.store = store
        self.entity = entity

    def __call__(self, versions: DataFrame, batch_id: int) -> None:
        versions = self.store.write(f"changed_{self.entity}", versions)
        replace_versions(self.store, self.entity, versions, versions.select("id"))


def start_marts(spark: SparkSession, ledger_path: str, store: TableStore, entity: str, checkpoint: str, max_files: int | None = None) -> StreamingQuery:
    """Bring the marts of one entity up to date with its ledger, and stop; the caller awaits it."""
    stream = newest_versions(parquet_table_stream(spark, ledger_path, LEDGER_SCHEMA, max_files))
    sink = stream.writeStream.outputMode("update").foreachBatch(MartSink(store, entity))
    return sink.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def rebuild_aggregate(store: TableStore) -> DataFrame:
    """Replace the category aggregate by one of the current marts."""
    return store.write(AGGREGATE, marts.agg_category_stats(*(store.read(n) for n in ("dim_category", "bridge_item_category", "fact_item_stats"))))
