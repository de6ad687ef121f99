"""Streaming latest-version table: a keyed table kept at the newest version of every key.

Each micro-batch is merged with the current table by taking the newest row per key over their
union, so replayed and out-of-order batches change nothing. The table is a versioned store
table rewritten per batch, in a ``BucketStore`` only where the batch has keys; readers always see a
committed version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starlake.operators.dedup import latest_per_key
from starlake.plans.store import TableStore
from starlake.streaming.lake_stream import ANY_AGE


class LatestVersionSink:
    """``foreachBatch`` sink merging each batch into ``store``'s table ``name``."""

    def __init__(self, store: TableStore, name: str, keys: Sequence[str], order: Sequence[str]):
        self.store = store
        self.name = name
        self.keys = list(keys)
        self.order = list(order)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        newest = latest_per_key(batch, self.keys, self.order)
        if self.store.exists(self.name):
            both = lambda current: current.unionByName(newest.select(*current.columns))
            self.store.merge(self.name, newest, lambda current: latest_per_key(both(current), self.keys, self.order))
        else:
            self.store.write(self.name, newest)


def parquet_table_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table (a folder, or a single file) read as a stream of its files."""
    parent, _, leaf = path.rstrip("/").rpartition("/")
    target = f"{parent}/{{{leaf}}}"
    reader = spark.readStream.schema(schema).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(target)


def start_latest_version(
    stream: DataFrame, store: TableStore, name: str, keys: Sequence[str], order: Sequence[str], checkpoint: str
) -> StreamingQuery:
    """Start keeping ``store``'s table ``name`` at the newest row per key of ``stream``."""
    return (
        stream.writeStream.foreachBatch(LatestVersionSink(store, name, keys, order))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
