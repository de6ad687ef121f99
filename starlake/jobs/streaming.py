"""Streaming jobs over the input tables read as streams of files.

Each job runs its stream with ``availableNow`` in a fresh folder under the checkpoint root and
returns the final state of its sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starlake.jobs.extraction import RUN_TIME
from starlake.plans import marts, staging
from starlake.plans.store import TableStore
from starlake.session import scratch_dir
from starlake.sources.tables import ENTITIES, LEDGER_SCHEMA, ledger_name, read_table, table_path
from starlake.streaming.contract_stream import ContractSplitSink
from starlake.streaming.upsert_stream import parquet_table_stream, start_latest_version
from starlake.streaming.warehouse_stream import rebuild_aggregate, start_marts

VERSION_KEYS = ["id"]
VERSION_ORDER = list(staging.VERSION_ORDER)


def stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item table kept at the latest version per id from the ledger read as a stream, typed as the dimension."""
    root = scratch_dir(spark, "stream-upsert")
    store = TableStore(spark, f"{root}/tables")
    stream = parquet_table_stream(spark, table_path(data_dir, ledger_name("item")), LEDGER_SCHEMA)
    start_latest_version(stream, store, "item", VERSION_KEYS, VERSION_ORDER, f"{root}/checkpoint").awaitTermination()
    return marts.dim_item(staging.parse_item(store.read("item")))


def stream_contract_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract verdicts of fetched responses read as a stream."""
    root = scratch_dir(spark, "stream-contracts")
    sink = ContractSplitSink(root, f"{root}/lake", RUN_TIME)
    schema = read_table(spark, data_dir, "fetch_responses").schema
    stream = parquet_table_stream(spark, table_path(data_dir, "fetch_responses"), schema)
    query = stream.writeStream.foreachBatch(sink).option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()
    return sink.results(spark).select("url", "entity", "valid")


def stream_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of all marts, kept current batch by batch from the three ledgers read as streams."""
    root = scratch_dir(spark, "stream-warehouse")
    store = TableStore(spark, f"{root}/tables")
    for entity in ENTITIES:
        start_marts(spark, table_path(data_dir, ledger_name(entity)), store, entity, f"{root}/checkpoints/{entity}").awaitTermination()
    rebuild_aggregate(store)
    return marts.all_rows({name: store.read(name) for name in marts.Marts.NAMES})
