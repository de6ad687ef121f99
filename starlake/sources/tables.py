"""Input tables and the raw ledgers.

Raw ledgers are append-only Parquet tables, one per entity, with the envelope
``(id, raw_payload, source_file, loaded_at)``. A ledger may be spread over several
directories (the initial table plus the folder that loads append to); it is read as their union.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlake.sources import fs

ENTITIES = ("item", "category", "trait")

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("raw_payload", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)


def ledger_name(entity: str) -> str:
    """Table name of an entity's raw ledger."""
    return f"{entity}_ledger"


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of Parquet tables."""
    return spark.read.parquet(table_path(data_dir, name))


def empty_ledger(spark: SparkSession) -> DataFrame:
    """A ledger with no rows."""
    return spark.createDataFrame([], LEDGER_SCHEMA)


def read_ledger(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    """Read a raw ledger stored under one or more Parquet paths; missing paths add no rows."""
    if isinstance(paths, str):
        paths = [paths]
    present = [p for p in paths if fs.exists(spark, p)]
    if not present:
        return empty_ledger(spark)
    df = spark.read.schema(LEDGER_SCHEMA).parquet(*present)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in LEDGER_SCHEMA.fields])


def read_input_ledger(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    """The raw ledger of ``entity`` in a folder of input tables (empty if it is absent)."""
    return read_ledger(spark, table_path(data_dir, ledger_name(entity)))
