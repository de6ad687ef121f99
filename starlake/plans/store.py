"""Versioned Parquet tables for plain file systems.

Plain Parquet cannot be rewritten while it is being read, so every change of a table writes a
new version folder ``<root>/<name>/v=<n>`` and the current version is the newest folder holding
Spark's ``_SUCCESS`` marker. A half-written version is never current, so a failed write leaves
the previous state in place. Raw ledgers are different: they are append-only folders.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlake.sources import fs

_PREFIX = "v="


class TableStore:
    """Versioned tables under one root folder; assumes a single writer per table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _folders(self, name: str) -> list[int]:
        """Numbers of all version folders, half-written ones included."""
        dirs = fs.list_dirs(self.spark, f"{self.root}/{name}")
        return sorted(int(d[len(_PREFIX):]) for d in dirs if d.startswith(_PREFIX) and d[len(_PREFIX):].isdigit())

    def _versions(self, name: str) -> list[int]:
        return [n for n in self._folders(name) if fs.exists(self.spark, f"{self.root}/{name}/{_PREFIX}{n}/_SUCCESS")]

    def current_path(self, name: str) -> str | None:
        versions = self._versions(name)
        return f"{self.root}/{name}/{_PREFIX}{versions[-1]}" if versions else None

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def read(self, name: str) -> DataFrame:
        path = self.current_path(name)
        if path is None:
            raise FileNotFoundError(f"table {name} has no committed version under {self.root}")
        return self.spark.read.parquet(path)

    def _next_path(self, name: str) -> str:
        return f"{self.root}/{name}/{_PREFIX}{max(self._folders(name), default=0) + 1}"

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Commit ``df`` as the next version of ``name`` and return the committed table."""
        path = self._next_path(name)
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    def merge(self, name: str, touched: DataFrame, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Commit ``change`` of the current rows; ``touched`` holds every key whose rows may differ after it."""
        return self.write(name, change(self.read(name)))


class BucketStore(TableStore):
    """Tables spread over hash buckets of a key, so that a merge reads and writes only the buckets it touches.

    ``keys`` names the key column of each such table; other tables are stored whole. A version folder
    holds the buckets that changed with it, one left without rows as an empty folder, and a bucket's newest
    committed folder is its current state. ``write`` starts a table over, with ``buckets`` buckets: do so
    now and then, as finding the current folders lists all versions since. A bucket with very many rows is
    written by several tasks.
    """

    def __init__(self, spark: SparkSession, root: str, keys: Mapping[str, str], buckets: int = 64):
        super().__init__(spark, root)
        self.keys = dict(keys)
        self.buckets = buckets

    def bucket_folders(self, name: str) -> dict[int, str]:
        """The current folder of each bucket; none for a table that is stored whole."""
        current: dict[int, str] = {}
        for version in reversed(self._versions(name)):
            path = f"{self.root}/{name}/{_PREFIX}{version}"
            of = next((d for d in fs.list_dirs(self.spark, path) if d.startswith("_buckets=")), None)
            if of is None:
                break
            for folder in fs.list_dirs(self.spark, f"{path}/{of}"):
                current.setdefault(int(folder.split("=")[1]), f"{path}/{of}/{folder}")
            if len(current) == int(of.split("=")[1]):
                break
        return current

    def _bucket(self, name: str, of: int) -> Column:
        return F.pmod(F.xxhash64(F.col(self.keys[name]).cast("string")), F.lit(of)).cast("int")

    def rows_in(self, name: str, folders: Iterable[str]) -> DataFrame:
        """Rows of some bucket folders, current or older ones."""
        empty, folders = self.spark.read.parquet(f"{self.current_path(name)}/_columns"), list(folders)
        return self.spark.read.schema(empty.schema).parquet(*folders) if folders else empty

    def read(self, name: str) -> DataFrame:
        folders = self.bucket_folders(name)
        return self.rows_in(name, folders.values()) if folders else super().read(name)

    def _put(self, name: str, df: DataFrame, buckets: list[int], of: int) -> DataFrame:
        path = self._next_path(name)
        df.limit(0).write.parquet(f"{path}/_columns")
        for bucket in buckets:
            fs.make_dirs(self.spark, f"{path}/_buckets={of}/_bucket={bucket}")
        bucket = self._bucket(name, of)
        stray = F.raise_error(F.lit(f"a merge into {name} changed a key that it had not named")).cast("int")
        placed = df.withColumn("_buckets", F.lit(of)).withColumn("_bucket", F.when(bucket.isin(buckets), bucket).otherwise(stray))
        placed.hint("rebalance", F.col("_bucket")).write.mode("append").partitionBy("_buckets", "_bucket").parquet(path)
        return self.read(name)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        if name not in self.keys:
            return super().write(name, df)
        return self._put(name, df, list(range(self.buckets)), self.buckets)

    def merge(self, name: str, touched: DataFrame, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
        folders = self.bucket_folders(name)
        if not folders:
            return super().merge(name, touched, change)
        buckets = [r[0] for r in touched.select(self._bucket(name, len(folders))).distinct().collect()]
        if not buckets:
            return self.read(name)
        return self._put(name, change(self.rows_in(name, [folders[b] for b in buckets])), buckets, len(folders))
