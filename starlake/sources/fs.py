"""Small file-system helpers over Hadoop's FileSystem, so paths work on any cluster store."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists."""
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-directories of ``path``; empty when it does not exist."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create ``path`` with its parents."""
    fs, hpath = _fs_and_path(spark, path)
    fs.mkdirs(hpath)


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` as a fully qualified URI string, e.g. ``file:/x/y`` for a local path."""
    fs, hpath = _fs_and_path(spark, path)
    return str(fs.makeQualified(hpath).toString())
