"""The JSON-lines lake: ``<root>/<entity>/year=YYYY/month=MM/day=DD/<file>``, one document per line.

The lake is handled as a table of lines ``(source_file, line_no, line)``, with ``source_file``
relative to the lake root. ``read_lake_files`` builds that table from real files; ``scan_lines``
turns lines into document rows. ``write_lake`` appends a batch under its UTC run date.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlake.functions import parse_json, utc_date
from starlake.sources import fs

LINES_SCHEMA = "source_file string, line_no int, line string"

# White space removed around a line, carriage returns included.
_EDGE_SPACE = " \t\n\x0b\f\r"
_DIGITS = r"^[0-9]+$"



def path_text(url: Column) -> Column:
    """A file path as Spark reports it, with its escapes resolved; a plus sign is itself."""
    return F.url_decode(F.replace(url, F.lit("+"), F.lit("%2B")))


def _partition_value(path: str | F.Column, key: str) -> F.Column:
    col = F.col(path) if isinstance(path, str) else path
    value = F.regexp_extract(col, rf"(?:^|/){key}=([^/]*)", 1)
    return F.when(value != "", value)


def entity_of(source_file: str = "source_file") -> F.Column:
    """Entity of a lake file: the first segment of its relative path."""
    return F.split(F.col(source_file), "/", 2).getItem(0)


def document_id(doc: F.Column) -> F.Column:
    """Top-level ``id`` of a parsed JSON document when it is a JSON integer or a digit string, else NULL."""
    member = F.try_variant_get(doc, "$.id", "variant")
    kind = F.schema_of_variant(member)
    text = F.try_variant_get(member, "$", "string")
    return (
        F.when(kind == "BIGINT", F.try_variant_get(member, "$", "bigint"))
        .when((kind == "STRING") & text.rlike(_DIGITS), text.try_cast("bigint"))
        .otherwise(F.lit(None).cast("bigint"))
    )


def is_json_object(payload: F.Column) -> F.Column:
    """Whether trimmed text is one whole JSON object."""
    return F.coalesce(payload.startswith("{") & parse_json(payload).isNotNull(), F.lit(False))


def trimmed_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines with the white space around them removed, as ``raw_payload``."""
    trimmed = F.btrim("line", F.lit(_EDGE_SPACE))
    return lines.select("source_file", "line_no", trimmed.alias("raw_payload")).where(F.col("raw_payload") != "")


def scan_lines(lines: DataFrame) -> DataFrame:
    """Document rows of lake lines.

    Columns: entity, source_file, line_no, raw_payload, is_json, id, year, month, day. Blank
    lines are dropped; partition values are the ``year=``/``month=``/``day=`` path segments as
    text, zero padding kept.
    """
    docs = trimmed_lines(lines).withColumn("_doc", parse_json("raw_payload"))
    return docs.select(
        entity_of().alias("entity"),
        "source_file",
        "line_no",
        "raw_payload",
        (F.col("raw_payload").startswith("{") & F.col("_doc").isNotNull()).alias("is_json"),
        # Text after a document makes the line malformed, but its id is still read.
        document_id(F.coalesce("_doc", F.try_parse_json("raw_payload"))).alias("id"),
        _partition_value("source_file", "year").alias("year"),
        _partition_value("source_file", "month").alias("month"),
        _partition_value("source_file", "day").alias("day"),
    )


def in_date_range(entity: str, first: dt.date, last: dt.date) -> F.Column:
    """Predicate on ``source_file`` keeping one entity's files of a date range (inclusive).

    It reads only the path, so it can run before any line is parsed.
    """
    day = F.make_date(
        _partition_value("source_file", "year").try_cast("int"),
        _partition_value("source_file", "month").try_cast("int"),
        _partition_value("source_file", "day").try_cast("int"),
    )
    return (entity_of() == entity) & day.between(F.lit(first), F.lit(last))


def scan_range(lines: DataFrame, entity: str, first: dt.date, last: dt.date) -> DataFrame:
    """``scan_lines`` of one entity's files dated ``first`` to ``last``; other files are never parsed."""
    return scan_lines(lines.where(in_date_range(entity, first, last)))


def file_summary(lines: DataFrame) -> DataFrame:
    """Per lake file: entity, non-blank line count and whether any such line is not a JSON object."""
    docs = trimmed_lines(lines).withColumn("is_json", is_json_object(F.col("raw_payload")))
    return docs.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_lines"), F.max(~F.col("is_json")).alias("has_malformed")
    ).select(entity_of().alias("entity"), "source_file", "n_lines", "has_malformed")


def read_lake_files(spark: SparkSession, root: str, paths: Iterable[str] | None = None) -> DataFrame:
    """Lines of real lake files as ``(source_file, line_no, line)``.

    ``paths`` restricts the read to some folders or files under ``root`` (partition pruning by
    path); by default the whole lake is read. Files are read whole, one row each, and split into
    numbered lines, so line numbers are exact; a file is one writer's batch, which bounds its size.
    """
    root = fs.qualified(spark, root).rstrip("/")
    targets = [p for p in (paths if paths is not None else [root]) if fs.exists(spark, p)]
    if not targets:
        return spark.createDataFrame([], LINES_SCHEMA)
    files = (
        spark.read.option("recursiveFileLookup", "true")
        .text(targets, wholetext=True)
        .select(F.col("_metadata.file_path").alias("path"), "value")
    )
    return _numbered_lines(files, root)


def read_lake_range(spark: SparkSession, root: str, entity: str, first: dt.date, last: dt.date) -> DataFrame:
    """``read_lake_files`` of one entity's files dated ``first`` to ``last``.

    The date folders are partition columns of the file source, so Spark prunes by them and opens no other file.
    """
    root = fs.qualified(spark, root).rstrip("/")
    if not fs.exists(spark, f"{root}/{entity}"):
        return spark.createDataFrame([], LINES_SCHEMA)
    files = spark.read.schema("value string, year string, month string, day string").text(f"{root}/{entity}", wholetext=True)
    day = F.make_date(*(F.col(c).try_cast("int") for c in ("year", "month", "day")))
    return _numbered_lines(files.where(day.between(F.lit(first), F.lit(last))).select(F.col("_metadata.file_path").alias("path"), "value"), root)


def _numbered_lines(files: DataFrame, root: str) -> DataFrame:
    """Lines of whole files ``(path, value)`` under ``root``."""
    # File paths come back as URIs; keep the part below the lake root, decoded.
    relative = path_text(F.substring_index(F.col("path"), root.split(":", 1)[-1].rstrip("/") + "/", -1))
    lines = files.select(relative.alias("source_file"), F.posexplode(F.split("value", "\n")).alias("pos", "line"))
    return lines.select("source_file", (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def write_lake(spark: SparkSession, docs: DataFrame, root: str, run_time: dt.datetime, entities: Iterable[str]) -> list[str]:
    """Append documents ``(entity, payload)`` as JSON lines under each entity's run-date folder.

    Text is written unchanged, one document per line, to a folder named after the run's epoch second.
    Spark's unique part-file names mean an earlier file is never replaced, even by a write in the same
    second. An entity with no documents gets no file. Returns the folders written to.
    """
    counts = {r["entity"]: r["n"] for r in docs.groupBy("entity").agg(F.count(F.lit(1)).alias("n")).collect()}
    d = run_date(run_time)
    part = f"year={d:%Y}/month={d:%m}/day={d:%d}"
    written = []
    for entity in entities:
        if not counts.get(entity):
            continue
        target = f"{root.rstrip('/')}/{entity}/{part}/extract_{int(run_time.timestamp())}"
        docs.where(F.col("entity") == entity).select("payload").write.mode("append").text(target)
        written.append(target)
    return written


def run_date(run_time: dt.datetime) -> dt.date:
    """UTC date of a run time."""
    return run_time.astimezone(dt.timezone.utc).date()


__all__ = [
    "document_id",
    "entity_of",
    "file_summary",
    "in_date_range",
    "is_json_object",
    "read_lake_files",
    "read_lake_range",
    "run_date",
    "scan_lines",
    "scan_range",
    "trimmed_lines",
    "utc_date",
    "write_lake",
]
