"""Removal of lines that many documents share, as one bitmap per document.

Every long enough line becomes the hash of its normalised text, with its document and position. Rows are
dealt by ranges of the hash and sorted by document behind it, so that a single pass over each range
meets the document that keeps a line first and all others after it. What comes out is not text but bits:
one per line to drop, packed by 64, for documents that lose lines only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlake.llm.tables import saved

SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A line with more than this share of all rows is hot. At most ``1 / HOT_SHARE`` lines can be, so their
#: totals are safe to send to every executor.
HOT_SHARE = 1e-5


def line_key(line: Column) -> Column:
    """What makes two lines equal: their text without white space around it, A to Z in lower case."""
    return F.translate(F.btrim(line, F.lit(SPACE)), UPPER, LOWER)


def lines_of(text: Column) -> Column:
    """The lines of a text; a null or empty one has a single empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _row_key(id_col: str, text_col: str) -> Column:
    """Tells rows apart; equal only for equal texts under one id, which lose the same lines."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))


def _long_lines(docs: DataFrame, least_chars: int, id_col: str, text_col: str) -> DataFrame:
    """(row, line, at): the hash of each line of ``least_chars`` characters or more, and its position."""
    keys = F.transform(lines_of(F.col(text_col)), lambda x, i: F.struct(i.alias("at"), line_key(x).alias("key")))
    kept = F.filter(keys, lambda x: F.length(x["key"]) >= least_chars)
    hashed = F.transform(kept, lambda x: F.struct(x["at"].alias("at"), F.xxhash64(x["key"]).alias("a"), F.xxhash64(F.lit(1), x["key"]).alias("b")))
    found = docs.select(_row_key(id_col, text_col).alias("row"), F.explode(hashed).alias("x"))
    return found.select("row", F.struct("x.a", "x.b").alias("line"), "x.at")


def shared_lines(docs: DataFrame, *, least_chars: int = 40, least_docs: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Lines to drop, as (row, dropped): ``dropped`` holds a bit per line of the text, 64 to a number.

    A line goes if ``least_docs`` documents or more hold it, from all but the one with the greatest id,
    which keeps each of its copies. Rows with one id are one document; so are those without an id, which
    counts as the smallest. Documents that lose nothing have no row.
    """
    lines = saved(_long_lines(docs, least_chars, id_col, text_col), "lines")
    limit = max(least_docs, int(lines.count() * HOT_SHARE))
    hot = saved(lines.groupBy("line").count().where(F.col("count") > limit).select("line"), "hot-lines")
    of_hot = lines.join(F.broadcast(hot), "line", "left_semi").select("line", "row.id").distinct()
    totals = of_hot.groupBy("line").agg(F.count(F.lit(1)).alias("n_docs"), F.max("id").alias("last"))
    from_hot = lines.join(F.broadcast(totals), "line").where((F.col("n_docs") >= least_docs) & ~F.col("row.id").eqNullSafe(F.col("last")))

    ranged = lines.join(F.broadcast(hot), "line", "left_anti").repartitionByRange("line")
    group = Window.partitionBy("line").orderBy(F.col("row.id").desc_nulls_last())
    ranked = ranged.withColumn("place", F.dense_rank().over(group))
    ranked = ranked.withColumn("n_docs", F.max("place").over(Window.partitionBy("line")))
    dropped = ranked.where((F.col("place") > 1) & (F.col("n_docs") >= least_docs)).select("row", "at").union(from_hot.select("row", "at"))

    bit = F.expr("shiftleft(1L, at % 64)")
    packed = dropped.groupBy("row", F.expr("at div 64").cast("int").alias("word")).agg(F.bit_or(bit).alias("bits"))
    by_row = packed.groupBy("row").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("words"), F.max("word").alias("last"))
    dense = F.transform(F.sequence(F.lit(0), F.col("last")), lambda w: F.coalesce(F.try_element_at("words", w), F.lit(0).cast("long")))
    return by_row.select("row", dense.alias("dropped"))


def drop_shared_lines(docs: DataFrame, *, least_chars: int = 40, least_docs: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's id with n_lines, n_dropped, the bitmap ``dropped`` (null: none) and ``kept``, the rest of the text.

    Which lines go is told at ``shared_lines``. Null texts are empty, and an empty text is one empty line.
    """
    bitmaps = shared_lines(docs, least_chars=least_chars, least_docs=least_docs, id_col=id_col, text_col=text_col)
    rows = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("_text"), _row_key(id_col, text_col).alias("row"))
    lines = lines_of(F.col("_text"))
    word = lambda i: F.coalesce(F.get("dropped", (i / 64).cast("int")), F.lit(0).cast("long"))
    stays = lambda _, i: F.getbit(word(i), i % 64) == 0
    kept = F.when(F.col("dropped").isNull(), F.col("_text")).otherwise(F.array_join(F.filter(lines, stays), "\n"))
    n_dropped = F.aggregate(F.coalesce("dropped", F.array().cast("array<bigint>")), F.lit(0).cast("long"), lambda n, bits: n + F.bit_count(bits))
    return rows.join(bitmaps, "row", "left").select(id_col, F.size(lines).cast("long").alias("n_lines"), n_dropped.alias("n_dropped"), "dropped", kept.alias("kept"))
