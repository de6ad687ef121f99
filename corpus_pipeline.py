"""Corpus preparation from raw documents to packed training sequences.

Each stage takes the documents that the stage before kept and returns the columns of ``documents``; the
last returns the packed pieces. Between stages the documents are written as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlake.llm import contamination, language, packing, repeats, similarity
from starlake.llm.tables import saved
from starlake.operators.keys import split_by_keys
from starlake.sources.tables import read_table

#: Bytes from which on a repeated passage is cut: about fifty short words.
PASSAGE_BYTES = 250
#: Documents that reach a Python process at once. Spark's default of 10,000 whole texts takes too much memory.
TEXTS_AT_ONCE = "1000"


def bound_batches(spark: SparkSession) -> None:
    """Let this session send texts to Python in small batches."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_AT_ONCE)


def without(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows whose ``_key`` is not among ``keys``; texts that surely stay are not shuffled."""
    doubtful, rest = split_by_keys(rows, F.col("_key"), keys)
    return doubtful.join(keys, "_key", "left_anti").unionByName(rest)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no language that the labelled ones know: null texts and those without a letter.

    Where no document is labelled, there is no language to know, and a letter is enough.
    """
    bound_batches(spark)
    samples = language.language_samples(docs)
    if not samples:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.predicted_language(samples, F.col("text"))
    return docs.withColumn("_found", found).where(F.col("_found.lang_pred") != language.UNKNOWN).select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row, that of the smallest id, of each class of near duplicates.

    Ids may repeat or be null: rows are told apart by id and text, and of equal ones a single one stays.
    """
    bound_batches(spark)
    keyed = docs.select(*docs.columns, F.xxhash64("doc_id", "text").alias("_key"))
    repeated = saved(keyed.groupBy("_key").count().where("count > 1").select("_key"), "repeated")
    one_each = keyed.join(repeated, "_key", "left_semi").groupBy("_key").agg(F.min(F.struct(*docs.columns)).alias("row"))
    rows = keyed.join(repeated, "_key", "left_anti").select(*keyed.columns).union(saved(one_each.select("row.*", "_key"), "one-each"))
    classes = similarity.near_duplicates(rows, id_col="_key").where("n_links > 0 or n_same > 1").select("_key", "class_id")
    alike = saved(classes.join(rows.select("_key", "doc_id"), "_key"), "alike")
    first = alike.groupBy("class_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_key")).alias("first"))
    copies = alike.join(first, "class_id").where("_key != first._key").select("_key")
    return without(rows, saved(copies, "copies")).select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of PASSAGE_BYTES or more that occur more than once; drop documents of which nothing is left.

    A character that a cut goes through is dropped, and n_chars follows the text.
    """
    bound_batches(spark)
    cut = repeats.remove_repeats(docs, PASSAGE_BYTES, carry=docs.columns).where("n_removed = 0 or length(kept) > 0")
    left = F.regexp_replace(F.make_valid_utf8(F.col("kept").cast("string")), "\ufffd", "")
    text = F.when(F.col("n_removed") > 0, left).otherwise(F.col("carried.text"))
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return cut.select(*(new.get(c, F.col(f"carried.{c}")).alias(c) for c in docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    bound_batches(spark)
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "text"))  # ids may repeat or be null
    found = contamination.contamination(keyed, read_table(spark, data_dir, "benchmark"), id_col="_key").select("_key").distinct()
    return without(keyed, saved(found, "contaminated")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into sequences of 4096 tokens."""
    bound_batches(spark)
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language identification", keep_known_languages),
    ("near duplicates", keep_one_of_similar),
    ("repeated passages", cut_repeats),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        docs = stage(spark, docs, data_dir)
        if i < len(STAGES) - 1:
            docs = saved(docs, f"stage-{i + 1}")
    return docs
