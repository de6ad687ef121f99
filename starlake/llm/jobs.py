"""Ready-made jobs ``(spark, data_dir)`` over a folder of tables, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlake.llm import contamination, hilbert, language, licenses, lines, packing, quality, repeats, similarity, token_count, toxicity
from starlake.sources.tables import read_table


def _fold(parts: int):
    """Fold of a document: the checksum of its id as text, modulo ``parts``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out of training."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    texts, toxic = toxicity.labelled_sample(docs, labels.where(_fold(5) != 0), per_label=1000)
    scores = toxicity.score_toxicity(docs, toxicity.train(texts, toxic))
    return scores.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", "predicted", "toxic_sentences")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class and number of links of every document, at 80 % similarity of five-word shingles."""
    return similarity.near_duplicates(read_table(spark, data_dir, "documents"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 1024."""
    return token_count.count_tokens(read_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.json"), limit=1024)


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents in 16 shards of equal row counts, each a compact box of language, source and length."""
    shards = hilbert.hilbert_shards(read_table(spark, data_dir, "documents"), ["lang", "source", "n_chars"], 16)
    return shards.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents hold, one row each."""
    return contamination.contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of all documents in sequences of 4096 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), _tokenizer("word_bpe_49k.json"), capacity=4096, end_id=1)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a quarter of the labels is held out of learning."""
    docs = read_table(spark, data_dir, "documents")
    found = language.identify_languages(docs, language.language_samples(docs.where(_fold(4) != 2)))
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of each document, as a digest, without strings of 400 bytes that occur elsewhere.

    ``n_repeated`` also counts the bytes of shorter passages, from about fifty short words on.
    """
    cut = repeats.remove_repeats(read_table(spark, data_dir, "documents"), length=400, passage=250)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), "n_repeated")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard license notices that documents hold, one row each."""
    return licenses.license_notices(read_table(spark, data_dir, "documents"), licenses.notices(spark))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality figures of every document and whether it is kept."""
    found = quality.quality_verdicts(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "p_good")


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of each document, as a digest, without lines that five documents or more share."""
    left = lines.drop_shared_lines(read_table(spark, data_dir, "documents"), least_chars=40, least_docs=5)
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
