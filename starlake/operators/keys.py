"""Telling rows whose key is wanted from all others without a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the filter that ``split_by_keys`` sends to every executor: 8 MB.
FILTER_BITS = 1 << 26


def split_by_keys(df: DataFrame, hash_: Column, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of ``df`` that may have one of the 64-bit ``keys`` (its only column), and those that surely have not.

    Tells them apart by a bit for each key's remainder, so that only the first need a shuffle to be
    joined. The more keys, the fewer rows are spared, but none is ever wrongly set aside.
    """
    bit = lambda value: F.pmod(value, F.lit(FILTER_BITS)) + 1
    key = bit(F.col(keys.columns[0]))
    bits = keys.groupBy(F.bitmap_bucket_number(key).alias("_bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(key)).alias("_bits"))
    marked = df.withColumn("_bit", bit(hash_)).withColumn("_bucket", F.bitmap_bucket_number("_bit")).join(F.broadcast(bits), "_bucket", "left")
    place = F.bitmap_bit_position("_bit")
    byte = F.conv(F.hex(F.substring("_bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))
    return marked.where(found).select(*df.columns), marked.where(~found).select(*df.columns)
