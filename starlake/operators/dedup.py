"""Keep the newest row of each key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row that is greatest by ``order`` (all descending), unchanged.

    Ties on ``order`` fall to the remaining columns, compared in their column order, so the
    choice is deterministic and exact repeats collapse to one row. A NULL key is a key of its own.

    The newest row is found with ``max`` over a struct of the order columns followed by the other
    columns. That is an ordinary aggregate: every map task reduces its rows to one per key before
    the shuffle, so a key holding a large share of the rows costs no more than any other.
    """
    keys = list(keys)
    order = list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest])
    latest = df.groupBy(*keys).agg(F.max(packed).alias("_latest"))
    return latest.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in df.columns if c not in keys]).select(
        *df.columns
    )
