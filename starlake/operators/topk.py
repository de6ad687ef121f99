"""Top-k with a rank column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``df`` under ``order``, numbered 1..k in ``rank_col``.

    ``order`` must break every tie for the result to be deterministic. The limit is planned as
    ``TakeOrderedAndProject``: each partition keeps its own top k, so only k rows per partition
    travel; the rank is then numbered over those k rows alone.
    """
    order = list(order)
    head = df.orderBy(*order).limit(k)
    ranked = head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    return ranked.select(rank_col, *df.columns)
