"""Approximate summaries: HyperLogLog distinct counts and Greenwald-Khanna quantiles.

Both are mergeable sketches: each task builds its own and only the sketches are shuffled, so a
group holding a large share of the rows costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_members(bridge: DataFrame, group: str, member: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null ``member`` per non-null ``group`` (relative std. error ``rsd``)."""
    return (
        bridge.where(F.col(group).isNotNull())
        .groupBy(group)
        .agg(F.approx_count_distinct(member, rsd).cast("double").alias("approx_items"))
    )


def approx_quantiles(df: DataFrame, group: str, value: str, quantiles: dict[str, float], accuracy: int = 10000) -> DataFrame:
    """Exact row count and approximate quantiles of ``value`` per ``group``.

    ``accuracy`` bounds the rank error at ``1 / accuracy`` of the group's rows.
    """
    names = list(quantiles)
    probs = [quantiles[n] for n in names]
    agg = df.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx(value, probs, accuracy).alias("q")
    )
    return agg.select(group, "n", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])
