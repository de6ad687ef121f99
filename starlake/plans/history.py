"""Change history of item attributes over all loaded versions (slowly changing dimension, type 2).

Versions of an id are ordered by (loaded_at, source_file, raw_payload). A version opens a
history row when it is the id's first or its attributes differ from the previous version's.

A window over all versions of an id would put a hot id (one refreshed on every load) into one
task. The order key starts with ``loaded_at``, so the work is split in two levels instead:
windows over (id, loaded_at) handle the versions of one load, and a window over one summary row
per (id, load) carries the last version of each load to the next. Both stay small however many
versions a single id has.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlake.plans.staging import parse_item

ATTRIBUTES = ("item_name", "height", "weight", "base_experience")


def _same(a: str, b: str) -> F.Column:
    return reduce(lambda x, y: x & y, [F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}")) for c in ATTRIBUTES])


def item_versions(item_ledger: DataFrame) -> DataFrame:
    """History rows ``(item_id, attributes..., valid_from, valid_to, is_current)`` of every item."""
    ledger = item_ledger.where(F.col("id").isNotNull())
    typed = parse_item(ledger, keep=("source_file", "raw_payload"))
    versions = typed.select("item_id", *ATTRIBUTES, F.col("ingested_at").alias("loaded_at"), "source_file", "raw_payload")

    attrs = F.struct(*ATTRIBUTES)
    in_load = Window.partitionBy("item_id", "loaded_at").orderBy("source_file", "raw_payload")
    staged = versions.withColumn("a", attrs).withColumn("prev_in_load", F.lag("a").over(in_load))

    # Last version of each load, then the previous load's last version for every load of the id.
    per_load = versions.groupBy("item_id", "loaded_at").agg(
        F.max(F.struct("source_file", "raw_payload", attrs.alias("a"))).getField("a").alias("last_a")
    )
    loads = Window.partitionBy("item_id").orderBy("loaded_at")
    per_load = per_load.withColumn("prev_load_last", F.lag("last_a").over(loads)).select(
        "item_id", "loaded_at", "prev_load_last"
    )

    joined = staged.join(per_load, ["item_id", "loaded_at"], "inner")
    prev = F.when(F.col("prev_in_load").isNull(), F.col("prev_load_last")).otherwise(F.col("prev_in_load"))
    with_prev = joined.withColumn("p", prev)
    opens = F.col("p").isNull() | ~_same("a", "p")
    starts = with_prev.where(opens).select("item_id", *ATTRIBUTES, "loaded_at", "source_file", "raw_payload")

    # valid_to: the next history row's valid_from, inside the same load or in the next load with one.
    starts = starts.withColumn("next_in_load", F.lead("loaded_at").over(in_load))
    opening_loads = starts.select("item_id", "loaded_at").distinct()
    opening_loads = opening_loads.withColumn("next_load", F.lead("loaded_at").over(loads))
    history = starts.join(opening_loads, ["item_id", "loaded_at"], "inner")
    valid_to = F.coalesce("next_in_load", "next_load")
    return history.select(
        "item_id",
        *ATTRIBUTES,
        F.col("loaded_at").alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )
