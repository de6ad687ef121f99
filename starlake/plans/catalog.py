"""Name every layer of the warehouse for ad-hoc SQL: raw ledgers, staging views and marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starlake.plans import marts, staging


def register(spark: SparkSession, ledgers: dict[str, DataFrame], built: dict[str, DataFrame] | None = None) -> list[str]:
    """Create temporary views ``<entity>_ledger``, ``stg_<entity>`` and one per mart; return their names.

    Marts default to a full build from the ledgers; pass ``built`` to expose stored marts instead.
    """
    views = {f"{e}_ledger": df for e, df in ledgers.items()}
    stg = {
        "stg_item": staging.stg_item(ledgers["item"]),
        "stg_category": staging.stg_category(ledgers["category"]),
        "stg_trait": staging.stg_trait(ledgers["trait"]),
    }
    views.update(stg)
    if built is None:
        built = marts.full_build(stg["stg_item"], stg["stg_category"], stg["stg_trait"]).as_dict()
    views.update(built)
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return sorted(views)
