"""Incremental extraction: which URLs to fetch, what to do with the answers, which links to follow.

Known ids come from the raw ledgers, never the lake, so an item sitting in an unloaded lake file
is requested again. Every set of ids stays a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlake.functions import url_id
from starlake.plans.contracts import check_by_entity
from starlake.session import scratch_dir
from starlake.sources.fetch import fetch_outcomes, outcomes_for
from starlake.sources.lake import write_lake
from starlake.sources.listing import listing_urls, unusable_listing_urls

LANDED, REJECTED, FAILED = "landed", "rejected", "failed"
LOOKUP_ENTITIES = ("category", "trait")


def known_ids(ledgers: dict[str, DataFrame]) -> DataFrame:
    """Distinct non-null ids per entity: ``(entity, id)``."""
    frames = [
        ledger.where(F.col("id").isNotNull()).select(F.lit(entity).alias("entity"), "id")
        for entity, ledger in ledgers.items()
    ]
    return reduce(DataFrame.unionByName, frames).distinct()


def new_item_urls(pages: DataFrame, item_ledger: DataFrame) -> DataFrame:
    """Listed item URLs whose id is not in the ledger, one per id (smallest URL text)."""
    listed = listing_urls(pages).where(F.col("item_id").isNotNull())
    known = item_ledger.where(F.col("id").isNotNull()).select(F.col("id").alias("item_id")).distinct()
    new = listed.join(known, "item_id", "left_anti")
    return new.groupBy("item_id").agg(F.min("url").alias("url"))


def stale_items(item_ledger: DataFrame, pages: DataFrame, run_time: dt.datetime, max_age: dt.timedelta) -> DataFrame:
    """Loaded items whose newest load is older than ``max_age`` at ``run_time`` and that are still listed."""
    newest = item_ledger.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("item_id")).agg(
        F.max("loaded_at").alias("last_loaded_at")
    )
    stale = newest.where(F.col("last_loaded_at") < F.lit(run_time - max_age))
    listed = listing_urls(pages).where(F.col("item_id").isNotNull()).groupBy("item_id").agg(F.min("url").alias("url"))
    return stale.join(listed, "item_id", "inner").select("item_id", "url", "last_loaded_at")


# Where each kind of link sits in an item document.
ITEM_LINK_PATHS = (("category", "$.types", "$.type.url"), ("trait", "$.abilities", "$.ability.url"))


def item_links(docs: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Category and trait links of item documents: ``(item_id, entity, url, id)``.

    Elements that are not objects or lack a string url are skipped; ``id`` is NULL for a URL
    without a numeric last segment.
    """
    doc = F.try_parse_json(F.col(payload_col))
    frames = []
    for entity, array_path, url_path in ITEM_LINK_PATHS:
        elements = docs.select(
            F.try_variant_get(doc, "$.id", "string").alias("item_id"),
            F.explode(F.try_variant_get(doc, array_path, "array<variant>")).alias("e"),
        )
        url = F.try_variant_get("e", url_path, "variant")
        frames.append(
            elements.where(F.schema_of_variant(url) == "STRING").select(
                "item_id", F.lit(entity).alias("entity"), F.try_variant_get("e", url_path, "string").alias("url")
            )
        )
    links = reduce(DataFrame.unionByName, frames)
    return links.withColumn("id", url_id("url"))


def discover_dependencies(item_docs: DataFrame, ledgers: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Links from item documents to lookups not loaded yet, one URL per (entity, id).

    Returns ``(requests, bad_links)``: requests ``(entity, id, url)`` with the smallest link text
    per id; bad links ``(item_id, entity, url)`` have no numeric id and are quarantined.
    """
    links = item_links(item_docs)
    bad = links.where(F.col("id").isNull()).select("item_id", "entity", "url").distinct()
    known = known_ids({e: ledgers[e] for e in LOOKUP_ENTITIES})
    linked = links.where(F.col("id").isNotNull()).groupBy("entity", "id").agg(F.min("url").alias("url"))
    requests = linked.join(known, ["entity", "id"], "left_anti")
    return requests, bad


def judge(outcomes: DataFrame, entity_col: str = "entity") -> DataFrame:
    """Outcome per request: landed (contract accepts the payload), rejected, or failed (no success).

    Adds ``outcome`` and ``violations`` to request rows joined with their fetch outcomes.
    """
    checked = check_by_entity(outcomes.withColumn("_payload", F.when(F.col("ok"), F.col("payload"))), "_payload", entity_col)
    outcome = F.when(~F.col("ok"), F.lit(FAILED)).when(F.col("valid"), F.lit(LANDED)).otherwise(F.lit(REJECTED))
    violations = F.when(F.col("ok") & ~F.col("valid"), F.col("violations"))
    return checked.withColumn("outcome", outcome).withColumn("violations", violations).drop("_payload", "valid")


def set_aside(rows: DataFrame, root: str, kind: str) -> None:
    """Append rows that a run cannot use to the quarantine table ``kind`` under ``root``."""
    rows.write.mode("append").parquet(f"{root.rstrip('/')}/quarantine/{kind}")


def extraction_phase(
    spark: SparkSession,
    requests: DataFrame,
    fetched: DataFrame,
    root: str,
    run_time: dt.datetime,
    entities: tuple[str, ...],
) -> DataFrame:
    """Fetch outcomes of ``requests (entity, id, url)``, judged and landed.

    Returns ``(entity, id, url, outcome, attempts, payload, violations)``; the caller decides
    which columns to show. Landed payloads are written unchanged under ``<root>/lake``, rejected ones
    with the rules they break to the quarantine table ``documents``. The outcomes are stored before
    anything reads them, so no request is made twice, even if executors are lost.
    """
    stored = scratch_dir(spark, "outcomes")
    judge(outcomes_for(requests, fetched)).write.parquet(stored)
    judged = spark.read.parquet(stored)
    write_lake(spark, judged.where(F.col("outcome") == LANDED).select("entity", "payload"), f"{root}/lake", run_time, entities)
    set_aside(judged.where(F.col("outcome") == REJECTED).select("entity", "id", "url", "payload", "violations"), root, "documents")
    return judged


def run_extraction(
    spark: SparkSession,
    pages: DataFrame,
    ledgers: dict[str, DataFrame],
    respond: Callable[[DataFrame], DataFrame],
    root: str,
    run_time: dt.datetime,
) -> DataFrame:
    """Whole extraction: land new listed items, then the lookups that items link to; one row per request.

    ``respond`` takes the urls of a phase and returns the log of the requests made for them: a stored log,
    or ``request_log`` for live ones. Listed urls and links without a numeric id are set aside. When no
    listed item is new, the run ends there with no rows.
    """
    set_aside(unusable_listing_urls(pages), root, "listed_urls")
    requests = new_item_urls(pages, ledgers["item"]).select(F.lit("item").alias("entity"), F.col("item_id").alias("id"), "url")
    items = extraction_phase(spark, requests, fetch_outcomes(respond(requests.select("url"))), root, run_time, ("item",))
    if items.isEmpty():
        return items
    known = ledgers["item"].select(F.col("raw_payload").alias("payload"))
    links, bad = discover_dependencies(known.unionByName(items.where(F.col("outcome") == LANDED).select("payload")), ledgers)
    set_aside(bad, root, "links")
    lookups = extraction_phase(spark, links, fetch_outcomes(respond(links.select("url"))), root, run_time, LOOKUP_ENTITIES)
    return items.unionByName(lookups)


def request_report(log: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Every request of a log with what became of it: ``(entity, id, url, attempt, wait_seconds, status, outcome)``.

    ``outcome`` is landed or rejected for the request that succeeded, retry for others, and failed for the
    last one of a url that never did.
    """
    settled = outcomes.select("entity", "id", "url", "attempts", F.col("outcome").alias("end"))
    outcome = F.when(F.col("attempt") == F.col("attempts"), F.col("end")).otherwise("retry")
    return log.join(settled, "url").select("entity", "id", "url", "attempt", "wait_seconds", "status", outcome.alias("outcome"))
