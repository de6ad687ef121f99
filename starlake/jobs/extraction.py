"""Jobs of the extraction side: listing, known ids, fetching, contracts, discovery and landing.

The fetch log ``fetch_responses`` stands in for the remote API: its row for a URL and attempt n
is the answer to the n-th request of that URL. The bundled runs replay the extraction of
2024-06-30 06:00 UTC.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlake.functions import url_entity
from starlake.plans import extraction
from starlake.plans.contracts import check_by_entity, check_entity, document_faults
from starlake.session import scratch_dir
from starlake.sources import listing
from starlake.sources.fetch import fetch_outcomes, logged_answer, request_log, with_logged_answers
from starlake.sources.lake import write_lake
from starlake.sources.tables import ENTITIES, read_input_ledger, read_table

RUN_TIME = dt.datetime(2024, 6, 30, 6, 0, tzinfo=dt.timezone.utc)
REFRESH_AGE = dt.timedelta(days=60)


def _ledgers(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {e: read_input_ledger(spark, data_dir, e) for e in ENTITIES}


def _outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return fetch_outcomes(read_table(spark, data_dir, "fetch_responses"))


def _fetched_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    ok = _outcomes(spark, data_dir).where("ok")
    return ok.withColumn("entity", url_entity("url"))


def listing_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct listed item URLs with their numeric id."""
    return listing.listing_urls(read_table(spark, data_dir, "listing_pages"))


def known_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct loaded ids per entity."""
    return extraction.known_ids(_ledgers(spark, data_dir))


def new_item_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed item URLs whose id is not loaded yet."""
    return extraction.new_item_urls(read_table(spark, data_dir, "listing_pages"), read_input_ledger(spark, data_dir, "item"))


def fetch_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of each requested URL under five attempts."""
    return _outcomes(spark, data_dir)


def _judged(spark: SparkSession, checked: DataFrame) -> DataFrame:
    """Judged documents, stored once; valid ones are landed in a lake, rejected ones set aside with the rules they break."""
    root = scratch_dir(spark, "contracts")
    checked.write.parquet(f"{root}/judged")
    judged = spark.read.parquet(f"{root}/judged")
    write_lake(spark, judged.where("valid").select("entity", "payload"), f"{root}/lake", RUN_TIME, ENTITIES)
    extraction.set_aside(judged.where("not valid").select("entity", "url", "payload", "violations"), root, "documents")
    return judged


def _contract(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    docs = _fetched_docs(spark, data_dir).where(F.col("entity") == entity)
    return _judged(spark, check_entity(docs, entity)).select("url", "valid")


def contract_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity of fetched item documents."""
    return _contract(spark, data_dir, "item")


def contract_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity of fetched category documents."""
    return _contract(spark, data_dir, "category")


def contract_trait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity of fetched trait documents."""
    return _contract(spark, data_dir, "trait")


def contract_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity of every fetched document under its entity's contract."""
    return _judged(spark, check_by_entity(_fetched_docs(spark, data_dir))).select("url", "entity", "valid")


def contract_violation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid and rejected fetched documents per entity."""
    split = contract_split(spark, data_dir)
    return split.groupBy("entity").agg(
        F.count_if(F.col("valid")).cast("bigint").alias("n_valid"),
        F.count_if(~F.col("valid")).cast("bigint").alias("n_rejected"),
    )


def _item_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ledger item document plus every fetched item document the contract accepts."""
    ledger_docs = read_input_ledger(spark, data_dir, "item").select(F.col("raw_payload").alias("payload"))
    fetched = check_entity(_fetched_docs(spark, data_dir).where(F.col("entity") == "item"), "item")
    return ledger_docs.unionByName(fetched.where("valid").select("payload"))


def discover_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category and trait links to ids not loaded yet, one URL per id; links without a numeric id are set aside."""
    requests, bad = extraction.discover_dependencies(_item_documents(spark, data_dir), _ledgers(spark, data_dir))
    extraction.set_aside(bad, scratch_dir(spark, "discover"), "links")
    return requests


def refresh_stale_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed items whose newest load is more than 60 days before the run."""
    return extraction.stale_items(
        read_input_ledger(spark, data_dir, "item"), read_table(spark, data_dir, "listing_pages"), RUN_TIME, REFRESH_AGE
    )


def _new_items_phase(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    extraction.set_aside(listing.unusable_listing_urls(read_table(spark, data_dir, "listing_pages")), root, "listed_urls")
    requests = new_item_urls(spark, data_dir).select(F.lit("item").alias("entity"), F.col("item_id").alias("id"), "url")
    return extraction.extraction_phase(spark, requests, _outcomes(spark, data_dir), root, RUN_TIME, ("item",))


def _lookups_phase(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    requests, bad_links = extraction.discover_dependencies(_item_documents(spark, data_dir), _ledgers(spark, data_dir))
    extraction.set_aside(bad_links, root, "links")
    return extraction.extraction_phase(spark, requests, _outcomes(spark, data_dir), root, RUN_TIME, extraction.LOOKUP_ENTITIES)


def extract_new_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch, validate and land every new listed item; one outcome row per request."""
    phase = _new_items_phase(spark, data_dir, scratch_dir(spark, "extract"))
    return phase.select(F.col("id").alias("item_id"), "url", "outcome", "attempts")


def extract_linked_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch, validate and land the categories and traits items link to but the ledgers lack."""
    phase = _lookups_phase(spark, data_dir, scratch_dir(spark, "extract"))
    return phase.select("entity", "id", "url", "outcome", "attempts")


def refresh_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch, validate and land again every item that has grown stale; one outcome row per request."""
    requests = refresh_stale_items(spark, data_dir).select(F.lit("item").alias("entity"), F.col("item_id").alias("id"), "url")
    answers = fetch_outcomes(read_table(spark, data_dir, "refresh_responses"))
    phase = extraction.extraction_phase(spark, requests, answers, scratch_dir(spark, "refresh"), RUN_TIME, ("item",))
    return phase.select(F.col("id").alias("item_id"), "url", "outcome", "attempts")


def incremental_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole extraction run: new items, then the lookups they link to.

    When no listed item is new the run stops after the listing and returns no rows.
    """
    log = read_table(spark, data_dir, "fetch_responses")
    outcomes = extraction.run_extraction(
        spark, read_table(spark, data_dir, "listing_pages"), _ledgers(spark, data_dir), lambda urls: log, scratch_dir(spark, "extract"), RUN_TIME
    )
    return outcomes.select("entity", "id", "url", "outcome", "attempts")


def live_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole extraction run that makes its requests itself; one row per request.

    The transport answers from the fetch log, and the waits between attempts are recorded but not kept.
    """
    answers, logs = read_table(spark, data_dir, "fetch_responses"), []

    def respond(urls: DataFrame) -> DataFrame:
        path = scratch_dir(spark, "requests")
        request_log(with_logged_answers(urls, answers), logged_answer, sleep=lambda seconds: None).write.parquet(path)
        logs.append(spark.read.parquet(path))
        return logs[-1]

    outcomes = extraction.run_extraction(
        spark, read_table(spark, data_dir, "listing_pages"), _ledgers(spark, data_dir), respond, scratch_dir(spark, "live-extract"), RUN_TIME
    )
    return extraction.request_report(reduce(DataFrame.unionByName, logs), outcomes)


def rejected_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fault of each fetched or refreshed document that its contract rejects.

    The documents are first stored unchanged beside their faults in a quarantine table.
    """
    logs = [fetch_outcomes(read_table(spark, data_dir, name)) for name in ("fetch_responses", "refresh_responses")]
    docs = reduce(DataFrame.unionByName, logs).where("ok").select("url", url_entity("url").alias("entity"), "payload")
    root = scratch_dir(spark, "rejected")
    extraction.set_aside(document_faults(check_by_entity(docs).where("not valid")), root, "documents")
    stored = spark.read.parquet(f"{root}/quarantine/documents")
    return stored.select("url", "entity", F.explode("faults").alias("fault")).select("url", "entity", "fault.*").distinct()
