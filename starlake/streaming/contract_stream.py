"""Streaming contract split over a stream of fetch responses.

Every micro-batch appends its response rows to a response log, then settles the URLs it touched
from all of their logged attempts (as in ``fetch_outcomes``), judges successful payloads by their
entity's contract, and merges the verdicts into a results table keyed by URL. Valid documents
not landed before go to the lake; rejected ones to quarantine with their reasons.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from starlake.functions import url_entity
from starlake.operators.incremental import upsert
from starlake.plans.contracts import check_by_entity
from starlake.plans.store import TableStore
from starlake.sources import fs
from starlake.sources.fetch import fetch_outcomes
from starlake.sources.lake import write_lake
from starlake.sources.tables import ENTITIES


class ContractSplitSink:
    """``foreachBatch`` sink keeping ``results (url, entity, valid, violations, payload)`` current."""

    def __init__(self, root: str, lake_root: str, run_time: dt.datetime):
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/responses"
        self.lake_root = lake_root
        self.run_time = run_time

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        store = TableStore(spark, f"{self.root}/tables")
        batch.select("url", "attempt", "status", "body").write.mode("append").parquet(self.log_path)
        touched = batch.select("url").distinct()
        log = spark.read.parquet(self.log_path).join(touched, "url", "left_semi")
        settled = fetch_outcomes(log).where("ok").withColumn("entity", url_entity("url"))
        verdicts = check_by_entity(settled).select("url", "entity", "valid", "violations", "payload")
        if store.exists("results"):
            previous = store.read("results")
            merged = upsert(previous, verdicts, ["url"])
        else:
            merged = verdicts
        results = store.write("results", merged)
        fresh = results.join(touched, "url", "left_semi").where("valid")
        # What has landed is recorded after it has; a batch replayed after a crash lands the rest.
        landed_path = f"{self.root}/landed"
        if fs.exists(spark, landed_path):
            fresh = fresh.join(spark.read.parquet(landed_path).distinct(), "url", "left_anti")
        write_lake(spark, fresh.select("entity", "payload"), self.lake_root, self.run_time, ENTITIES)
        fresh.select("url").write.mode("append").parquet(landed_path)

    def results(self, spark) -> DataFrame:
        store = TableStore(spark, f"{self.root}/tables")
        if not store.exists("results"):
            return spark.createDataFrame([], "url string, entity string, valid boolean")
        return store.read("results")

    def quarantine(self, spark) -> DataFrame:
        return self.results(spark).where("not valid").select("url", "payload", "violations")
