"""Jobs over the bundled test tables, compared with their DuckDB SQL and with brute force."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
from decimal import Decimal

import duckdb
import pytest

from starlake.jobs import extraction, incremental, lake, monitoring, warehouse

TABLES = ["item_ledger", "category_ledger", "trait_ledger", "lake_lines", "listing_pages", "fetch_responses"]
JOBS = {
    "latest_per_key": warehouse.latest_per_key,
    "stg_category": warehouse.stg_category,
    "dim_category": warehouse.dim_category,
    "stg_trait": warehouse.stg_trait,
    "dim_trait": warehouse.dim_trait,
    "known_ids": extraction.known_ids,
    "listing_urls": extraction.listing_urls,
    "new_item_urls": extraction.new_item_urls,
    "ledger_duplicates": monitoring.ledger_duplicates,
    "source_freshness": monitoring.source_freshness,
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def _duck(data_dir):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def test_item_versions_matches_brute_force(spark, data_dir):
    ledger = _duck(data_dir).sql("SELECT id, raw_payload, source_file, loaded_at FROM item_ledger WHERE id IS NOT NULL").fetchall()

    def as_int(v):
        if v is None or isinstance(v, bool):
            return None
        if isinstance(v, str):
            v = v.strip()
            return int(v) if v.lstrip("+-").isdigit() else None
        return int(v) if float(v).is_integer() else None

    by_id = {}
    for i, payload, source, loaded in ledger:
        doc = json.loads(payload)
        attrs = (doc.get("name"), as_int(doc.get("height")), as_int(doc.get("weight")), as_int(doc.get("base_experience")))
        by_id.setdefault(i, []).append(((loaded, source, payload), attrs))
    want = []
    for i, versions in by_id.items():
        versions.sort(key=lambda v: v[0])
        opened = []
        for order, attrs in versions:
            if not opened or opened[-1][1] != attrs:
                opened.append((order[0], attrs))
        for n, (start, attrs) in enumerate(opened):
            end = opened[n + 1][0] if n + 1 < len(opened) else None
            want.append((i, *attrs, start, end, end is None))
    got = monitoring.item_versions(spark, data_dir).collect()
    assert _rows(got) == _rows(want)


def test_rerun_changes_nothing(spark, data_root):
    rows = incremental.warehouse_rerun_noop(spark, os.path.join(data_root, "sf0.001")).collect()
    assert len(rows) == 10
    assert all(r.rows_before == r.rows_after and r.rows_changed == 0 for r in rows)


def test_incremental_equals_full_when_nothing_is_removed(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    assert incremental.incremental_drift_audit(spark, d).count() == 0


def test_load_appends_each_file_once(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    appended = lake.raw_delta_load(spark, d)
    files = lake.unloaded_files(spark, d).where("not has_malformed")
    assert appended.select("source_file").distinct().count() == files.count()
    assert appended.count() == files.groupBy().sum("n_lines").collect()[0][0]
