from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from starlake.functions import lax_bool, lax_int, round_half_away, url_id
from starlake.operators.dedup import latest_per_key
from starlake.operators.incremental import upsert
from starlake.sources.fetch import fetch_outcomes

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def test_url_id(spark):
    urls = [
        "https://api.example.test/v2/item/7/",
        "https://api.example.test/v2/item/7",
        "https://api.example.test/v2/item/7//",
        "https://api.example.test/v2/item/abc/",
        "https://api.example.test/v2/item/",
        None,
    ]
    df = spark.createDataFrame([(u,) for u in urls], "u string")
    assert [r.i for r in df.select(url_id("u").alias("i")).collect()] == [7, 7, 7, None, None, None]


def test_lax_coercions(spark):
    texts = ["7", "+7", "7.0", "1e2", "7.5", "tall", None, "true", "FALSE", "1", "0"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(lax_int("t").alias("i"), lax_bool("t").alias("b")).collect()
    assert [r.i for r in rows] == [7, 7, 7, 100, None, None, None, None, None, 1, 0]
    assert [r.b for r in rows] == [None, None, None, None, None, None, None, True, False, True, False]


def test_round_half_away_on_binary_value(spark):
    df = spark.createDataFrame([(102.0 / 80.0,), (2.5,), (-2.5,), (1.005,)], "x double")
    assert [r.r for r in df.select(round_half_away("x", 2).alias("r")).collect()] == [1.27, 2.5, -2.5, 1.0]


def _brute_latest(rows):
    best = {}
    for r in rows:
        k = r[0]
        if k not in best or (r[3], r[2], r[1]) > (best[k][3], best[k][2], best[k][1]):
            best[k] = r
    return sorted(best.values(), key=repr)


def test_latest_per_key_matches_brute_force_under_skew(spark):
    rng = random.Random(7)
    rows = []
    for n in range(3000):
        key = 25 if n % 3 == 0 else rng.choice([None, 1, 2, 3, 4, 5])
        ts = T0 + dt.timedelta(days=rng.randint(0, 5))
        rows.append((key, f"p{rng.randint(0, 9)}", f"f{rng.randint(0, 3)}", ts))
    rows += rows[:50]  # exact repeats
    df = spark.createDataFrame(rows, "id bigint, raw_payload string, source_file string, loaded_at timestamp")
    got = latest_per_key(df, ["id"], ["loaded_at", "source_file", "raw_payload"]).collect()
    want = _brute_latest(rows)

    def plain(r):
        ts = r[3].astimezone(dt.timezone.utc).replace(tzinfo=None) if r[3].tzinfo else r[3]
        return (r[0], r[1], r[2], ts)

    assert sorted((plain(tuple(r)) for r in got), key=repr) == sorted((plain(w) for w in want), key=repr)


def test_upsert_keeps_null_keys_and_batch_repeats(spark):
    schema = "k bigint, v string"
    target = spark.createDataFrame([(1, "old"), (2, "old"), (None, "old-null")], schema)
    batch = spark.createDataFrame([(2, "new"), (2, "new"), (None, "new-null"), (3, "new")], schema)
    got = sorted((tuple(r) for r in upsert(target, batch, ["k"]).collect()), key=repr)
    assert got == sorted([(1, "old"), (None, "old-null"), (2, "new"), (2, "new"), (None, "new-null"), (3, "new")], key=repr)


def test_fetch_outcomes(spark):
    ok_body = '{"id": 1}'
    log = [
        ("u/retry", 1, 503, "busy"),
        ("u/retry", 2, None, None),
        ("u/retry", 3, 200, ok_body),
        ("u/retry", 3, 200, ok_body),  # logged twice
        ("u/dead", 1, 404, "{}"),
        ("u/dead", 2, 404, "{}"),
        ("u/dead", 3, 404, "{}"),
        ("u/dead", 4, 404, "{}"),
        ("u/dead", 5, 404, "{}"),
        ("u/gap", 1, 500, "x"),
        ("u/gap", 3, 200, ok_body),  # attempt 2 never logged, so attempt 3 never happens
        ("u/html", 1, 200, "<html></html>"),
        ("u/late", 1, 200, ok_body),
        ("u/late", 2, 200, '{"id": 2}'),
    ]
    df = spark.createDataFrame(log, "url string, attempt int, status int, body string")
    got = {r.url: (r.ok, r.attempts, r.payload, r.last_status) for r in fetch_outcomes(df).collect()}
    assert got == {
        "u/retry": (True, 3, ok_body, 200),
        "u/dead": (False, 5, None, 404),
        "u/gap": (False, 1, None, 500),
        "u/html": (False, 1, None, 200),
        "u/late": (True, 1, ok_body, 200),
    }


def test_partition_count_does_not_change_latest(spark):
    df = spark.range(0, 2000).select(
        (F.col("id") % 17).alias("id"),
        F.concat(F.lit("p"), (F.col("id") % 5).cast("string")).alias("raw_payload"),
        F.lit("f").alias("source_file"),
        F.timestamp_seconds(F.col("id") % 11).alias("loaded_at"),
    )
    a = latest_per_key(df.repartition(1), ["id"], ["loaded_at", "source_file", "raw_payload"]).collect()
    b = latest_per_key(df.repartition(13), ["id"], ["loaded_at", "source_file", "raw_payload"]).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_a_warehouse_starts_from_nothing_and_survives_a_half_written_table(spark, tmp_path):
    import datetime as dt

    from starlake.plans.warehouse import MART_NAMES, Warehouse

    # Two invented documents in one lake file.
    lines = spark.createDataFrame(
        [
            ("category/year=2024/month=06/day=21/a+b.jsonl", 1, '{"id": 1, "name": "red"}'),
            ("category/year=2024/month=06/day=21/a+b.jsonl", 2, '{"id": 2, "name": "blue"}'),
        ],
        "source_file string, line_no int, line string",
    )
    wh = Warehouse(spark, str(tmp_path))
    (tmp_path / "tables" / "dim_category" / "v=1").mkdir(parents=True)
    wh.build(lines, dt.datetime(2024, 6, 22))
    assert set(wh.marts()) == set(MART_NAMES)
    assert wh.mart("dim_category").count() == 2
    assert wh.load(lines, dt.datetime(2024, 6, 23)).count() == 0
    wh.refresh(wh.ledgers())
    assert wh.mart("dim_item").count() == 0
