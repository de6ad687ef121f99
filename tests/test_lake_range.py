"""Reading a date range of real lake files."""

from __future__ import annotations

import datetime as dt
import time

from starlake.sources.lake import read_lake_files, read_lake_range, scan_lines, scan_range, write_lake


def test_a_date_range_is_pruned_by_partitions(spark, tmp_path):
    root = f"{tmp_path}/lake"
    for day in (1, 2, 3, 4):
        docs = [("item", f'{{"id": {day}}}'), ("item", " not json\r"), ("trait", f'{{"id": {day}}}')]
        write_lake(spark, spark.createDataFrame(docs, "entity string, payload string"), root, dt.datetime(2024, 6, day, 5, tzinfo=dt.timezone.utc), ["item", "trait"])
    loose = tmp_path / "lake/item/year=2024/month=06/day=03/by+hand 1.jsonl"  # a file beside the writer's folders
    loose.write_text('{"id": 9}\n\n{"id": 10}')
    first, last = dt.date(2024, 6, 2), dt.date(2024, 6, 3)
    found = read_lake_range(spark, root, "item", first, last)
    rows = scan_lines(found).collect()
    assert sorted(rows, key=str) == sorted(scan_range(read_lake_files(spark, root), "item", first, last).collect(), key=str)
    assert {(r.id, r.line_no, r.day) for r in rows if r.id in (9, 10)} == {(9, 1, "03"), (10, 3, "03")} and len(rows) == 6
    plan = found._jdf.queryExecution().executedPlan().toString()
    pruned = plan.split("PartitionFilters: [", 1)[1]
    assert "make_date" in pruned.split("PushedFilters", 1)[0]
    assert len(found.select("source_file").distinct().collect()) == len({r.source_file for r in rows})
    assert read_lake_range(spark, root, "category", first, last).count() == 0


def test_lines_are_trimmed_and_parsed_in_linear_time(spark):
    """Made-up lines; a long run of blanks inside a document costs no more than other text."""
    gap = " " * 300_000
    texts = [
        (f' \t{{"id": 1,{gap}"name": "a  b"}} \r', f'{{"id": 1,{gap}"name": "a  b"}}', True, 1),
        ('{"id": "07"}\x0b\x0c', '{"id": "07"}', True, 7),
        ('{"id": 3} {"id": 4}', '{"id": 3} {"id": 4}', False, 3),
        ('{"id": 5.5}', '{"id": 5.5}', True, None),
        ('[{"id": 6}]', '[{"id": 6}]', False, None),
        ('{"id": 8, "na', '{"id": 8, "na', False, None),
        (" \t\r", None, None, None),
    ]
    lines = spark.createDataFrame([("item/x.jsonl", i, t[0]) for i, t in enumerate(texts)], "source_file string, line_no int, line string")
    start = time.monotonic()
    found = {r.line_no: (r.raw_payload, r.is_json, r.id) for r in scan_lines(lines).collect()}
    assert time.monotonic() - start < 20
    assert found == {i: t[1:] for i, t in enumerate(texts) if t[1] is not None}
