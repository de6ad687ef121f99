"""The data checks, kept current from the buckets of the marts that changed since the last check.

A stored row for each value counts how often the value occurs in every checked column. It settles all that
the checks say of the value: whether it is repeated, and whether it lacks a parent. A change of the marts
therefore changes the failures only through the values in the changed buckets: their old rows are
subtracted, their new ones added, and the failures of the values touched are counted before and after.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlake.operators import quality
from starlake.plans import checks
from starlake.plans.store import BucketStore

TALLIES, STATE, DELTA = "check_tallies", "check_state", "check_delta"
#: Rows outside the bounds are counted as a column of this name, under the NULL value.
ROWS = "*"
BOUNDED = (checks.BOUNDS_TESTS[0][1], ROWS)
_PARENTS_AND_CHILDREN = [pair for test in checks.RELATIONSHIP_TESTS for pair in (test[:2], test[2:])]
COLUMNS = list(dict.fromkeys([*checks.UNIQUE_TESTS, *checks.NOT_NULL_TESTS, *_PARENTS_AND_CHILDREN, BOUNDED]))
COUNTS = [f"n{i}" for i in range(len(COLUMNS))]
TABLES = list(dict.fromkeys(table for table, _ in COLUMNS))


def _count(table: str, column: str) -> Column:
    return F.col(COUNTS[COLUMNS.index((table, column))])


def _test_failures() -> dict[tuple[str, str, str], Column]:
    """For each check, the aggregate of tallies that counts its failures."""
    known = F.col("value").isNotNull()
    total = lambda condition, n: F.coalesce(F.sum(F.when(condition, n)), F.lit(0))
    found = {(t, c, quality.UNIQUE): F.count_if(known & (_count(t, c) > 1)) for t, c in checks.UNIQUE_TESTS}
    found |= {(t, c, quality.NOT_NULL): total(~known, _count(t, c)) for t, c in checks.NOT_NULL_TESTS}
    found |= {(t, c, quality.RELATIONSHIPS): total(known & (_count(pt, pc) == 0), _count(t, c)) for t, c, pt, pc in checks.RELATIONSHIP_TESTS}
    return found | {(*BOUNDED, checks.BOUNDS_TESTS[0][0]): total(~known, _count(*BOUNDED))}


def _failures(tallies: DataFrame) -> dict[tuple[str, str, str], int]:
    tests = _test_failures()
    return dict(zip(tests, tallies.agg(*(n.alias(f"t{i}") for i, n in enumerate(tests.values()))).first()))


def _cells(table: str, rows: DataFrame, sign: int) -> DataFrame:
    """(at, value, sign): a row for each checked column of each row."""
    columns = [(i, c) for i, (t, c) in enumerate(COLUMNS) if t == table and c != ROWS]
    cells = rows.select(F.inline(F.array(*(F.struct(F.lit(i).alias("at"), F.col(c).cast("string").alias("value")) for i, c in columns))))
    if table == BOUNDED[0]:
        outside = checks.check_bounds(rows).select(F.lit(COLUMNS.index(BOUNDED)).alias("at"), F.lit(None).cast("string").alias("value"))
        cells = cells.unionByName(outside)
    return cells.withColumn("sign", F.lit(sign))


def _tallied(cells: Iterable[DataFrame]) -> DataFrame:
    """(value, n0, n1, ...): the counts of each value, one for each of ``COLUMNS``."""
    counts = [F.sum(F.when(F.col("at") == i, F.col("sign")).otherwise(0)).alias(n) for i, n in enumerate(COUNTS)]
    return _occurring(reduce(DataFrame.unionByName, cells).groupBy("value").agg(*counts))


def _occurring(tallies: DataFrame) -> DataFrame:
    return tallies.where(reduce(Column.__or__, (F.col(n) != 0 for n in COUNTS)))


def _folders(store: BucketStore, tables: Iterable[str]) -> set[tuple[str, str]]:
    return {(name, folder) for name in tables for folder in store.bucket_folders(name).values()}


def _cells_in(store: BucketStore, folders: Iterable[tuple[str, str]], sign: int) -> list[DataFrame]:
    by_table: dict[str, list[str]] = {}
    for name, folder in folders:
        by_table.setdefault(name, []).append(folder)
    return [_cells(name, store.rows_in(name, paths), sign) for name, paths in by_table.items()]


def _update(store: BucketStore, old: set[tuple[str, str]], new: set[tuple[str, str]], failures: Mapping) -> dict:
    """Bring the tallies from the ``old`` folders of the marts to the ``new`` ones; the failures after it."""
    delta = store.write(DELTA, _tallied(_cells_in(store, old, -1) + _cells_in(store, new, 1)))
    before = set(store.bucket_folders(TALLIES).values())
    sums = [F.sum(n).alias(n) for n in COUNTS]
    store.merge(TALLIES, delta, lambda current: _occurring(current.unionByName(delta).groupBy("value").agg(*sums)))
    after = set(store.bucket_folders(TALLIES).values())
    gone, come = (_failures(store.rows_in(TALLIES, sorted(side))) for side in (before - after, after - before))
    return {test: n - gone[test] + come[test] for test, n in failures.items()}


def running_suite(store: BucketStore) -> DataFrame:
    """The rows of ``quality_suite`` for the current marts, which must all be stored in buckets.

    The state is committed last. A check that stopped before that, like the first one, counts all marts
    anew. The folders of the marts as last checked must still be there.
    """
    state = store.read(STATE).collect() if store.exists(STATE) else []  # a row for each bucket and check
    places = {(r.table_name, r.folder) for r in state if r.folder}
    tallied = {place for place in places if place[0] == TALLIES}
    checked, now = places - tallied, _folders(store, TABLES)
    failures = {(r.table_name, r.column_name, r.check_name): r.failures for r in state if not r.folder}
    complete = bool(state) and tallied == _folders(store, [TALLIES])
    if not complete:
        failures = _failures(store.write(TALLIES, _tallied(_cells_in(store, now, 1))))
    elif checked != now:
        failures = _update(store, checked - now, now - checked, failures)
    verdicts = store.spark.createDataFrame([(*test, n) for test, n in failures.items()], "table_name string, column_name string, check_name string, failures long")
    if not complete or checked != now:
        folders = store.spark.createDataFrame(list(now | _folders(store, [TALLIES])), "table_name string, folder string")
        store.write(STATE, verdicts.unionByName(folders, allowMissingColumns=True).coalesce(1))
    return verdicts.withColumn("passed", F.col("failures") == 0)
