from __future__ import annotations

from starlake.plans import checks, marts, reports, staging
from tests import golden


def _build(spark):
    ledgers = golden.ledgers(spark)
    return marts.full_build(
        staging.stg_item(ledgers["item"]), staging.stg_category(ledgers["category"]), staging.stg_trait(ledgers["trait"])
    )


def test_mart_sizes(spark):
    built = _build(spark)
    assert built.dim_item.count() == 6
    assert built.fact_item_stats.count() == 6
    assert built.bridge_item_category.count() == 9
    assert built.bridge_item_trait.count() == 8


def test_category_aggregate(spark):
    rows = {r.category_name: tuple(r)[1:] for r in _build(spark).agg_category_stats.collect()}
    assert rows == {
        "ember": (2, 40.0, 125.0, 50.0, 85.0),
        "gale": (1, 30.0, 130.0, 40.0, 140.0),
        "stone": (4, 66.25, 94.5, 82.75, 40.0),
        "tide": (2, 65.0, 77.5, 70.0, 70.0),
        "void": (0, None, None, None, None),
    }


def test_reports(spark):
    built = _build(spark)
    top = reports.report_top_category(built.agg_category_stats).collect()
    assert [tuple(r) for r in top] == [("gale", 1, 130.0)]
    heavy = reports.report_heaviest(built.dim_item, built.bridge_item_category).collect()
    assert [(r.item_name, r.weight, r.primary_category) for r in heavy] == [
        ("crag", 2100, "stone"),
        ("anvil", 900, "ember"),
        ("flint", 700, "stone"),
        ("eddy", 450, "tide"),
        ("brook", 100, "tide"),
    ]
    ratio = reports.report_ratio(built.dim_item, built.fact_item_stats, built.bridge_item_category).collect()
    # brook's attack is exactly 100 and stays out; crag's 102/80 rounds on the binary value to 1.27.
    assert [(r.item_name, r.ratio) for r in ratio] == [("dart", 3.25), ("anvil", 2.0), ("crag", 1.27), ("flint", 1.0)]
    assert [r.rank for r in ratio] == [1, 2, 3, 4]


def test_all_checks_pass(spark):
    built = _build(spark)
    suite = checks.quality_suite(spark, built.as_dict()).collect()
    assert len(suite) == 27
    assert all(r.passed for r in suite), [r for r in suite if not r.passed]


def test_checks_fail_on_bad_data(spark):
    built = _build(spark)
    tables = built.as_dict()
    # A repeated dimension row, a NULL name, an orphan link and a stat out of range.
    tables["dim_item"] = tables["dim_item"].unionByName(tables["dim_item"].limit(1))
    tables["dim_trait"] = tables["dim_trait"].unionByName(
        spark.createDataFrame([(9, None, True, golden.DAY1)], tables["dim_trait"].schema)
    )
    tables["bridge_item_category"] = tables["bridge_item_category"].unionByName(
        spark.createDataFrame([(1, "nowhere", 3, False, golden.DAY1)], tables["bridge_item_category"].schema)
    )
    tables["fact_item_stats"] = tables["fact_item_stats"].unionByName(
        spark.createDataFrame([(7, 0, 300, 1, 1, 1, 1, golden.DAY1)], tables["fact_item_stats"].schema)
    )
    failed = {(r.table_name, r.column_name, r.check_name): r.failures for r in checks.quality_suite(spark, tables).collect() if not r.passed}
    assert failed == {
        ("dim_item", "item_id", "unique"): 1,
        ("dim_item", "item_name", "unique"): 1,
        ("dim_trait", "trait_name", "not_null"): 1,
        ("bridge_item_category", "category_name", "relationships"): 1,
        ("fact_item_stats", "item_id", "relationships"): 1,
        ("fact_item_stats", "*", "stat_bounds"): 1,
    }
