"""Repeated documents in the ledgers. All documents are made up for the tests."""

from __future__ import annotations

from starlake.plans.monitoring import ledger_duplicates


def shuffled_bytes(df):
    """Bytes that the collected ``df`` sent through shuffles, as its plan counted them."""
    total, nodes = 0, [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        kind = node.getClass().getSimpleName()
        if kind == "ShuffleExchangeExec":
            total += node.metrics().apply("dataSize").value()
        if kind == "AdaptiveSparkPlanExec":
            nodes.append(node.executedPlan())
        elif kind.endswith("QueryStageExec"):
            nodes.append(node.plan())
        else:
            nodes += [node.children().apply(i) for i in range(node.children().size())]
    return total


def test_only_texts_that_may_repeat_are_shuffled(spark):
    text = lambda i: f'{{"id": {i}, "name": "{"n" * 2000}"}}'
    items = [(i, text(i), f"item/{i % 7}") for i in range(1000)] + [(5, text(5), "item/5"), (6, text(6), "item/0"), (None, "{}", "item/1"), (None, "{}", "item/2"), (7, text(8), "item/1")]
    traits = [(1, text(1), "trait/1"), (None, "{}", "trait/1")]
    ledgers = {e: spark.createDataFrame(rows, "id long, raw_payload string, source_file string") for e, rows in (("item", items), ("trait", traits))}
    found = ledger_duplicates(ledgers)
    assert {tuple(r) for r in found.collect()} == {("item", 5, text(5), 2, 1), ("item", 6, text(6), 2, 2), ("item", None, "{}", 2, 2)}
    assert 0 < shuffled_bytes(found) < 200_000
