"""Profile of every field that JSON documents hold, at any depth, to notice when their source changes."""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TYPES = {dict: "object", list: "array", str: "string", int: "number", bool: "boolean", type(None): "null"}


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def fields_of(payload: str | None) -> set[tuple[str, str]]:
    """Every (path, type) in a JSON object; none if the text is something else.

    Keys are joined by dots, and ``[]`` stands for the elements of an array.
    """
    try:
        # Only the kind of a number matters, so none is converted.
        doc = json.loads(payload or "", parse_int=len, parse_float=len, parse_constant=_no_constant)
    except (ValueError, RecursionError):
        return set()
    found, open_ = set(), [("", doc)] if isinstance(doc, dict) else []
    while open_:
        path, value = open_.pop()
        members = ((f"{path}.{k}" if path else k, v) for k, v in value.items()) if isinstance(value, dict) else ((f"{path}[]", v) for v in value)
        for field, member in members:
            found.add((field, TYPES[type(member)]))
            if isinstance(member, (dict, list)):
                open_.append((field, member))
    return found


def payload_fields(ledgers: dict[str, DataFrame]) -> DataFrame:
    """Per entity, field and JSON type: how many documents hold it, and their first and last load.

    Each task counts the fields of its documents before anything is shuffled, so a row goes on for each
    field, not for each document. A field with several types has a row for each. Documents without a
    load time are left out.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen: dict[tuple, list] = {}
            for entity, payload, at in zip(batch["entity"], batch["raw_payload"], batch["at"]):
                for field in fields_of(payload):
                    row = seen.setdefault((entity, *field), [0, at, at])
                    row[0], row[1], row[2] = row[0] + 1, min(row[1], at), max(row[2], at)
            yield pd.DataFrame([(*k, *v) for k, v in seen.items()], columns=["entity", "field", "json_type", "n", "first", "last"])

    rows = [ledger.select(F.lit(e).alias("entity"), "raw_payload", F.unix_micros("loaded_at").alias("at")) for e, ledger in ledgers.items()]
    counted = reduce(DataFrame.unionByName, rows).where("at is not null").mapInPandas(count, "entity string, field string, json_type string, n long, first long, last long")
    return counted.groupBy("entity", "field", "json_type").agg(
        F.sum("n").alias("n_documents"),
        F.timestamp_micros(F.min("first")).alias("first_loaded_at"),
        F.timestamp_micros(F.max("last")).alias("last_loaded_at"),
    )
