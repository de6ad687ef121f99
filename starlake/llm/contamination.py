"""Benchmark items inside long documents, by size-partitioned MinHash containment search.

A short item and a long document have hardly any Jaccard similarity, however much of the item the
document holds. So items are partitioned by size, and for each size the documents are read in
overlapping windows not much longer than its items. There containment implies a known similarity, and
equal minimum hashes find it. What is found is verified on the item's whole shingle set.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlake.llm.words import blocks, mixed, shingles

#: Minimum hashes compared for each window. An item of which a window holds 80 % is missed once in 10,000.
HASHES = 32
#: Characters of items searched for in one pass over the documents; more items take more passes.
PASS_CHARS = 4_000_000
_FACTORS = mixed(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)


class ItemIndex:
    """Short texts by size, ready to be found in long ones.

    An item of fewer than five words has no shingle of that width: it is one shingle, of its own width.
    """

    def __init__(self, ids: list[int], texts: list[bytes]):
        whole = [(i, np.unique(shingles([t])[0])) for i, t in zip(ids, texts) if len(t.split()) >= 5]
        self.ids, self.sets = [i for i, _ in whole], [s for _, s in whole]
        self.short = []
        for width in range(1, 5):
            few = [(i, t) for i, t in zip(ids, texts) if len(t.split()) == width]
            if few:
                self.short.append((width, np.array([i for i, _ in few]), shingles([t for _, t in few], width)[0]))
        self.partitions = []
        for least in sorted({1 << len(s).bit_length() - 1 for s in self.sets}):
            members = np.array([k for k, s in enumerate(self.sets) if 1 << len(s).bit_length() - 1 == least])
            minima = np.array([[(self.sets[k] * f).min() for k in members] for f in _FACTORS])
            order = np.argsort(minima, axis=1)
            self.partitions.append((least, members[order], np.take_along_axis(minima, order, 1)))

    def _alike(self, found: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Positions of shingles and item numbers at which a window and an item share a minimum hash."""
        for least, members, minima in self.partitions:
            # Blocks of half the least size; a window of as many blocks as hold any item of this size, wherever it starts.
            block = max(1, least // 2)
            span = 1 if least == 1 else -(-(2 * least - 1) // block) + (block > 1)
            starts = np.arange(0, len(found), block)
            for factor, own, values in zip(_FACTORS, members, minima):
                low = np.minimum.reduceat(found * factor, starts)
                window = low.copy()
                for i in range(1, min(span, len(low))):
                    np.minimum(window[:-i], low[i:], out=window[:-i])
                at = np.searchsorted(values, window)
                at[at == len(values)] = 0
                hit = np.flatnonzero(values[at] == window)
                for extra in range(len(values)):  # items with the same minimum stand side by side
                    hit = hit[(at[hit] + extra < len(values))]
                    hit = hit[values[at[hit] + extra] == window[hit]]
                    if not len(hit):
                        break
                    yield from ((starts[np.minimum(hit + i, len(starts) - 1)], own[at[hit] + extra]) for i in range(span))

    def search(self, texts: list[bytes], threshold: float) -> list[list[dict]]:
        """For each text the items of which it holds ``threshold`` or more of the shingles."""
        out: list[list[dict]] = [[] for _ in texts]
        for first, last in blocks(texts):
            for width, ids, items in self.short:
                found, of = shingles(texts[first:last], width)
                for item, value in zip(ids.tolist(), items):
                    for text in np.unique(of[found == value]).tolist():
                        out[first + text].append({"item_id": item, "containment": 1.0})
            found, of = shingles(texts[first:last])
            pairs = [np.stack([of[at], item], 1) for at, item in self._alike(found)] if len(found) else []
            if not pairs:
                continue
            ends = np.searchsorted(of, np.arange(last - first + 1))
            for text, item in np.unique(np.concatenate(pairs), axis=0):
                share = float(np.isin(self.sets[item], found[ends[text] : ends[text + 1]]).mean())
                if share >= threshold:
                    out[first + text].append({"item_id": self.ids[item], "containment": share})
        return out


def contamination(docs: DataFrame, items: DataFrame, threshold: float = 0.8, *, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(``id_col``, item_id, containment) for every document that holds an item.

    containment is the share of the item's five-word shingles that occur in the document. An item of
    fewer words must occur whole. Null and empty texts match nothing; repeated items match each. Items are read in
    passes of bounded size, so the searched set may be large; each pass reads all documents.
    """
    wanted = items.select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).alias("text")).where("text is not null")
    passes = 1 + int((wanted.agg(F.sum(F.length("text"))).first()[0] or 0) // PASS_CHARS)

    def one_pass(number: int) -> DataFrame:
        rows = wanted.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == number).collect()
        index = docs.sparkSession.sparkContext.broadcast(ItemIndex([r["item"] for r in rows], [r["text"].encode() for r in rows]))

        @F.pandas_udf("array<struct<item_id: long, containment: double>>")
        def held(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                yield pd.Series(index.value.search([t or b"" for t in texts], threshold), dtype=object)

        return docs.select(F.col(id_col), F.explode(held(F.col(text_col).cast("binary"))).alias("_m")).select(id_col, "_m.item_id", "_m.containment")

    return reduce(DataFrame.union, map(one_pass, range(passes)))
