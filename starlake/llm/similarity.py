"""Near-duplicate join by an LSH forest: texts whose word shingles overlap by a given share.

Every text gets a MinHash signature per tree of the forest. Sorted by signature, a tree is a trie in
which similar texts share long prefixes. Texts meet under the shortest prefix that still finds a pair
at the threshold with the target recall. Where few meet, each is compared with its neighbours in the
sorted order; where many do, the sub-tries of longer prefixes are sorted apart, and every text is also
compared with the first one under the prefix. Compared pairs are verified on their whole shingle sets.

That links most similar texts at little cost. Where texts under one prefix are then still in different
classes, all of them are compared with each other, and so are those of each class to count their links.
This happens in blocks of texts, by products of matrices, so that no pair becomes a row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlake.llm.components import components
from starlake.llm.tables import saved
from starlake.llm.words import blocks, mixed, shingles

#: Trees of the forest and hashes in each one's signature.
TREES, DEPTH = 14, 6
#: Texts under one prefix from which on its sub-tries are sorted apart, in more tasks and with the same result.
CROWD = 5_000
#: Ids up to this number, 16 MB, are sent to all executors; more are joined by a shuffle.
BROADCAST_IDS = 2_000_000
#: Neighbours in sorted order that a text is compared with.
NEIGHBOURS = 3
#: Texts, and shingles in them, of a block whose texts are compared all with all.
BLOCK_TEXTS, BLOCK_SHINGLES = 256, 1 << 18
#: Shingles that a matrix holds at once.
COLUMNS = 4096


def prefix_length(threshold: float, recall: float, trees: int = TREES, depth: int = DEPTH) -> int:
    """The longest prefix under which a pair at ``threshold`` meets in some tree with probability ``recall``."""
    return next((p for p in range(depth, 1, -1) if 1 - (1 - threshold**p) ** trees >= recall), 1)


def unique_shingles(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The different shingle hashes of each text, sorted, and the number of the text of each."""
    found, of = shingles(texts)
    order = np.lexsort((found, of))
    found, of = found[order], of[order]
    new = np.concatenate([[True], (found[1:] != found[:-1]) | (of[1:] != of[:-1])])[: len(found)]
    return found[new], of[new]


def signatures(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, same, size, tries): a hash of the whole shingle set, its size and each tree's signature.

    Texts without words are left out.
    """
    factors = mixed(np.arange(1, TREES * DEPTH + 1, dtype=np.uint64)) | np.uint64(1)

    @F.pandas_udf("same long, size int, tries array<binary>")
    def sign(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            texts, rows = [t or b"" for t in texts], []
            for first, last in blocks(texts):
                found, of = unique_shingles(texts[first:last])
                starts = np.flatnonzero(np.concatenate([[True], of[1:] != of[:-1]])) if len(of) else np.zeros(0, np.int64)
                own: list = [(None, 0, None)] * (last - first)
                if len(starts):
                    least = np.stack([np.minimum.reduceat(found * f, starts) for f in factors], 1)
                    least = (least >> np.uint64(32)).astype(">u4").reshape(len(starts), TREES, DEPTH)
                    same = np.add.reduceat(mixed(found), starts).view(np.int64)
                    size = np.diff(np.append(starts, len(of)))
                    for k, i in enumerate(of[starts]):
                        own[i] = (same[k], size[k], [least[k, t].tobytes() for t in range(TREES)])
                rows += own
            yield pd.DataFrame(rows, columns=["same", "size", "tries"]).astype({"same": "Int64"})

    sign = sign.asNondeterministic()  # or the filter on its result would compute it a second time
    return docs.select(F.col(id_col).alias("id"), sign(F.col(text_col).cast("binary")).alias("s")).select("id", "s.*").where("size > 0")


def meetings(texts: DataFrame, threshold: float, recall: float) -> DataFrame:
    """A row for each text and tree in which others have its prefix, with their number and the first of them."""
    p = prefix_length(threshold, recall)
    rows = texts.select("id", "size", F.posexplode("tries").alias("tree", "trie"))
    rows = rows.select("id", "size", "tree", F.substring("trie", 1, 4 * p).alias("prefix"), F.substring("trie", 4 * p + 1, 4 * (DEPTH - p)).alias("rest"))
    heads = rows.groupBy("tree", "prefix").agg(F.min(F.struct("id", "size")).alias("head"), F.count(F.lit(1)).alias("crowd")).where("crowd > 1")
    return rows.join(heads, ["tree", "prefix"])


def neighbours(met: DataFrame, threshold: float) -> DataFrame:
    """Pairs (a, b), a < b, of ids next to each other in the forest and close enough in size; each once.

    Under a prefix of up to NEIGHBOURS + 1 texts these are all pairs.
    """
    longer = F.when(F.col("crowd") > CROWD, F.col("rest")).otherwise(F.lit(b""))
    spare = F.when(F.col("crowd") > CROWD, F.pmod(F.xxhash64("id"), F.floor(F.col("crowd") / CROWD) + 1)).otherwise(0)
    order = Window.partitionBy("tree", "prefix", "longer", "spare").orderBy("rest", "id")
    near = [F.lead(F.struct("id", "size"), i).over(order) for i in range(1, NEIGHBOURS + 1)]
    # In a crowd the first text ties most of the group together; ``bridges`` finds what it does not.
    others = F.array(F.col("head"), near[0], *(F.when(F.col("crowd") <= 4 * NEIGHBOURS, n) for n in near[1:]))
    pairs = met.withColumn("longer", longer).withColumn("spare", spare).select("id", "size", others.alias("others"))
    close = lambda o: o.isNotNull() & (o["id"] != F.col("id")) & (F.least(o["size"], F.col("size")) >= threshold * F.greatest(o["size"], F.col("size")))
    other = pairs.select("id", F.explode(F.filter("others", close)).alias("o"))
    return other.select(F.least("id", "o.id").alias("a"), F.greatest("id", "o.id").alias("b")).distinct()


def shingle_sets(ids: DataFrame, docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, set): the sorted shingle hashes of the texts with these ids."""

    @F.pandas_udf("binary")
    def whole_set(texts: pd.Series) -> pd.Series:
        return pd.Series([np.unique(shingles([t or b""])[0]).tobytes() for t in texts], dtype=object)

    ids = saved(ids.distinct(), "paired")
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)  # else the join shuffles all texts to keep the few that have a pair
    sets = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text")).join(ids, "id", "left_semi")
    return saved(sets.select("id", whole_set("text").alias("set")), "shingle-sets")


def verified(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs whose shingle sets have a Jaccard similarity of ``threshold`` or more, with it."""

    @F.pandas_udf("double")
    def jaccard(a: pd.Series, b: pd.Series) -> pd.Series:
        def share(x: bytes, y: bytes) -> float:
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            both = np.concatenate([x, y])
            both.sort(kind="stable")
            common = int((both[1:] == both[:-1]).sum())
            return common / (len(both) - common)

        return pd.Series([share(x, y) for x, y in zip(a, b)], dtype=float)

    sides = pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
    jaccard = jaccard.asNondeterministic()  # computed once, as in ``signatures``
    return sides.select("a", "b", jaccard("set_a", "set_b").alias("similarity")).where(F.col("similarity") >= threshold)


def similar(sets: list[bytes], left: np.ndarray, right: np.ndarray, threshold: float) -> np.ndarray:
    """Which of the shingle sets ``left`` (rows) and ``right`` (columns) have a similarity of ``threshold`` or more."""
    hashes = [np.frombuffer(s, np.uint64) for s in sets]
    sizes = np.array([len(s) for s in hashes])
    _, column, times = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
    shared = times[column] > 1
    row, column = np.repeat(np.arange(len(sets)), sizes)[shared], (np.cumsum(times > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(left), len(right)))
    columns = int(column[-1]) + 1 if len(column) else 0
    for first in range(0, columns, COLUMNS):
        low, high = np.searchsorted(column, [first, first + COLUMNS])
        held = np.zeros((len(sets), min(COLUMNS, columns - first)), np.float32)
        held[row[low:high], column[low:high] - first] = 1
        common += held[left] @ held[right].T
    return common / (sizes[left][:, None] + sizes[right] - common) >= threshold


def all_with_all(members: DataFrame, group: list[str], sets: DataFrame, threshold: float, schema: str, found: Callable[[pd.DataFrame, pd.DataFrame, np.ndarray], pd.DataFrame]) -> DataFrame:
    """Compare all members (id, size, root) of each group; ``found`` makes rows of the links of two blocks.

    It gets the texts of both blocks and a matrix of what is similar. Each text is in one block of its
    group, and every two blocks meet once, as does each with itself.
    """
    parts = F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_TEXTS, F.sum("size") / BLOCK_SHINGLES)).cast("int")
    dealt = members.join(members.groupBy(*group).agg(parts.alias("parts")), group).withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    blocks_met = dealt.select(*group, F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "id", F.col("root").alias("_root")).join(sets, "id")

    def compare(texts: pd.DataFrame) -> pd.DataFrame:
        a, b = (np.flatnonzero(texts["part"] == texts[side]) for side in ("low", "high"))
        links = similar(list(texts["set"]), a, b, threshold) & (a[:, None] != b)
        return found(texts.iloc[a], texts.iloc[b], links)

    return blocks_met.groupBy(*group, "low", "high").applyInPandas(compare, schema)


def bridges(met: DataFrame, roots: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Pairs (a, b) of roots whose classes hold similar texts that meet in the forest."""
    members = met.where(F.col("crowd") > NEIGHBOURS + 1).select("tree", "prefix", "id", "size").join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
    parted = members.groupBy("tree", "prefix").agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least != most")
    members = saved(members.join(parted.select("tree", "prefix"), ["tree", "prefix"], "left_semi"), "parted")

    def found(a: pd.DataFrame, b: pd.DataFrame, links: np.ndarray) -> pd.DataFrame:
        x, y = np.nonzero(links)
        pairs = pd.DataFrame({"a": a["_root"].to_numpy()[x], "b": b["_root"].to_numpy()[y]})
        return pairs[pairs["a"] != pairs["b"]].drop_duplicates()

    kind = members.schema["id"].dataType.simpleString()
    return all_with_all(members, ["tree", "prefix"], sets, threshold, f"a {kind}, b {kind}", found)


def link_counts(texts: DataFrame, roots: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """(first, n_links): how many others of its class each text is similar to."""

    def found(a: pd.DataFrame, b: pd.DataFrame, links: np.ndarray) -> pd.DataFrame:
        other = links.sum(0) * (b["low"] != b["high"])  # a block that meets itself is counted by its rows
        return pd.DataFrame({"first": [*a["id"], *b["id"]], "n": [*links.sum(1), *other]})

    members = saved(texts.select("id", "size").join(roots, "id"), "classed")
    counts = all_with_all(members, ["root"], sets, threshold, f"first {members.schema['id'].dataType.simpleString()}, n long", found)
    return counts.groupBy("first").agg(F.sum("n").alias("n_links"))


def near_duplicates(docs: DataFrame, threshold: float = 0.8, recall: float = 0.999, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, class_id, n_links and n_same for every document.

    Documents are in one class if links connect them; class_id is its smallest id. A link joins two
    different texts with a verified similarity of ``threshold`` or more on five-word shingles; n_links
    counts all those of the document's text. n_same counts the documents with the same shingles, itself
    included; they need no link. Texts without words, and null ids, are classes of their own. Ids should
    be unique. ``recall`` is the least chance that a pair at the threshold meets in the forest.
    """
    signed = saved(signatures(docs, id_col, text_col), "signatures")
    same = signed.groupBy("same").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n_same"))
    texts = signed.join(same.select(F.col("first").alias("id")), "id", "left_semi")
    met = saved(meetings(texts, threshold, recall), "meetings")
    pairs = saved(neighbours(met, threshold), "pairs")
    crowded = met.where(F.col("crowd") > NEIGHBOURS + 1).select("id")
    sets = shingle_sets(pairs.select(F.explode(F.array("a", "b")).alias("id")).union(crowded), docs, id_col, text_col)
    near = saved(components(saved(verified(pairs, sets, threshold), "similar")), "near")
    more = saved(bridges(met, near, sets, threshold), "bridges")
    roots = near if more.isEmpty() else saved(components(near.select(F.col("id").alias("a"), F.col("root").alias("b")).union(more)), "roots")
    degree = link_counts(texts, roots, sets, threshold)
    roots = roots.toDF("first", "root")
    classes = same.join(roots, "first", "left").join(degree, "first", "left")
    members = signed.select("id", "same").join(classes, "same").select(F.col("id").alias("_id"), F.coalesce("root", "first").alias("class_id"), "n_links", "n_same")
    return docs.select(id_col).join(members, F.col(id_col) == F.col("_id"), "left").select(
        id_col, F.coalesce("class_id", id_col).alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("n_same", F.lit(1)).alias("n_same")
    )
