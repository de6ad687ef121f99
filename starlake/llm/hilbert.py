"""Sharding along a Hilbert curve, so that each shard covers a compact box of the metadata.

Every dimension is cut into quantile steps, the steps of a row are the coordinates of a cell, and
the cell's place on the Hilbert curve orders the rows. Cells that are near on the curve are near in
all dimensions, so a filter on any of them skips most shards.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlake.llm.tables import numbered, spread

#: Steps of a dimension are numbers of so many bits; three dimensions have at most 4096 cells.
BITS = 4


def _turned(value: int, by: int, n: int) -> int:
    """The lowest ``n`` bits of ``value``, rotated left."""
    by %= n
    return (value << by | value >> (n - by)) & ((1 << n) - 1)


def curve_table(n: int) -> list[int]:
    """Steps of the Hilbert curve through ``n`` dimensions as a table.

    Entry ``state << n | corner`` holds ``next state << n | place of the corner on the curve``. A state
    is the direction of a sub-cube and the corner at which the curve enters it.
    """
    gray = lambda i: i ^ i >> 1
    place = {gray(i): i for i in range(1 << n)}
    ones = lambda i: (~i & i + 1).bit_length() - 1
    entry = lambda i: 0 if i == 0 else gray(2 * ((i - 1) // 2))
    direction = lambda i: 0 if i == 0 else (ones(i) if i % 2 else ones(i - 1)) % n
    table = []
    for state in range(n << n):
        turn, start = state >> n, state & (1 << n) - 1
        for corner in range(1 << n):
            w = place[_turned(corner ^ start, -(turn + 1), n)]
            after = (turn + direction(w) + 1) % n << n | start ^ _turned(entry(w), turn + 1, n)
            table.append(after << n | w)
    return table


def hilbert_index(steps: list[Column], bits: int = BITS) -> Column:
    """Place on the Hilbert curve of the cell with these coordinates, each of ``bits`` bits."""
    n = len(steps)
    table = F.array(*(F.lit(x) for x in curve_table(n)))
    corners = F.array(*(reduce(lambda a, b: a.bitwiseOR(b), (F.shiftleft(F.shiftright(s, b).bitwiseAND(F.lit(1)), i) for i, s in enumerate(steps))) for b in reversed(range(bits))))

    def step(at: Column, corner: Column) -> Column:
        found = F.get(table, F.shiftleft(at["state"], n) + corner)
        return F.struct(F.shiftright(found, n).alias("state"), (F.shiftleft(at["place"], n) + found.bitwiseAND(F.lit((1 << n) - 1))).alias("place"))

    start = F.struct(F.lit(0).alias("state"), F.lit(0).alias("place"))
    return F.aggregate(corners, start, step, lambda at: at["place"])


def _as_number(df: DataFrame, name: str, kind: str, shared: dict[str, int]) -> Column:
    """A number that orders as the column does; text by the seven bytes after what all values share."""
    if kind != "string":
        return F.col(name).cast("double")
    letters = F.substring(F.col(name).cast("binary"), shared[name] + 1, 7)
    return F.conv(F.rpad(F.hex(letters), 14, "0"), 16, 10).cast("double")


def quantile_steps(df: DataFrame, dimensions: list[str], bits: int = BITS) -> list[Column]:
    """Each dimension's step, 0 to 2 ** bits - 1, by quantiles over all rows; null is step 0.

    The steps of a dimension with few values lie apart over the whole range, so that they steer the coarse
    levels of the curve as those of any other dimension do.
    """
    kinds = dict(df.select(*dimensions).dtypes)
    texts = [d for d in dimensions if kinds[d] == "string"]
    shared = {}
    if texts:
        ends = df.agg(*(f(F.col(d)).alias(f"{k}{i}") for i, d in enumerate(texts) for k, f in (("a", F.min), ("z", F.max)))).first()
        for i, d in enumerate(texts):
            a, z = (ends[f"{k}{i}"] or "" for k in "az")
            a, z = a.encode(), z.encode()
            shared[d] = next((j for j, (x, y) in enumerate(zip(a, z)) if x != y), min(len(a), len(z)))
    numbers = [_as_number(df, d, kinds[d], shared) for d in dimensions]
    shares = [i / (1 << bits) for i in range(1, 1 << bits)]
    cuts = df.agg(*(F.percentile_approx(x, [*shares, 1.0], 10_000).alias(f"q{i}") for i, x in enumerate(numbers))).first()
    steps = []
    for x, found in zip(numbers, cuts):
        below = sorted({cut for cut in found or [] if cut < found[-1]})
        passed = reduce(lambda a, b: a + b, [(x > F.lit(cut)).cast("int") for cut in below], F.lit(0))
        steps.append(F.coalesce(F.floor(passed * ((1 << bits) - 1) / max(len(below), 1)).cast("int"), F.lit(0)))
    return steps


def hilbert_shards(df: DataFrame, dimensions: list[str], shards: int = 16, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut the rows, in Hilbert order of ``dimensions``, into ``shards`` runs of equal length.

    Returns ``id_col``, size (bytes of the text plus 1), text_crc32, shard and slot (the place in the
    shard, gapless from 0). Row counts of shards differ by one at most; with fewer rows than shards
    some shards are empty. Null metadata sorts first, a null text has size 1 and the checksum of an
    empty text, repeated rows take a slot each. Only the last step reads texts.
    """
    steps = quantile_steps(df, dimensions)
    places = df.select(
        F.col(id_col),
        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("size") + F.lit(1),
        F.crc32(F.coalesce(F.col(text_col), F.lit("")).cast("binary")).alias("text_crc32"),
        hilbert_index(steps).alias("_cell"),
        spread(id_col).alias("_part"),
    ).toDF(id_col, "size", "text_crc32", "_cell", "_part")
    sizes = places.groupBy("_cell", "_part").agg(F.count(F.lit(1)).alias("rows"))
    cells = sizes.groupBy("_cell").agg(F.sum("rows").alias("rows")).orderBy("_cell").collect()
    start, total = {}, 0
    for cell, rows in cells:
        start[cell], total = total, total + rows
    starts = df.sparkSession.createDataFrame(list(start.items()) or [(0, 0)], "_cell int, _first long")
    ranked = numbered(places, "_cell", "_part", [id_col, "text_crc32", "size"], "_rank", sizes)
    return (
        ranked.join(F.broadcast(starts), "_cell")
        .withColumn("_at", F.col("_first") + F.col("_rank"))
        .withColumn("shard", F.expr(f"cast(_at * {shards} div {max(total, 1)} as int)"))
        .withColumn("slot", F.expr(f"_at - (shard * {total}L + {shards - 1}) div {shards}"))
        .select(id_col, "size", "text_crc32", "shard", "slot")
    )
