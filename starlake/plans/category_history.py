"""How each category's member count and average stats developed, month by month.

An item enters with its newest version of every month in which it was loaded. Instead of repeating items
for all later months, a version adds its figures to its categories in its first month and takes them away
in the month of its successor; running totals per category then give every month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlake.functions import round_half_away, safe_ratio, utc_date
from starlake.plans.marts import STAT_COLUMNS, stat_sum
from starlake.plans.staging import CATEGORY_DOC_SCHEMA, VERSION_ORDER, parse_item

AVERAGED = ("hp", "attack", "defense", "speed")


def load_month() -> F.Column:
    """First day of the UTC month of ``loaded_at``."""
    return F.trunc(utc_date("loaded_at"), "month")


def monthly_versions(ledger: DataFrame) -> DataFrame:
    """Newest row of each id in each month with a load, valid from ``month`` to before ``until`` (NULL: for good)."""
    newest = ledger.groupBy("id", load_month().alias("month")).agg(F.max(F.struct(*VERSION_ORDER)).alias("v"))
    until = F.lead("month").over(Window.partitionBy("id").orderBy("month"))
    return newest.select("id", "v.*", "month", until.alias("until"))


def _member_changes(item_ledger: DataFrame) -> DataFrame:
    """Figures that item versions bring to their categories and take away again, one row per link and change."""
    versions = parse_item(monthly_versions(item_ledger.where("id is not null")), keep=("month", "until"))
    names = F.transform("types", lambda t: t["category_name"])
    has_stats = F.coalesce(F.size("stats") > 0, F.lit(False))
    sums = [F.when(has_stats, stat_sum(F.col("stats"), stat)).otherwise(0).alias(stat) for stat, _ in STAT_COLUMNS if stat in AVERAGED]
    links = versions.select("month", "until", names.alias("names"), has_stats.cast("int").alias("links"), *sums)
    links = links.select("*", F.posexplode("names").alias("at", "category_name")).where("category_name is not null")
    first = (F.array_position("names", F.col("category_name")) == F.col("at") + 1).cast("int")  # an item linked twice is one member
    changes = F.array(F.struct("month", F.lit(1).alias("sign")), F.struct(F.col("until").alias("month"), F.lit(-1).alias("sign")))
    figures = {"members": first, **{c: F.col(c) for c in ("links", *AVERAGED)}}
    signed = links.select("category_name", F.explode(changes).alias("c"), *[x.alias(c) for c, x in figures.items()])
    return signed.where("c.month is not null").select("category_name", "c.month", *[(F.col("c.sign") * F.col(c)).alias(c) for c in figures])


def category_stats_history(item_ledger: DataFrame, category_ledger: DataFrame) -> DataFrame:
    """The category aggregate as it stood at the end of each month in which items or categories were loaded.

    Returns ``(month, category_name, total_items, avg_hp, avg_attack, avg_defense, avg_speed)``. A category
    appears from its first load on, under the name it had in that month.
    """
    loads = item_ledger.select(load_month().alias("m")).union(category_ledger.select(load_month().alias("m")))
    months = F.array(*(F.lit(r.m) for r in loads.distinct().orderBy("m").collect())).cast("array<date>")
    name = F.from_json("raw_payload", CATEGORY_DOC_SCHEMA)["name"]
    held = F.filter(months, lambda m: (m >= F.col("month")) & (F.col("until").isNull() | (m < F.col("until"))))
    named = monthly_versions(category_ledger).select(name.alias("category_name"), F.explode(held).alias("month"))
    rows = _member_changes(item_ledger).unionByName(named.withColumn("named", F.lit(True)), allowMissingColumns=True)
    figures = ("members", "links", *AVERAGED)
    monthly = rows.groupBy("category_name", "month").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in figures], F.max("named").alias("named"))
    so_far = Window.partitionBy("category_name").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = monthly.select("category_name", "month", "named", *[F.sum(c).over(so_far).alias(c) for c in figures]).where("named")
    averages = [round_half_away(safe_ratio(c, "links")).alias(f"avg_{c}") for c in AVERAGED]
    return totals.select("month", "category_name", F.col("members").cast("bigint").alias("total_items"), *averages)
