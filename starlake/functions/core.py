"""Scalar column functions.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Last path segment of a URL once trailing slashes are removed.
_LAST_SEGMENT = r"([^/]*)/*$"
# Resource kind: the path segment right after the API version, e.g. ".../v2/item/7/" -> "item".
_ENTITY_SEGMENT = r"/v2/([^/?#]+)"

_SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def url_id(url: Column | str) -> Column:
    """Numeric id of a resource URL: its last path segment after trailing slashes, as a long.

    ``.../item/7/``, ``.../item/7`` and ``.../item/7//`` all give 7. A segment that is not all
    ASCII digits (``.../item/abc/``) gives NULL, as does a value too large for a long.
    """
    segment = F.regexp_extract(_col(url), _LAST_SEGMENT, 1)
    return F.when(segment.rlike("^[0-9]+$"), segment.try_cast("bigint")).otherwise(
        F.lit(None).cast("bigint")
    )


def url_entity(url: Column | str) -> Column:
    """Resource kind of an API URL: the first path segment after ``/v2/`` (NULL if none)."""
    kind = F.regexp_extract(_col(url), _ENTITY_SEGMENT, 1)
    return F.when(kind == "", F.lit(None).cast("string")).otherwise(kind)


#: Follows a document when it is parsed, and is not found there if text comes between.
_END = "end of document"


def parse_json(text: Column | str) -> Column:
    """The variant that a text holds, or NULL unless the text is one whole JSON value.

    ``try_parse_json`` alone stops after the first value and ignores what follows it.
    """

    def only_value(parsed: Column) -> Column:
        ends = F.try_variant_get(parsed, "$[1]", "string").eqNullSafe(F.lit(_END)) & F.try_variant_get(parsed, "$[2]", "variant").isNull()
        return F.when(ends, F.try_variant_get(parsed, "$[0]", "variant"))

    parsed = F.try_parse_json(F.concat(F.lit("["), _col(text), F.lit(f',"{_END}"]')))
    return F.get(F.transform(F.array(parsed), only_value), F.lit(0))  # a lambda, so that the text is parsed once


def is_object(value: Column) -> Column:
    """Whether a variant is a JSON object; false for NULL."""
    return F.coalesce(F.schema_of_variant(value).startswith("OBJECT"), F.lit(False))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    seconds = F.unix_seconds(_col(ts))
    return F.date_from_unix_date(F.floor(seconds / _SECONDS_PER_DAY).cast("int"))


def date_partition(ts: Column | str) -> Column:
    """Lake partition path ``year=YYYY/month=MM/day=DD`` of a timestamp's UTC date.

    The parts stay strings so their zero padding survives.
    """
    d = utc_date(ts)
    return F.concat(
        F.lit("year="),
        F.date_format(d, "yyyy"),
        F.lit("/month="),
        F.date_format(d, "MM"),
        F.lit("/day="),
        F.date_format(d, "dd"),
    )


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Floating division that gives NULL, not an error, for a zero or NULL divisor."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def round_half_away(x: Column | str, digits: int = 2) -> Column:
    """Round a double to ``digits`` places, halves away from zero, on the scaled double.

    ``round(x * 10^d) / 10^d`` rounds the binary value: 102/80 is stored just below 1.275 and
    gives 1.27. Spark's ``round(x, d)`` would round the decimal text and give 1.28.
    """
    scale = float(10**digits)
    return F.round(_col(x) * F.lit(scale), 0) / F.lit(scale)


# Strings that read as integers under the lax contract: optional sign, ASCII digits.
_INT_TEXT = r"^[+-]?[0-9]+$"
# Numbers written with a zero fraction, like 7.0 or -3.00.
_ZERO_FRACTION_TEXT = r"^[+-]?[0-9]+\.0*$"


def lax_int(text: Column | str, target: str = "int") -> Column:
    """Integer value of a JSON scalar read as text, coercing the way the lax contract does.

    ``7``, ``"7"``, ``7.0`` and ``1e2`` give their value; ``7.5``, ``"tall"``, JSON null and a
    missing key give NULL. ``text`` is the scalar as ``from_json`` renders it into a string leaf.
    """
    t = F.trim(_col(text))
    whole = t.try_cast("decimal(38,6)")
    from_decimal = F.when(whole == F.floor(whole), F.floor(whole))
    value = (
        F.when(t.rlike(_INT_TEXT), t.try_cast("decimal(38,0)"))
        .when(t.rlike(_ZERO_FRACTION_TEXT), F.regexp_extract(t, r"^([+-]?[0-9]+)", 1).try_cast("decimal(38,0)"))
        .otherwise(from_decimal)
    )
    return value.try_cast(target)


def lax_bool(text: Column | str) -> Column:
    """Boolean value of a JSON scalar read as text: true/false in any case, or 1/0; else NULL."""
    t = F.lower(F.trim(_col(text)))
    return (
        F.when(t.isin("true", "1"), F.lit(True))
        .when(t.isin("false", "0"), F.lit(False))
        .otherwise(F.lit(None).cast("boolean"))
    )
