"""Column expressions shared by every layer."""

from starlake.functions.core import (
    date_partition,
    is_object,
    lax_bool,
    lax_int,
    parse_json,
    round_half_away,
    safe_ratio,
    url_entity,
    url_id,
    utc_date,
)

__all__ = [
    "date_partition",
    "is_object",
    "lax_bool",
    "lax_int",
    "parse_json",
    "round_half_away",
    "safe_ratio",
    "url_entity",
    "url_id",
    "utc_date",
]
