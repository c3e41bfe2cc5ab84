"""Surrogate keys over natural keys."""

from __future__ import annotations

# Text that stands in for a NULL part of a key before hashing; it must equal
# the value used by existing warehouses so that keys stay comparable.
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*cols: str) -> str:
    """MD5 hex of the parts as text joined by ``-``, NULL parts as a sentinel."""
    parts = ", ".join(f"coalesce(CAST({c} AS STRING), '{NULL_KEY_PART}')" for c in cols)
    return f"md5(concat_ws('-', {parts}))"
