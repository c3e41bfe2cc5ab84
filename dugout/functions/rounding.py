"""Rounding of DOUBLE values half away from zero on their exact binary value.

Spark's ``round`` on a double rounds the shortest decimal text of the value,
so ``752.05`` (stored as 752.04999999999995...) would round up.  Reports that
publish rounded means round the exact stored value instead.  The product
``x * 10**d`` is computed exactly as ``p + e`` (Dekker's two-product; the
multiplier has few bits, so only ``x`` needs the Veltkamp split), and the
sign of ``frac(p) - 0.5 + e`` decides the direction without error.
"""

from __future__ import annotations

_SPLITTER = "134217729.0D"  # 2**27 + 1


def round_half_away(x: str, digits: int) -> str:
    """SQL rounding ``x`` to ``digits`` decimals, half away from zero, exactly."""
    s = f"{float(10 ** digits)!r}D"
    ax = f"abs({x})"
    prod = f"({ax} * {s})"
    c = f"({ax} * {_SPLITTER})"
    hi = f"({c} - ({c} - {ax}))"
    lo = f"({ax} - {hi})"
    err = f"(({hi} * {s} - {prod}) + {lo} * {s})"
    k = f"CAST(floor({prod}) AS DOUBLE)"
    frac = f"({prod} - {k})"
    up = f"({frac} >= 0.25D AND ({frac} - 0.5D) >= -{err})"
    mag = f"(({k} + CASE WHEN {up} THEN 1.0D ELSE 0.0D END) / {s})"
    return f"CASE WHEN {x} IS NULL THEN CAST(NULL AS DOUBLE) WHEN {x} < 0 THEN -{mag} ELSE {mag} END"
