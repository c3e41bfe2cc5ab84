"""Typed reads of the text the stats feed sends.

Counts arrive as text and now and then read ``12.0``; rates read ``.275`` or a
placeholder such as ``.---`` / ``-.--`` when the denominator was zero.  All of
them are read leniently: anything unparsable becomes NULL, never an error.
"""

from __future__ import annotations


def to_double(c: str) -> str:
    """Text to DOUBLE; unparsable text (``.---``, ``-.--``, empty) gives NULL."""
    return f"try_cast({c} AS DOUBLE)"


def to_int(c: str) -> str:
    """Text to INT through a rounded double, so ``12.0`` reads 12 and ``12.5`` 13.

    Values outside the INT range, or unparsable, give NULL.  Plain integer
    text (nearly all values) takes the direct cast; only other text pays for
    rounding a double, which is far slower per value.
    """
    return f"coalesce(try_cast({c} AS INT), try_cast(round(try_cast({c} AS DOUBLE)) AS INT))"


def div(a: str, b: str) -> str:
    """DOUBLE division that is NULL when ``b`` is 0 or either side is NULL."""
    return f"try_divide(CAST(({a}) AS DOUBLE), CAST(({b}) AS DOUBLE))"
