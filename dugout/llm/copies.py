"""Joining what was found out about each distinct text to all rows that hold it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A text in more than one of so many rows is joined by broadcast, so there are at most so many of them.
HEAVY = 10_000


def join_to_copies(rows: DataFrame, measures: DataFrame, key: str = "digest", copies: str = "copies") -> DataFrame:
    """``rows`` with the columns of ``measures``, which has one row per ``key`` and the number of rows that share it.

    A key that many rows share would send them all to one task, so the few
    such keys go to the rows instead.
    """
    total = measures.agg(F.sum(copies)).first()[0] or 0
    heavy = F.col(copies) * HEAVY > total
    often = measures.where(heavy)
    others = rows.join(F.broadcast(often.select(key)), key, "left_anti").join(measures.where(~heavy), key)
    return rows.join(F.broadcast(often), key).unionByName(others)
