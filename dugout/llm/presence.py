"""A filter of fixed size that tells tasks which keys another table holds."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

#: 64-bit words of a filter: one megabyte, however many keys go in.
CELLS = 1 << 17


def presence_filter(keys: DataFrame, column: str, cells: int = CELLS) -> np.ndarray:
    """Bits for all 64-bit keys in ``column``, gathered by Spark.

    Keys that share a bit pass together, so what passes needs a join to be
    sure; no key is ever missed.  The more keys, the less the filter spares.
    """
    rows = keys.selectExpr(f"pmod(shiftright({column}, 6), {cells}) as cell",
                           f"shiftleft(1L, cast({column} & 63 as int)) as bit") \
        .groupBy("cell").agg({"bit": "bit_or"}).toDF("cell", "bits").toArrow()  # at most ``cells`` rows
    table = np.zeros(cells, np.uint64)
    table[rows["cell"].to_numpy()] = rows["bits"].to_numpy().astype(np.uint64)
    return table


def present(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of ``keys`` (int64) pass the filter."""
    return table[(keys >> 6) % len(table)] >> (keys & 63).astype(np.uint64) & np.uint64(1) == 1
