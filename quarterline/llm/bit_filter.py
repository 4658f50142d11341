"""A bit row that tells which values cannot be in a set.

Scans use it to drop rows early; the exact join that follows decides. A row has a given size, up to
``MOST_BITS``: more values only let more rows through to the join. Each value has two bits.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 24
MOST_BITS = 1 << 28


def bits_for(n: int) -> int:
    """Bits of a row that keeps out most other values when ``n`` are in it; a power of two."""
    return min(max(BITS, 1 << (8 * n).bit_length()), MOST_BITS)


def build(values: DataFrame, column: str, bits: int = BITS) -> np.ndarray:
    """Set the bits of every value of a long column. At most ``bits`` / 64 small rows are gathered."""
    value = F.explode(F.array(F.col(column), F.shiftright(column, 32))).alias("value")
    rows = (
        values.select(value)
        .select(F.floor(F.pmod("value", F.lit(bits)) / 64).cast("int").alias("at"), F.expr("shiftleft(1L, cast(pmod(value, 64) as int))").alias("bit"))
        .groupBy("at")
        .agg(F.bit_or("bit").alias("bits"))
        .toArrow()
    )
    row = np.zeros(bits // 64, np.int64)
    row[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    return row.view(np.uint64)


def may_hold(row: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Per 64-bit value, False if it is certainly not in the set."""
    found = _bit(row, values.view(np.int64))
    left = np.flatnonzero(found)
    found[left] = _bit(row, values.view(np.int64)[left] >> 32)
    return found


def _bit(row: np.ndarray, values: np.ndarray) -> np.ndarray:
    values = (values % (64 * len(row))).astype(np.uint64)
    return (row[(values >> np.uint64(6)).astype(np.int64)] >> (values & np.uint64(63))) & np.uint64(1) > 0
