"""A filter of fixed size that keeps most rows without a partner out of a shuffle.

It has one bit for each place that a hash can fall on. A row whose bit is not set has no
partner; the others still meet theirs in a join, so a crowded filter costs time, not rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 26


def filter_of(hashes: DataFrame) -> Broadcast:
    """The filter that lets the 64-bit numbers in the column ``value`` pass."""
    place = f"shiftrightunsigned(value, {64 - BITS})"
    words = hashes.groupBy(F.expr(f"shiftrightunsigned({place}, 6)").alias("word"))
    rows = words.agg(F.expr(f"bit_or(shiftleft(1L, cast({place} & 63 as int)))").alias("bits")).toArrow()
    out = np.zeros(1 << (BITS - 6), np.uint64)
    out[rows["word"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return hashes.sparkSession.sparkContext.broadcast(out)


def passing(values: np.ndarray, known: Broadcast) -> np.ndarray:
    place = values.view(np.uint64) >> np.uint64(64 - BITS)
    return (known.value[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63))) & np.uint64(1) > 0


def may_pass(value: Column, known: Broadcast) -> Column:
    """Whether a 64-bit number may be in the filter."""

    @F.arrow_udf("boolean")
    def test(values: pa.Array) -> pa.Array:
        return pa.array(passing(values.to_numpy(False), known))

    return test(value)
