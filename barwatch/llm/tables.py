"""Sums of number tables that every task fills for its share of the rows.

A table travels in parts, so that many tasks share the adding up, and parts of zeros do not
travel. The driver gets the sum alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Columns of the rows that ``in_parts`` gives.
PARTS = "part long, numbers binary"


def in_parts(table: np.ndarray, length: int) -> Iterator[pa.RecordBatch]:
    """The parts of a flat table that are not all zero, ``length`` numbers each."""
    for at in range(0, len(table), length):
        part = table[at : at + length]
        if part.any():
            packed = pa.compress(part.tobytes(), "zstd", asbytes=True)
            yield pa.RecordBatch.from_arrays([pa.array([at]), pa.array([packed])], ["part", "numbers"])


def summed(parts: DataFrame, like: np.ndarray, length: int) -> np.ndarray:
    """The sum of all tables of which ``parts`` has the parts; ``like`` has their length and type."""
    size, kind = len(like), like.dtype

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                at = row["part"]
                room = min(length, size - at) * kind.itemsize
                part = np.frombuffer(pa.decompress(row["numbers"], room, "zstd", asbytes=True), kind)
                sums[at] = sums[at] + part if at in sums else part
        for at, total in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([at]), pa.array([total.tobytes()])], ["part", "numbers"])

    out = np.zeros(size, kind)
    # No more tasks than there are parts, however finely shuffles are cut.
    met = parts.repartition("part").coalesce(max(1, -(-size // length)))
    for row in met.mapInArrow(add, PARTS).toArrow().to_pylist():
        part = np.frombuffer(row["numbers"], kind)
        out[row["part"] : row["part"] + len(part)] = part
    return out
