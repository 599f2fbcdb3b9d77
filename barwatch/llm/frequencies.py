"""Inverse document frequencies of words and shingles, counted by hash over all documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwatch.llm.words import shingles_of, slices, words_of


def bucket_of(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket, of a power of two, that counts a hash."""
    return (hashes >> np.uint64(65 - buckets.bit_length())).astype(np.int64)


def document_weights(docs: DataFrame, size: int, buckets: int) -> np.ndarray:
    """For every bucket of ``size``-word shingles ln(1 + N / n), n of the N documents having it.

    The table keeps its size on any corpus. Buckets of rare shingles then hold a like share
    of all documents, so frequent shingles stand out at every size.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(buckets, np.int64)
        for batch in slices(batches):
            shingles, first = shingles_of(words_of(batch.column(0)), size)
            owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
            seen = np.unique(owner * buckets + bucket_of(shingles, buckets))
            found += np.bincount(seen % buckets, minlength=buckets)
        some = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(found[some])], ["bucket", "documents"])

    counted = docs.select("text").mapInArrow(count, "bucket long, documents long")
    table = counted.groupBy("bucket").agg(F.sum("documents").alias("documents")).toArrow()
    having = np.zeros(buckets)
    having[table["bucket"].to_numpy()] = table["documents"].to_numpy()
    return np.log1p((docs.count() + 1) / (having + 1)).astype(np.float32)
