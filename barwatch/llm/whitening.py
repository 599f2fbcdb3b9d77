"""Whitened embeddings: uncorrelated components of variance 1, from the largest down.

Entries are rounded down to steps of 1/64. The covariance is that of the distinct rounded
vectors, so copies do not count twice. It is never built: an eigenvalue search asks for its
products with a few columns at a time, and each product is one pass in which every task centres
its vectors, multiplies them and adds up a table of the size of the columns.

Rows with a null vector, or one with a null or non-finite entry, are left out; so are vectors
of another length than most. Copies, ties and constant dimensions are fine. There are fewer
components than asked for if the distinct vectors do not vary in as many directions, and none
for fewer than two of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwatch.llm.eigenpairs import leading
from barwatch.llm.tables import PARTS, in_parts, summed
from barwatch.storage import ensure_checkpoint_dir

STEPS_PER_UNIT = 64
#: Added to every rounded entry; it keeps them positive and cancels out in all results.
SHIFT = 1_000_000
#: Vectors that one packed row holds at most.
BLOCK = 4096
#: Packed bytes that a task reads in one pass, at least.
TASK_BYTES = 4 << 20
#: Numbers that travel together when the tasks' tables are summed.
NUMBERS_PER_PART = 512
#: A variance below this share of the largest is rounding, not a direction.
LEAST_VARIANCE = 1e-12


class Whitening(NamedTuple):
    """What ``fit`` learned from ``count`` distinct vectors.

    ``sums`` are their entries' sums, ``vectors`` the components' unit directions by columns,
    ``variances`` their variances and ``total`` that of all directions together.
    ``identity_error`` is the largest entry by which the whitened covariance misses the identity.
    """

    count: int
    sums: np.ndarray
    vectors: np.ndarray
    variances: np.ndarray
    total: float
    identity_error: float


def _complete(vectors: DataFrame) -> DataFrame:
    """(``vec_id``, ``embedding``) of the usable rows."""
    finite = F.forall("embedding", lambda v: v.isNotNull() & (F.abs(v) < float("inf")))
    usable = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).filter(
        finite & (F.size("embedding") > 0)
    )
    # One row per length that occurs.
    lengths = usable.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), F.desc("length"))
    common = lengths.first()
    return usable.filter(F.size("embedding") == (common["length"] if common else 0))


def _rounded(column: pa.Array) -> np.ndarray:
    """The entries of a batch as whole steps, one row a vector."""
    entries = column.flatten().to_numpy(zero_copy_only=False)
    return np.floor(STEPS_PER_UNIT * entries).astype(np.int64).reshape(len(column), -1) + SHIFT


def _distinct_blocks(usable: DataFrame) -> DataFrame:
    """Every distinct rounded vector once, many to a row, in the narrowest integers that hold them.

    Copies are dropped within each task before they are shuffled. The blocks are checkpointed:
    all later passes read them instead of the embeddings. There are many passes, so their tasks
    follow the blocks' size, not the number of shuffle partitions.
    """

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x = np.ascontiguousarray(_rounded(batch.column(0)))
            width = pa.binary(x.shape[1] * x.itemsize)
            packed = pa.Array.from_buffers(width, len(x), [None, pa.py_buffer(x)])
            yield pa.RecordBatch.from_arrays([packed.cast(pa.binary())], ["x"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                rows = batch.column(0).slice(at, BLOCK).to_pylist()
                steps = np.frombuffer(b"".join(rows), np.int64) - SHIFT
                kind = np.promote_types(np.min_scalar_type(steps.min()), np.min_scalar_type(-abs(steps).max() - 1))
                columns = [[len(rows)], [kind.str], [steps.astype(kind).tobytes()]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["vectors", "kind", "steps"])

    distinct = usable.select("embedding").mapInArrow(keys, "x binary").dropDuplicates()
    ensure_checkpoint_dir(usable.sparkSession)
    blocks = distinct.mapInArrow(pack, "vectors long, kind string, steps binary").checkpoint(eager=True)
    size = blocks.agg(F.sum(F.length("steps"))).first()[0] or 0
    return blocks.coalesce(size // TASK_BYTES + 1)


def _summed(blocks: DataFrame, table_of) -> np.ndarray:
    """The sum of ``table_of(x)``, a flat array of one length, over the vectors x of all blocks.

    Each task adds up its own; the tasks' tables then meet part by part.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = table_of(None)
        for batch in batches:
            for row in batch.to_pylist():
                steps = np.frombuffer(row["steps"], row["kind"]).reshape(row["vectors"], -1)
                total = total + table_of(steps.astype(np.int64) + SHIFT)
        yield from in_parts(total, NUMBERS_PER_PART)

    return summed(blocks.mapInArrow(add, PARTS), table_of(None), NUMBERS_PER_PART)


def _spread(x: np.ndarray, count: int, sums: np.ndarray) -> np.ndarray:
    """``count`` times the distance of whole-numbered vectors from their mean: exact."""
    return count * x - sums


def fit(vectors: DataFrame, components: int = 16) -> Whitening:
    """Learn the whitening of the ``embedding`` column (a list of numbers)."""
    return _fit(_complete(vectors), components)


def _fit(usable: DataFrame, components: int) -> Whitening:
    blocks = _distinct_blocks(usable)
    first = usable.first()
    size = len(first["embedding"]) if first else 0
    nothing = np.zeros((size, 0))

    def counted(x: np.ndarray | None) -> np.ndarray:
        return np.zeros(size + 1, np.int64) if x is None else np.append(x.sum(axis=0), len(x))

    *sums, count = (int(v) for v in _summed(blocks, counted))
    sums = np.array(sums, np.int64)
    if count < 2:
        return Whitening(count, sums, nothing, np.zeros(0), 0.0, 0.0)

    def product(columns: np.ndarray) -> np.ndarray:
        def multiplied(x: np.ndarray | None) -> np.ndarray:
            if x is None:
                return np.zeros(columns.size)
            centred = _spread(x, count, sums) / count
            return (centred.T @ (centred @ columns)).ravel()

        return _summed(blocks, multiplied).reshape(columns.shape) / count

    def squared(x: np.ndarray | None) -> np.ndarray:
        return np.zeros(1) if x is None else np.array([np.square(_spread(x, count, sums) / count).sum()])

    total = float(_summed(blocks, squared)[0]) / count
    values, directions = leading(product, size, components)
    real = values > LEAST_VARIANCE * total
    values, directions = values[real], directions[:, real]
    scaled = directions / np.sqrt(values)
    covariance = scaled.T @ product(scaled)
    error = float(np.abs(covariance - np.eye(len(values))).max(initial=0))
    return Whitening(count, sums, directions, values, total, error)


def transform(vectors: DataFrame, model: Whitening) -> DataFrame:
    """(``vec_id``, ``deviation``, ``whitened``) of every usable vector.

    ``whitened`` has one entry per component. ``deviation`` is the exact squared distance from
    the mean, times the square of the number of distinct vectors; null if it exceeds a long.
    """
    return _transform(_complete(vectors), model)


def _transform(usable: DataFrame, model: Whitening) -> DataFrame:
    scaled = model.vectors / np.sqrt(model.variances)

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            spread = _spread(_rounded(batch.column(1)), model.count, model.sums)
            if np.square(spread.astype(float)).sum(axis=1).max() < 2**62:
                deviation = pa.array(np.square(spread).sum(axis=1))
            else:
                exact = (sum(v * v for v in row) for row in spread.tolist())
                deviation = pa.array([v if v < 2**63 else None for v in exact], pa.int64())
            found = (spread / model.count) @ scaled
            bounds = pa.array(np.arange(len(batch) + 1) * found.shape[1], pa.int32())
            listed = pa.ListArray.from_arrays(bounds, pa.array(found.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(0), deviation, listed], ["vec_id", "deviation", "whitened"])

    return usable.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").mapInArrow(
        whiten, "vec_id long, deviation long, whitened array<double>"
    )


def whitened(vectors: DataFrame, components: int = 16) -> DataFrame:
    """One row per usable vector and component, numbered from 1 by falling variance.

    ``explained`` is the component's share of all variance, ``n`` the number of distinct vectors.
    """
    usable = _complete(vectors)
    model = _fit(usable, components)
    shares = F.lit([float(v) for v in model.variances / model.total] if model.total else []).cast("array<double>")
    rows = _transform(usable, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return rows.select(
        "vec_id",
        (F.col("place") + 1).cast("int").alias("component"),
        F.lit(model.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )
