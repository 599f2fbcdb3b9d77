"""Positions over a total order without moving the rows into one partition.

``row_number()`` over an unpartitioned window sorts every row in a single task. Here the rows
are dealt into ranges of the order that hold about equally many, whatever their values, and
numbered within them; the running total of the ranges' sizes shifts these numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwatch.storage import ensure_checkpoint_dir

# monotonically_increasing_id() holds the partition above this many bits, the row below them.
_ROW_BITS = 33


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add ``name``: 1, 2, ... following ``order``, which must be a total order.

    The placed rows are checkpointed: their ranges come from a sample, so a second computation
    could cut them elsewhere than the one that counted them.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ranges = df.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = ranges.withColumn("_place", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright("_place", _ROW_BITS)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range, so the running total and its broadcast stay small.
    offsets = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows")).select(
        "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset")
    )
    within = F.col("_place").bitwiseAND(F.lit((1 << _ROW_BITS) - 1)) + 1
    return (
        placed.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(name, (within + F.col("_offset")).cast("int"))
        .drop("_part", "_place", "_offset")
    )


def with_group_position(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str = "rank"
) -> DataFrame:
    """Add ``name``: 1, 2, ... within each group of ``keys`` following ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int"))


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int, name: str = "rank"
) -> DataFrame:
    """Keep the first ``n`` rows of each group; Spark trims each map partition first."""
    return with_group_position(df, keys, order, name).filter(F.col(name) <= n)
