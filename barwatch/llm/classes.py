"""Classes of linked items, found by passing the smallest label along the links."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwatch.storage import ensure_checkpoint_dir


def connecting_links(links: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that connect the same items as those given, far fewer where many items are all linked.

    Every batch of links gives one from each of its items to the smallest that they connect it
    with. So items linked by a chain may get a link of their own.
    """

    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            above: dict[str, str] = {}

            def top(item: str) -> str:
                while (higher := above.setdefault(item, item)) != item:
                    above[item] = above[higher]
                    item = higher
                return item

            for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                low, high = sorted((top(a), top(b)))
                above[high] = low
            items = [item for item in above if above[item] != item]
            columns = [pa.array(items, pa.string()), pa.array(map(top, items), pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["a", "b"])

    return links.select("a", "b").mapInArrow(connect, "a string, b string")


def linked_classes(links: DataFrame) -> DataFrame:
    """From links (``a``, ``b``) to (``item``, ``label``): items connected by links share a label.

    Every round each item takes the smallest label among its neighbours' and then that
    label's own, so chains shorten by half a round. An item with very many links costs no
    more than its links: labels meet in map-side minima.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.filter("a != b")
    both = links.select("a", "b").union(links.select(F.col("b"), F.col("a"))).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("item")).agg(F.min(F.least("a", "b")).alias("label")).checkpoint()
    while True:
        near = (
            both.join(labels.withColumnRenamed("item", "b"), "b")
            .groupBy(F.col("a").alias("item"))
            .agg(F.min("label").alias("near"))
        )
        lower = labels.join(near, "item").select("item", "label", F.least("label", "near").alias("lower"))
        jump = labels.select(F.col("item").alias("lower"), F.col("label").alias("far"))
        moved = (
            lower.join(jump, "lower")
            .select("item", F.least("lower", "far").alias("label"), F.expr("least(lower, far) < label").alias("moved"))
            .checkpoint()
        )
        labels = moved.select("item", "label")
        if moved.filter("moved").isEmpty():
            return labels
