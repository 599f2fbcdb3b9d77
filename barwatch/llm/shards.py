"""Dealing documents into shards of near equal size, equal texts together.

Groups of equal texts are not divided unless one alone outgrows a shard. Large groups are
items of their own; small ones are bundled by hash, so the number of items is bounded
however many documents there are. Items go, largest first, into the shard with the least
remaining capacity that still holds them, found in a balanced tree. The least capacity at
which the items fit the wanted number of shards makes their sizes near equal.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

ROW_BYTES = 16
BUNDLES = 4096
#: A group is large if it fills this part of a shard or more.
LARGE_PART = 1 / 64
#: A group that outgrows a shard is divided into pieces of about this part of a shard.
PIECE_PART = 1 / 16
#: An item with this many times the rows of an average bundle is numbered in parts.
CROWDED = 8


class Node(NamedTuple):
    """A node of a treap: keys in order, priorities as a heap, so its depth is logarithmic."""

    priority: int
    key: tuple[int, int]
    left: Node | None
    right: Node | None


def _split(node: Node | None, key: tuple[int, int]) -> tuple[Node | None, Node | None]:
    """The keys below ``key``, and the others."""
    if node is None:
        return None, None
    if node.key < key:
        low, high = _split(node.right, key)
        return node._replace(right=low), high
    low, high = _split(node.left, key)
    return low, node._replace(left=high)


def _merge(low: Node | None, high: Node | None) -> Node | None:
    if low is None or high is None:
        return low or high
    if low.priority > high.priority:
        return low._replace(right=_merge(low.right, high))
    return high._replace(left=_merge(low, high.left))


def _take_least(node: Node) -> tuple[tuple[int, int], Node | None]:
    if node.left is None:
        return node.key, node.right
    key, rest = _take_least(node.left)
    return key, node._replace(left=rest)


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[int]:
    """The bin of each size; an item larger than ``capacity`` has a bin of its own."""
    tree: Node | None = None
    bins: list[int] = [0] * len(sizes)
    opened = 0
    for item in sorted(range(len(sizes)), key=lambda k: (-sizes[k], k)):
        low, fitting = _split(tree, (sizes[item], -1))
        if fitting is None:
            room, number, opened = capacity, opened, opened + 1
        else:
            (room, number), fitting = _take_least(fitting)
        bins[item] = number
        key = (room - sizes[item], number)
        below, above = _split(_merge(low, fitting), key)
        priority = hash((item * 0x9E3779B97F4A7C15) % 2**61)
        tree = _merge(_merge(below, Node(priority, key, None, None)), above)
    return bins


def even_bins(sizes: list[int], count: int) -> list[int]:
    """Best fit decreasing at the least capacity, to a thousandth, that needs ``count`` bins at most."""
    low = -(-sum(sizes) // count)
    high = low + max(sizes, default=0)
    bins = best_fit_decreasing(sizes, high)
    while high - low > low // 2000:
        middle = (low + high) // 2
        tried = best_fit_decreasing(sizes, middle)
        if max(tried, default=0) < count:
            bins, high = tried, middle
        else:
            low = middle + 1
    return bins


def _in_parts(keyed: DataFrame, items: list[Row]) -> tuple[DataFrame, list[tuple[int, int, int, int]]]:
    """``keyed`` with the ``part`` of its item that numbers a row, and the rows of every part.

    An item may have few bytes but very many rows, such as empty texts. Parts keep any one
    task from numbering them all; there are at most ``BUNDLES`` more of them than items.
    """
    rows_per_part = sum(r["rows"] for r in items) // BUNDLES + 1
    crowded = [(r["item"], r["piece"], r["rows"] // rows_per_part) for r in items if r["rows"] >= CROWDED * rows_per_part]
    whole = {(r["item"], r["piece"]): r["rows"] for r in items}
    if not crowded:
        return keyed.withColumn("part", F.lit(0).cast("long")), [(*key, 0, rows) for key, rows in whole.items()]
    parts = keyed.sparkSession.createDataFrame(crowded, "item long, piece long, parts long")
    part = F.pmod(F.xxhash64("doc_id", F.lit("part")), "parts")
    keyed = keyed.join(F.broadcast(parts), ["item", "piece"], "left")
    counted = keyed.filter("parts is not null").groupBy("item", "piece", part.alias("part")).count().collect()
    for item, piece, _ in crowded:
        del whole[item, piece]
    counts = [(*key, 0, rows) for key, rows in whole.items()] + sorted(tuple(r) for r in counted)
    return keyed.withColumn("part", F.coalesce(part, F.lit(0))).drop("parts"), counts


def deal(docs: DataFrame, shards: int) -> DataFrame:
    """Every row's shard, below ``shards``, and its slot there, counted from 0 without gaps.

    ``size`` is the text's UTF-8 bytes plus ``ROW_BYTES``, so null and empty texts count
    too, as equal texts. Repeated rows and rows without id each have a slot. Other columns are ignored; an empty table gives no rows.
    """
    spark = docs.sparkSession
    sized = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.xxhash64(F.coalesce("text", F.lit(""))).alias("group"),
    )
    shard_bytes = (sized.agg(F.sum("size")).first()[0] or 0) / shards
    groups = sized.groupBy("group").agg(F.sum("size").alias("bytes"))
    pieces = F.when(F.col("bytes") > shard_bytes, F.ceil(F.col("bytes") / (shard_bytes * PIECE_PART or 1))).otherwise(1)
    # At most shards / LARGE_PART groups can be that large.
    large = spark.createDataFrame(
        groups.filter(F.col("bytes") >= shard_bytes * LARGE_PART).select("group", pieces.cast("long").alias("pieces")).toArrow()
    )
    piece = F.pmod(F.xxhash64("doc_id", "group", F.lit("piece")), "pieces")
    keyed = sized.join(F.broadcast(large), "group", "left").select(
        *("doc_id", "size", "text_crc32"),
        F.when(F.col("pieces").isNull(), F.pmod("group", F.lit(BUNDLES))).otherwise(F.col("group")).alias("item"),
        F.coalesce(piece, F.lit(-1)).alias("piece"),
    )
    items = keyed.groupBy("item", "piece").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    listed = sorted(items.collect())
    bins = dict(zip([(r["item"], r["piece"]) for r in listed], even_bins([r["bytes"] for r in listed], shards), strict=True))
    keyed, counts = _in_parts(keyed, listed)
    placed, filled = [], [0] * shards
    for item, piece, part, rows in counts:
        shard = bins[item, piece]
        placed.append((item, piece, part, shard, filled[shard]))
        filled[shard] += rows
    places = spark.createDataFrame(placed, "item long, piece long, part long, shard int, before long")
    order = Window.partitionBy("item", "piece", "part").orderBy("doc_id", "text_crc32", "size")
    numbered = keyed.withColumn("number", F.row_number().over(order) - 1)
    return numbered.join(F.broadcast(places), ["item", "piece", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("number")).alias("slot")
    )
