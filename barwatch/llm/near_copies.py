"""Near copies by consistent weighted sampling.

A text is its set of five-word shingles, each weighted by how often it occurs there times
its inverse document frequency over all documents. Improved consistent weighted sampling
draws a shingle and a quantised weight so that two texts draw the same with a probability
equal to their weighted Jaccard similarity. Draws are banded; texts that share a band are
compared exactly with the best connected text of that band, and those unlike it with all others.

Equal texts are one item from the start, so a group of copies costs one row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwatch.llm.classes import connecting_links, linked_classes
from barwatch.llm.filters import filter_of, may_pass
from barwatch.llm.frequencies import bucket_of, document_weights
from barwatch.llm.words import mix, shingles_of, slices, words_of
from barwatch.storage import ensure_checkpoint_dir

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 8
DRAWS_PER_BAND = 3
#: Shingles are counted by hash, so the frequency table keeps its size on any corpus.
BUCKETS = 1 << 18
#: Texts of a band are compared in blocks of about so many texts or shingles, whichever is less.
BLOCK_TEXTS = 256
BLOCK_SHINGLES = 1 << 19

_random = np.random.Generator(np.random.PCG64(5))
_SHAPE = _random.gamma(2.0, 1.0, 1 << 16).astype(np.float32)
_LOG_COST = np.log(_random.gamma(2.0, 1.0, 1 << 16)).astype(np.float32)
_FACTORS = _random.integers(1, 2**63, BANDS * DRAWS_PER_BAND * 8).astype(np.uint64) | np.uint64(1)


def text_key() -> F.Column:
    """What equal texts share; a null text equals an empty one."""
    return F.md5(F.coalesce("text", F.lit("")))


def _buckets(shingles: np.ndarray) -> np.ndarray:
    return bucket_of(shingles, BUCKETS)


def weighted_shingles(texts: pa.Array, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct shingles, their weights, and where those of each text begin."""
    shingles, first = shingles_of(words_of(texts), SHINGLE_WORDS)
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    own = mix(shingles + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, at, times = np.unique(own, return_index=True, return_counts=True)
    order = np.argsort(at)
    at, times = at[order], times[order]
    return shingles[at], times * idf[_buckets(shingles[at])], np.searchsorted(owner[at], np.arange(len(first)))


def draw(shingles: np.ndarray, weights: np.ndarray, first: np.ndarray, draws: int) -> np.ndarray:
    """For every text with shingles, ``draws`` consistent samples as 64-bit numbers.

    A sample is the shingle with the least cost c / exp(r (t - b + 1)), where r, c and b
    belong to shingle and draw, and t = floor(ln(weight) / r + b) is the quantised weight.
    """
    first, size = first[:-1][np.diff(first) > 0], np.diff(first)[np.diff(first) > 0]
    log_weight = np.log(weights).astype(np.float32)
    out = np.zeros((len(first), draws), np.uint64)
    for k in range(draws):
        code = shingles * _FACTORS[k]
        code ^= code >> np.uint64(31)
        code *= _FACTORS[-1 - k]
        parts = code.view(np.uint16).reshape(-1, 4)
        shape, shift = _SHAPE[parts[:, 3]], parts[:, 1] * np.float32(2**-16)
        level = np.floor(log_weight / shape + shift)
        cost = _LOG_COST[parts[:, 2]] - shape * (level - shift + 1)
        least = np.flatnonzero(cost == np.repeat(np.minimum.reduceat(cost, first), size))
        least = least[np.searchsorted(least, first)]
        out[:, k] = mix(shingles[least] + level[least].astype(np.int64).astype(np.uint64))
    return out


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two texts' (shingles, weights)."""
    _, at, bt = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    both = float(np.minimum(a[1][at], b[1][bt]).sum())
    total = float(a[1].sum() + b[1].sum()) - both
    return both / total if total else 0.0


def similarities(
    shingles: np.ndarray, weights: np.ndarray, first: np.ndarray, asked: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """For each of the texts ``asked`` its number and its ``similarity`` to every text; all have shingles."""
    distinct, number = np.unique(shingles, return_inverse=True)
    weights = weights.astype(np.float64)
    total = np.add.reduceat(weights, first[:-1])
    own = np.zeros(len(distinct))
    for at in asked.tolist():
        mine = slice(first[at], first[at + 1])
        own[number[mine]] = weights[mine]
        both = np.add.reduceat(np.minimum(own[number], weights), first[:-1])
        own[number[mine]] = 0
        yield at, both / (total[at] + total - both)


def _banded(docs: DataFrame, idf) -> DataFrame:
    """(``key``, ``size``, ``band``): a row for each band of each distinct text that has words.

    ``size`` is the number of the text's distinct shingles.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            shingles, weights, first = weighted_shingles(batch.column(1), idf.value)
            some = np.flatnonzero(np.diff(first))
            if len(some):
                drawn = draw(shingles, weights, first, BANDS * DRAWS_PER_BAND).reshape(-1, BANDS, DRAWS_PER_BAND)
                bands = np.tile(np.arange(BANDS, dtype=np.uint64), (len(some), 1))
                for k in range(DRAWS_PER_BAND):
                    bands = mix(bands * _FACTORS[k] + drawn[:, :, k])
                values = pa.array(bands.astype(np.int64).ravel())
                lists = pa.ListArray.from_arrays(np.arange(0, len(values) + 1, BANDS, dtype=np.int32), values)
                keys, sizes = batch.column(0).take(pa.array(some)), pa.array(np.diff(first)[some].astype(np.int64))
                yield pa.RecordBatch.from_arrays([keys, sizes, lists], ["key", "size", "bands"])

    signed = docs.select(text_key().alias("key"), "text").mapInArrow(sign, "key string, size long, bands array<long>")
    once = signed.groupBy("key").agg(F.first("size").alias("size"), F.first("bands").alias("bands"))
    return once.select("key", "size", F.explode("bands").alias("band"))


def texts_of(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """(``key``, ``text``) of the named distinct texts."""
    wanted = filter_of(keys.select(F.xxhash64("key").alias("value")))
    keyed = docs.select(text_key().alias("key"), "text").filter(may_pass(F.xxhash64("key"), wanted))
    named = keyed.join(keys, "key", "left_semi")
    return named.groupBy("key").agg(F.first("text").alias("text"))


def near_links(docs: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct texts whose similarity is at least ``SIMILARITY``.

    In every band a text is compared with the one that shares most bands with others: the
    original, where copies vary it. A large group of copies so costs one comparison each. All
    texts of the band that are unlike it are compared with all others of the band, in blocks. Many of those can be alike, so of the
    links within blocks only enough are kept to connect the same texts.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    idf = spark.sparkContext.broadcast(document_weights(docs, SHINGLE_WORDS, BUCKETS))
    bands = _banded(docs, idf).checkpoint()
    shared = bands.groupBy("band").agg(F.count("*").alias("texts")).filter("texts > 1")
    open_ = bands.join(shared, "band")
    reach = open_.groupBy("key").agg(F.sum("texts").alias("reach"))
    open_ = open_.select("band", "key", "size").join(reach, "key").checkpoint()
    texts = texts_of(docs, reach.select("key")).checkpoint()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows with one leader come together, so its text is read once for all of them.
        for batch in slices(batches, "text_a", "text_b"):
            leaders = batch.column(3).dictionary_encode()
            sides = [weighted_shingles(texts, idf.value) for texts in (batch.column(2), leaders.dictionary)]
            alike = [
                similarity(*((s[first[i] : first[i + 1]], w[first[i] : first[i + 1]]) for i, (s, w, first) in zip(row, sides)))
                for row in enumerate(leaders.indices.to_pylist())
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(alike, pa.float64())], ["a", "b", "similarity"]
            )

    lead = open_.groupBy("band").agg(F.expr("max_by(key, struct(reach, key))").alias("b"))
    led = open_.join(lead, "band").filter("key != b")
    to_leaders = (
        led.select(F.col("key").alias("a"), "b").distinct()
        .join(texts.toDF("a", "text_a"), "a")
        .join(texts.toDF("b", "text_b"), "b")
        .select("a", "b", "text_a", "text_b")
        .mapInArrow(compare, "a string, b string, similarity double")
        .filter(F.col("similarity") >= SIMILARITY)
        .checkpoint()
    )
    alike = to_leaders.select(F.col("a").alias("key"), "b")
    unlike = led.join(alike, ["key", "b"], "left_anti").select("band", "key", "size").checkpoint()
    copies = led.join(alike, ["key", "b"], "left_semi").select("band", "key", "size")
    within = connecting_links(_links_within(unlike, texts, idf, copies))
    return to_leaders.select("a", "b").union(within).distinct().checkpoint()


def _links_within(open_: DataFrame, texts: DataFrame, idf, copies: DataFrame | None = None) -> DataFrame:
    """Links between all texts that share a band in ``open_`` (``band``, ``key``, ``size``).

    With ``copies``, of the same columns, also those between a text of ``open_`` and one of
    ``copies``. A band's texts are dealt into blocks, and every two blocks meet in one group
    of bounded size. A text so travels once for each block of its band, not for each partner.
    """

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        shingles, weights, first = weighted_shingles(table["text"].combine_chunks(), idf.value)
        block, keys = table["block"].to_numpy(), table["key"].to_numpy()
        one_block = table["low"][0].as_py() == table["high"][0].as_py()
        asked = np.flatnonzero(one_block | (block < block.max()))
        a, b, alike = [], [], []
        for at, others in similarities(shingles, weights, first, asked):
            partner = np.arange(len(keys)) > at if one_block else block > block[at]
            near = np.flatnonzero(partner & (others >= SIMILARITY))
            a.extend([keys[at]] * len(near))
            b.extend(keys[near])
            alike.extend(others[near])
        columns = [pa.array(a, pa.string()), pa.array(b, pa.string()), pa.array(alike, pa.float64())]
        return pa.Table.from_arrays(columns, ["a", "b", "similarity"])

    share = F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("size") / BLOCK_SHINGLES)
    blocks = open_.groupBy("band").agg(F.count("*").alias("texts"), F.ceil(share).alias("blocks"))
    dealt = open_.join(blocks, "band").withColumn("block", F.expr("pmod(xxhash64(key), blocks)"))
    meeting = dealt.filter("texts > 1").select(
        "band", "key", "block", F.explode(F.expr("sequence(0L, blocks - 1)")).alias("other")
    )
    cells = meeting.select(
        "band", "key", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    )
    if copies is not None:
        # Blocks of copies count from -1 down. They meet those of ``open_``, not each other.
        beside = copies.join(blocks.select("band", "blocks"), "band")
        counts = beside.groupBy("band").agg(F.ceil(share).alias("beside"))
        beside = beside.join(counts, "band").withColumn("block", F.expr("-1 - pmod(xxhash64(key), beside)"))
        every = F.explode(F.expr("sequence(0L, blocks - 1)")).alias("high")
        cells = cells.union(beside.select("band", "key", "block", F.col("block").alias("low"), every))
        every = F.explode(F.expr("sequence(-beside, -1L)")).alias("low")
        cells = cells.union(dealt.join(counts, "band").select("band", "key", "block", every, F.col("block").alias("high")))
    met = cells.join(texts, "key").groupBy("band", "low", "high")
    return met.applyInArrow(compare, "a string, b string, similarity double")


def near_copy_classes(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id`` and ``class_id``, the smallest id among its near copies.

    Classes are closed under links, so two documents of one class can be less alike than
    ``SIMILARITY``. Null and empty texts are copies of each other; texts without any word
    equal only their exact copies. Repeated rows stay, in one class. A row without id
    counts as a copy but never names a class, unless no other row can (then null). Other
    columns are ignored; an empty table gives no rows.
    """
    labels = linked_classes(near_links(docs)).withColumnsRenamed({"item": "key", "label": "class"})
    keyed = docs.select("doc_id", text_key().alias("key"))
    least = keyed.groupBy("key").agg(F.min("doc_id").alias("least")).join(labels, "key", "left")
    group = F.coalesce("class", "key")
    names = least.groupBy(group.alias("group")).agg(F.min("least").alias("class_id"))
    of_text = least.select("key", group.alias("group")).join(names, "group").select("key", "class_id")
    return keyed.join(of_text, "key").select("doc_id", "class_id")


def one_of_each(docs: DataFrame) -> DataFrame:
    """The documents that name their class: of near copies, the one with the smallest id.

    Of rows that repeat an id one stays; rows without id stay as they are.
    """
    kept = near_copy_classes(docs).filter("doc_id = class_id").select("doc_id").distinct()
    named = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.unionByName(docs.filter("doc_id is null"))
