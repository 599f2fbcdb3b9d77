"""Benchmark items that leaked into documents, found in a latent semantic space.

The TF-IDF vectors of the benchmark's passages, with frequencies counted over all documents,
are reduced by a distributed randomised SVD. Every stretch of every document is projected
into that space, where its cosine with each item selects candidates. The space holds few of
many items whole, so an item's rare words select candidates too: a stretch that lacks them
cannot have enough of the item. The longest common subsequence of words and the item's
closing words, which hold the answer, then decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwatch.llm.frequencies import bucket_of, document_weights
from barwatch.llm.words import Words, mix, shingles_of, slices, text_slices, words_of

BUCKETS = 1 << 16
RANK = 128
STRETCH_WORDS = 64
COSINE = 0.2
#: The share of an item's words, in order, that a copy has; and that a paraphrase with the answer has.
COPY, PARAPHRASE = 0.8, 0.6
ANSWER_WORDS = 5
#: How many of an item's rare words have to stand together before its words are compared.
ANCHORS = 3
#: Benchmark items that are searched for in one pass over the documents.
ITEMS_PER_PASS = 20_000

LEAKS = "doc_id long, item_id long, first_word int, last_word int, cosine double, shared double"


def _terms(words: Words) -> np.ndarray:
    return bucket_of(shingles_of(words, 1)[0], BUCKETS)


def _terms_in(passages: DataFrame) -> np.ndarray:
    """For every word bucket its row in tables of the buckets that the passages use, from 1; 0 for the others."""

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([pa.array(np.unique(_terms(words_of(batch.column(0)))))], ["term"])

    used = np.sort(passages.select("text").mapInArrow(terms, "term long").distinct().toArrow()["term"].to_numpy())
    rows = np.zeros(BUCKETS, np.int32)
    rows[used] = np.arange(1, len(used) + 1)
    return rows


def latent_basis(passages: DataFrame, weights: np.ndarray, row_of: np.ndarray, rank: int = RANK) -> np.ndarray:
    """For every row of ``row_of`` its weighted place in the ``rank`` leading directions of the passages.

    A range finder with one power step: each task multiplies its rows of the TF-IDF matrix
    A by the test matrix and back, so only sums of A'(A X) leave it. Words that no passage has
    share row 0, which is 0, so the tables of the tasks and of the driver are as large as the
    passages' vocabulary.
    """
    spark = passages.sparkSession
    width = rank + 8
    used = np.flatnonzero(row_of)
    size = max(len(used), width)

    def multiply(test: np.ndarray) -> np.ndarray:
        sent = spark.sparkContext.broadcast(_with_empty_row(test[: len(used)]))

        def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(used) + 1, width), np.float32)
            for batch in slices(batches):
                words = words_of(batch.column(0))
                terms = _terms(words)
                for a, b in zip(words.first[:-1], words.first[1:], strict=True):
                    own, times = np.unique(terms[a:b], return_counts=True)
                    weight = (times * weights[own]).astype(np.float32)
                    weight /= np.linalg.norm(weight) or 1
                    at = row_of[own]
                    total[at] += np.outer(weight, weight @ sent.value[at])
            some = np.flatnonzero(total.any(axis=1))
            lists = pa.ListArray.from_arrays(np.arange(0, len(some) * width + 1, width, dtype=np.int32), total[some].ravel())
            yield pa.RecordBatch.from_arrays([pa.array(some), lists], ["term", "row"])

        def add(table: pa.Table) -> pa.Table:
            rows = table["row"].combine_chunks().flatten().to_numpy().reshape(-1, width)
            terms, own = np.unique(table["term"].to_numpy(), return_inverse=True)
            total = np.zeros((len(terms), width), np.float32)
            np.add.at(total, own, rows)
            bounds = np.arange(0, total.size + 1, width, dtype=np.int32)
            return pa.table({"term": terms, "row": pa.ListArray.from_arrays(bounds, total.ravel())})

        parts = passages.select("text").mapInArrow(partial, "term long, row array<float>")
        table = parts.groupBy(F.expr("term div 1024")).applyInArrow(add, "term long, row array<float>").toArrow()
        out = np.zeros((size, width), np.float32)
        if table.num_rows:
            out[table["term"].to_numpy() - 1] = table["row"].combine_chunks().flatten().to_numpy().reshape(-1, width)
        return out

    # Drawn for every bucket, a part at a time, so that a word's row does not depend on the others.
    random, part = np.random.Generator(np.random.PCG64(3)), 1024
    start = np.concatenate(
        [random.standard_normal((part, width)).astype(np.float32)[row_of[at : at + part] > 0] for at in range(0, BUCKETS, part)]
    )
    basis = np.linalg.qr(multiply(start))[0]
    gram = basis.T @ multiply(basis)
    values, turn = np.linalg.eigh((gram + gram.T) / 2)
    kept = values[::-1][:rank] > 1e-6 * max(values[-1], 1e-12)
    basis = basis @ turn[:, ::-1][:, :rank][:, kept]
    return _with_empty_row((basis[: len(used)] * weights[used, None]).astype(np.float32))


def _with_empty_row(table: np.ndarray) -> np.ndarray:
    return np.vstack([np.zeros_like(table, shape=(1, table.shape[1])), table])


class Anchors(NamedTuple):
    """Sets of words of which every stretch that has an item holds at least ``need``.

    ``words`` is sorted and belongs to ``sets``; set 2k is that of a copy of item k, set
    2k + 1 that of a paraphrase with its answer. ``hint``: the buckets of ``words``.
    """

    words: np.ndarray
    sets: np.ndarray
    need: np.ndarray
    hint: np.ndarray


class Items(NamedTuple):
    """Benchmark items: ids, word hashes, and unit vectors in the latent space of ``basis``.

    ``weights`` are those of the word buckets, which ``basis`` includes; ``row_of`` says which of
    its rows is a bucket's.
    """

    ids: list[int]
    words: list[np.ndarray]
    vectors: np.ndarray
    basis: np.ndarray
    row_of: np.ndarray
    weights: np.ndarray
    anchors: Anchors


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def common_subsequence(item: np.ndarray, words: np.ndarray) -> int:
    """The length of the longest common subsequence, a bit for each word of ``item``."""
    places: dict[int, int] = {}
    for k, word in enumerate(item.tolist()):
        places[word] = places.get(word, 0) | 1 << k
    full = (1 << len(item)) - 1
    row = full
    for word in words.tolist():
        if here := places.get(word):
            met = row & here
            row = ((row + met) | (row - met)) & full
    return len(item) - row.bit_count()


def _anchors(lists: list[np.ndarray], weights: np.ndarray) -> Anchors:
    """A stretch may lack some of an item's words, so a set has as many more than it needs.

    A paraphrase has all words of the answer, so the rarest of them suffices. Where that one
    is frequent, words of the whole item serve instead.
    """
    words, sets, need = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], []

    def rarest(part: np.ndarray, share: float, most: int) -> tuple[float, int, np.ndarray]:
        lacking = int((1 - share) * len(part) + 1e-9)
        needed = min(most, len(part) - lacking)
        weight = weights[bucket_of(mix(part), BUCKETS)]
        chosen = np.argsort(-weight, kind="stable")[: lacking + needed]
        return float(weight[chosen].min(initial=np.inf)), needed, np.unique(part[chosen])

    for item in lists:
        copy, answer = rarest(item, COPY, ANCHORS), rarest(item[-ANSWER_WORDS:], 1, 1)
        for _, needed, own in (copy, max(answer, rarest(item, PARAPHRASE, ANCHORS), key=lambda x: x[0])):
            need.append(needed)
            words.append(own)
            sets.append(np.full(len(own), len(need) - 1))
    joined = np.concatenate(words)
    order = np.argsort(joined, kind="stable")
    hint = np.zeros(BUCKETS, bool)
    hint[bucket_of(mix(joined), BUCKETS)] = True
    return Anchors(joined[order], np.concatenate(sets)[order], np.array(need, np.int64), hint)


def _anchored(words: Words, terms: np.ndarray, items: Items) -> tuple[np.ndarray, np.ndarray]:
    """(word number, item number) where enough of an item's anchors stand within twice its length."""
    anchors = items.anchors
    seen = np.flatnonzero(anchors.hint[terms])
    low = np.searchsorted(anchors.words, words.hashes[seen])
    count = np.searchsorted(anchors.words, words.hashes[seen], side="right") - low
    posting = np.arange(count.sum()) + np.repeat(low - (np.cumsum(count) - count), count)
    hits = np.sort(anchors.sets[posting] * len(terms) + np.repeat(seen, count))
    group, at = hits // len(terms), hits % len(terms)
    last = np.arange(len(hits)) + anchors.need[group] - 1
    inside = np.flatnonzero(last < len(hits))
    last = last[inside]
    length = np.array([len(item) for item in items.words])[group[inside] // 2]
    together = (group[last] == group[inside]) & (at[last] - at[inside] < 2 * length)
    together &= np.searchsorted(words.first, at[last], "right") == np.searchsorted(words.first, at[inside], "right")
    return at[(inside + last)[together] // 2], group[inside][together] // 2


def _index(benchmark: pa.Table, basis: np.ndarray, row_of: np.ndarray, weights: np.ndarray) -> Items:
    texts = benchmark["text"].combine_chunks()
    words = words_of(texts)
    terms = _terms(words)
    lists = [words.hashes[a:b] for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
    vectors = [basis[row_of[terms[a:b]]].sum(axis=0) for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
    return Items(
        benchmark["item_id"].to_pylist(), lists, _unit(np.array(vectors)), basis, row_of, weights, _anchors(lists, weights)
    )


def _densest(words: np.ndarray, item: np.ndarray, at: int) -> tuple[int, int, int]:
    """Where the run of twice the item's length stands that has most of its words, and how many."""
    length = min(len(words), 2 * len(item))
    own = np.sort(item)
    within = np.concatenate([[0], np.cumsum(own[np.minimum(np.searchsorted(own, words), len(own) - 1)] == words)])
    held = within[length:] - within[: len(within) - length]
    start = int(np.argmax(held))
    return at + start, at + start + length, int(held[start])


def leaks_in(texts: pa.Array, items: Items) -> list[tuple[int, int, int, int, float, float]]:
    """(text number, item id, first and last word of the stretch, cosine, shared) of every leak."""
    words = words_of(texts)
    size = np.diff(words.first)
    half = STRETCH_WORDS // 2
    count = -(-size // half)
    owner = np.repeat(np.arange(len(size)), count)
    if not len(owner) or not len(items.ids):
        return []
    number = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    begins = words.first[owner] + half * number
    terms = _terms(words)
    parts = np.empty((len(owner), items.basis.shape[1]), np.float32)
    for a in range(0, len(begins), 256):
        b = min(a + 256, len(begins))
        end = begins[b] if b < len(begins) else len(terms)
        parts[a:b] = np.add.reduceat(items.basis[items.row_of[terms[begins[a] : end]]], begins[a:b] - begins[a], axis=0)
    squares = np.add.reduceat(items.weights[terms].astype(np.float64) ** 2, begins)
    follows = np.append(owner[1:] == owner[:-1], False)
    behind = np.flatnonzero(follows) + 1
    parts[follows] += parts[behind]
    squares[follows] += squares[behind]
    # The length is that of the whole stretch, so words outside the benchmark lower the cosine.
    parts /= np.sqrt(squares)[:, None]
    places, anchored = _anchored(words, terms, items)
    text = np.searchsorted(words.first, places, side="right") - 1
    rows = (np.cumsum(count) - count)[text] + (places - words.first[text]) // half
    best: dict[tuple[int, int], tuple[int, int, int, int, float, float]] = {}
    for a in range(0, len(parts), 4096):
        cosines = parts[a : a + 4096] @ items.vectors.T
        chosen = cosines >= COSINE
        here = (rows >= a) & (rows < a + 4096)
        chosen[rows[here] - a, anchored[here]] = True
        for row, k in zip(*np.nonzero(chosen), strict=True):
            text = int(owner[a + row])
            known = best.get((text, int(k)))
            if known is not None and known[5] == 1:
                continue
            start, end = int(words.first[text]), int(words.first[text + 1])
            item = items.words[k]
            reach = half + len(item)
            low = max(start, int(begins[a + row]) - reach)
            high = min(end, int(begins[a + row]) + STRETCH_WORDS + reach)
            low, high, held = _densest(words.hashes[low:high], item, low)
            if held < PARAPHRASE * len(item):
                continue
            near = words.hashes[low:high]
            shared = common_subsequence(item, near) / len(item)
            answer = item[-ANSWER_WORDS:]
            answered = shared >= PARAPHRASE and common_subsequence(answer, near) == len(answer)
            if (shared >= COPY or answered) and (known is None or known[5] < shared):
                found = (text, items.ids[k], low - start, high - start - 1, float(cosines[row, k]), shared)
                best[text, int(k)] = found
    return list(best.values())


def _passes(docs: DataFrame, benchmark: DataFrame) -> Iterator[Items]:
    named = benchmark.filter("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text")
    passes = -(-named.count() // ITEMS_PER_PASS)
    if passes:
        # Squared, so that the words any two texts share say little.
        weights = document_weights(docs, 1, BUCKETS) ** 2
        row_of = _terms_in(named)
        basis = latent_basis(named, weights, row_of)
    for k in range(passes):
        yield _index(named.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).toArrow(), basis, row_of, weights)


def leaked_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item that it holds, with the stretch that has it.

    ``cosine`` is the stretch's with the item, ``shared`` the share of the item's words it
    has in order. Items without id, text or any word match nothing, as do null and empty
    texts; repeated items give a row each. Rows that repeat a document are searched each.
    Other columns are ignored.
    """
    found = docs.sparkSession.createDataFrame([], LEAKS)
    for items in _passes(docs, benchmark):
        sent = docs.sparkSession.sparkContext.broadcast(items)

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                if rows := leaks_in(batch.column(1), sent.value):
                    text, *rest = zip(*rows, strict=True)
                    types = [pa.int64(), pa.int32(), pa.int32(), pa.float64(), pa.float64()]
                    columns = [batch.column(0).take(pa.array(text))]
                    columns += [pa.array(c, t) for c, t in zip(rest, types, strict=True)]
                    yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in LEAKS.split(", ")])

        found = found.union(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, LEAKS))
    return found


def _is_clean(items: Broadcast) -> Column:
    @F.arrow_udf("boolean")
    def clean(texts: pa.Array) -> pa.Array:
        out = np.ones(len(texts), bool)
        at = 0
        for part in text_slices(texts):
            out[[at + row[0] for row in leaks_in(part, items.value)]] = False
            at += len(part)
        return pa.array(out)

    return clean(F.col("text"))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item."""
    kept = docs
    for items in _passes(docs, benchmark):
        kept = kept.filter(_is_clean(docs.sparkSession.sparkContext.broadcast(items)))
    return kept
