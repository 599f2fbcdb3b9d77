"""Toxic sentences, learned from labels of whole documents.

Every sentence has a probability of being toxic, a logistic function of its words and of how
they begin: a stem tells what an inflected word means, though each of its forms is rare. A
document is toxic if one of its sentences is: its probability is the noisy-or of theirs.
Only documents are labelled, yet the fit shifts the blame to the sentences whose words set
toxic documents apart, so these can be located afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwatch.llm.frequencies import bucket_of
from barwatch.llm.words import CODES, Words, mix, slices, text_bytes, text_slices, words_of

TERMS = 1 << 20
#: A word counts whole and by its first letters (bytes), as many as these.
STEMS = (3, 4, 5, 6)
#: The classifier is fitted on about this many labelled documents at most.
TRAINING_DOCUMENTS = 8000
#: A word counts if this share of the training documents has it, and three of them.
LEAST_SHARE = 1 / 150
LEAST_WEIGHT = 0.3
STEPS = 120
RATE = 0.1
#: Each word must pull at least this much, per document, to have a weight.
LEAST_PULL = 2e-4

_ENDS = np.zeros(256, bool)
_ENDS[[ord(c) for c in ".!?\n"]] = True


class ToxicityModel(NamedTuple):
    """The weight of every word bucket and the log-odds of a sentence without any."""

    weights: np.ndarray
    bias: float


def _sentences(data: np.ndarray, words: Words) -> np.ndarray:
    """Where the sentences begin, as word numbers; each text begins one, if it has words."""
    ended = np.cumsum(_ENDS[data])[words.starts] if len(words.starts) else np.zeros(0, np.int64)
    new = np.concatenate([[True], np.diff(ended) > 0])[: len(ended)]
    begins = words.first[:-1]
    new[begins[np.diff(words.first) > 0]] = True
    return np.flatnonzero(new)


def _terms(data: np.ndarray, words: Words) -> np.ndarray:
    """The buckets of each word and of its stems, one row a word; a short word stands for its longer stems."""
    out = np.repeat(bucket_of(words.hashes, TERMS)[:, None], 1 + len(STEMS), axis=1)
    size = words.ends - words.starts
    begun = np.zeros(len(size), np.uint64)
    for at in range(max(STEMS)):
        letters = CODES[data[np.minimum(words.starts + at, max(len(data) - 1, 0))]] if len(data) else begun
        begun = begun * np.uint64(0x9E3779B97F4A7C15) + letters
        if at + 1 in STEMS:
            longer = size > at + 1
            out[longer, 1 + STEMS.index(at + 1)] = bucket_of(mix(begun[longer] + np.uint64(at)), TERMS)
    return out


def _parts(
    terms: np.ndarray, starts: np.ndarray, first: np.ndarray, known: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(sentence, term) of every known term, once a sentence, and one sentence of each text's equal ones.

    Sentences are equal if they have the same known terms, so repeating a sentence, or
    adding sentences of unknown words, does not change a text's probability.
    """
    at, kind = np.nonzero(known[terms])
    pairs = np.unique((np.searchsorted(starts, at, side="right") - 1) * TERMS + terms[at, kind])
    sentence, term = pairs // TERMS, pairs % TERMS
    opens = np.flatnonzero(np.diff(sentence, prepend=-1))
    keys = np.zeros(len(starts), np.uint64)
    if len(opens):
        keys[sentence[opens]] = np.add.reduceat(mix(term.astype(np.uint64) + np.uint64(1)), opens)
    text = np.searchsorted(first, starts, side="right").astype(np.uint64)
    kept = np.unique(mix(keys) + text * np.uint64(0x9E3779B97F4A7C15), return_index=True)[1]
    return sentence, term, np.sort(kept)


def _log_clean(odds: np.ndarray) -> np.ndarray:
    """ln(1 - p) of sentences with these log-odds."""
    return -np.logaddexp(0, odds)


def learn(labelled: DataFrame) -> ToxicityModel:
    """Fit on ``text`` and ``toxic`` (0 or 1); rows without either are ignored.

    Whole texts are read, but only the distinct known words of their distinct sentences are
    gathered.
    """
    rows = labelled.filter("toxic is not null and text is not null").select(F.col("toxic").cast("int"), "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(TERMS + 1, np.int64)  # the last one counts the texts with words
        for batch in slices(batches):
            words = words_of(batch.column(1))
            terms = _terms(text_bytes(batch.column(1))[0], words)
            seen = np.unique(words.owner()[:, None] * TERMS + terms)
            found[:-1] += np.bincount(seen % TERMS, minlength=TERMS)
            found[-1] += np.count_nonzero(np.diff(words.first))
        some = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(found[some])], ["term", "documents"])

    counted = rows.mapInArrow(count, "term long, documents long").groupBy("term")
    counts = counted.agg(F.sum("documents").alias("documents")).toArrow()
    in_documents = np.zeros(TERMS + 1, np.int64)
    in_documents[counts["term"].to_numpy()] = counts["documents"].to_numpy()
    if not in_documents[-1]:
        return ToxicityModel(np.zeros(TERMS, np.float32), -20.0)
    known = in_documents[:-1] >= max(3, in_documents[-1] * LEAST_SHARE)
    sent = labelled.sparkSession.sparkContext.broadcast(known)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column(1)
            words = words_of(texts)
            data = text_bytes(texts)[0]
            starts = _sentences(data, words)
            sentence, term, kept = _parts(_terms(data, words), starts, words.first[:-1], sent.value)
            inside = np.isin(sentence, kept)
            sizes = np.bincount(sentence[inside], minlength=len(starts))[kept]
            sentences = np.searchsorted(starts[kept], words.first)
            bounds = np.concatenate([[0], np.cumsum(sizes)])[sentences]
            lists = [
                pa.ListArray.from_arrays(b.astype(np.int32), pa.array(x.astype(np.int32)))
                for b, x in ((bounds, term[inside]), (sentences, sizes))
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), *lists], ["toxic", "terms", "sizes"])

    table = rows.mapInArrow(read, "toxic int, terms array<int>, sizes array<int>").filter("size(sizes) > 0").toArrow()
    toxic = table["toxic"].to_numpy() > 0
    sizes = table["sizes"].combine_chunks()
    sentences = sizes.value_lengths().to_numpy().astype(np.int64)
    first_sentence = np.cumsum(sentences) - sentences
    kept = int(sentences.sum())
    sentence = np.repeat(np.arange(kept), sizes.flatten().to_numpy())
    names, terms = np.unique(table["terms"].combine_chunks().flatten().to_numpy(), return_inverse=True)

    weights = np.zeros(len(names) + 1)
    weights[-1] = np.log(max(toxic.mean(), 1e-3) / max(sentences.mean(), 1))
    speed, force = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        odds = weights[-1] + np.bincount(sentence, weights[terms], kept)
        clean = np.add.reduceat(_log_clean(odds), first_sentence)
        pull = np.where(toxic, np.exp(clean) / np.maximum(-np.expm1(clean), 1e-9), -1.0)
        part = np.repeat(pull, sentences) / (1 + np.exp(-odds))
        slope = np.append(np.bincount(terms, part[sentence], len(names)), part.sum()) / len(toxic)
        slope[:-1] -= LEAST_PULL * np.tanh(10 * weights[:-1])
        speed = 0.9 * speed + 0.1 * slope
        force = 0.99 * force + 0.01 * slope**2
        weights += RATE * (speed / (1 - 0.9**step)) / (np.sqrt(force / (1 - 0.99**step)) + 1e-5)
    table = np.zeros(TERMS, np.float32)
    table[names] = np.where(np.abs(weights[:-1]) < LEAST_WEIGHT, 0, weights[:-1])
    return ToxicityModel(table, float(weights[-1]))


class Sentences(NamedTuple):
    """The log-odds of every sentence, where each begins as a word number, those that count, and the words."""

    odds: np.ndarray
    starts: np.ndarray
    kept: np.ndarray
    words: Words


def judge(texts: pa.Array, model: ToxicityModel) -> Sentences:
    words = words_of(texts)
    data = text_bytes(texts)[0]
    starts = _sentences(data, words)
    sentence, term, kept = _parts(_terms(data, words), starts, words.first[:-1], model.weights != 0)
    odds = model.bias + np.bincount(sentence, model.weights[term], len(starts))
    return Sentences(odds, starts, kept, words)


def score(docs: DataFrame, model: ToxicityModel) -> Column:
    """A column of ``text``: the probability that it is toxic; 0 for null, empty and wordless texts."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def probability(texts: pa.Array) -> pa.Array:
        out = [np.zeros(0)]
        for part in text_slices(texts):
            odds, starts, kept, words = judge(part, sent.value)
            text = np.searchsorted(words.first, starts[kept], side="right") - 1
            out.append(-np.expm1(np.bincount(text, _log_clean(odds[kept]), len(part))))
        return pa.array(np.concatenate(out) + 0.0)

    return probability(F.col("text"))


def toxic_sentences(docs: DataFrame, model: ToxicityModel, least: float = 0.3) -> DataFrame:
    """(``doc_id``, ``first_byte``, ``last_byte``, ``score``): sentences that are toxic by themselves."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column(1)
            odds, starts, _, words = judge(texts, sent.value)
            chance = 1 / (1 + np.exp(-odds))
            bad = np.flatnonzero(chance >= least)
            text = np.searchsorted(words.first, starts[bad], side="right") - 1
            begins = text_bytes(texts)[1][text]
            last = np.append(starts, len(words.ends))[bad + 1] - 1
            columns = [words.starts[starts[bad]] - begins, words.ends[last] - begins, chance[bad]]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(text)), *map(pa.array, columns)],
                ["doc_id", "first_byte", "last_byte", "score"],
            )

    schema = "doc_id long, first_byte long, last_byte long, score double"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(locate, schema)


def training_rows(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``text`` and ``toxic`` of about ``TRAINING_DOCUMENTS`` labelled documents at most, equal ones once."""
    known = labels.filter("toxic is not null and doc_id is not null").select("doc_id", "toxic")
    share = min(1.0, TRAINING_DOCUMENTS / max(1, known.count()))
    drawn = known.filter(F.pmod(F.xxhash64("doc_id", F.lit("toxicity")), F.lit(1_000_000)) < int(share * 1_000_000))
    return docs.join(F.broadcast(drawn), "doc_id").select("text", "toxic").dropDuplicates()
