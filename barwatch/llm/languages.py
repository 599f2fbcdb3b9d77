"""Languages of documents as mixtures.

Each language is a table of byte-trigram log-likelihoods, counted from labelled documents.
A document is a mixture: each word comes from one of its languages. Expectation-
maximisation estimates the proportions, and languages are added, the likeliest first, as
long as the likelihood gained outweighs a penalty for the extra language.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwatch.llm.words import IS_WORD, Words, slices, text_bytes, text_slices, words_of

#: Labelled documents of each language that the tables are counted from, about this many at most.
DOCUMENTS_PER_LANGUAGE = 2000
GRAMS = 1 << 16
STEPS = 8
#: What another language must add to the log-likelihood, times the logarithm of the words.
PENALTY = 2.0
UNKNOWN = "und"
PREDICTION = "struct<lang: string, share: double>"

_BYTES = np.arange(256)
_LETTERS = np.where(IS_WORD, np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES), 32).astype(np.uint32)


class LanguageModel(NamedTuple):
    """``names`` of the languages and, a row for each, the log-likelihood of every trigram bucket."""

    names: list[str]
    table: np.ndarray


def _grams(data: np.ndarray) -> np.ndarray:
    """The bucket of the three bytes that end at each place."""
    letters = np.concatenate([np.full(2, 32, np.uint32), _LETTERS[data]])
    code = (letters[2:] | (letters[1:-1] << np.uint32(8)) | (letters[:-2] << np.uint32(16))) * np.uint32(2654435761)
    return code >> np.uint32(16)


def learn(labelled: DataFrame, per_language: int = DOCUMENTS_PER_LANGUAGE) -> LanguageModel:
    """Count the tables from ``text`` and ``lang``; rows without either are ignored.

    A language with more than ``per_language`` documents is counted from a hash sample of
    about as many.
    """
    known = labelled.filter("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    names = sorted(sizes)
    if not names:
        return LanguageModel([], np.zeros((0, GRAMS), np.float32))
    share = F.create_map(*(F.lit(x) for n in names for x in (n, min(1.0, per_language / sizes[n]))))
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((len(names), GRAMS), np.int64)
        for batch in slices(batches):
            data, bounds = text_bytes(batch.column(1))
            of_text = np.array([names.index(n) for n in batch.column(0).to_pylist()])
            places = np.repeat(of_text, np.diff(bounds)) * GRAMS + _grams(data)
            found += np.bincount(places, minlength=found.size).reshape(found.shape)
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(found.ravel()[at])], ["place", "times"])

    counted = known.filter(drawn).select("lang", "text").mapInArrow(count, "place long, times long")
    rows = counted.groupBy("place").agg(F.sum("times").alias("times")).toArrow()
    times = np.full(len(names) * GRAMS, 0.1)
    times[rows["place"].to_numpy()] += rows["times"].to_numpy()
    times = times.reshape(len(names), GRAMS)
    return LanguageModel(names, np.log(times / times.sum(axis=1, keepdims=True)).astype(np.float32))


def _word_likelihoods(data: np.ndarray, words: Words, table: np.ndarray) -> np.ndarray:
    """A row for each language: the log-likelihood of each word with the byte behind it."""
    grams = np.concatenate([_grams(data), np.zeros(2, np.uint32)])
    bounds = np.column_stack([words.starts, words.ends + 1]).ravel()
    joined = np.flatnonzero(bounds[2::2] < bounds[1:-1:2])  # texts that meet within a run of word bytes
    bounds[2 * joined + 1] = bounds[2 * joined + 2]
    return np.stack([np.add.reduceat(language[grams], bounds)[::2] for language in table])


def _mixture(
    likely: np.ndarray, first: np.ndarray, size: np.ndarray, allowed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Proportions of the allowed languages in each text, and the log-likelihood they reach.

    All arrays have a row for each language.
    """
    shares = (allowed / allowed.sum(axis=0)).astype(np.float32)
    for _ in range(STEPS):
        parts = likely * np.repeat(shares, size, axis=1)
        parts /= parts.sum(axis=0)
        shares = (np.add.reduceat(parts, first, axis=1) / size).astype(np.float32)
    total = (likely * np.repeat(shares, size, axis=1)).sum(axis=0)
    return shares, np.add.reduceat(np.log(total), first)


def proportions(texts: pa.Array, model: LanguageModel) -> np.ndarray:
    """For every text the share of each language, 0 for those not chosen; all 0 without words."""
    data, _ = text_bytes(texts)
    words = words_of(texts)
    out = np.zeros((len(texts), len(model.names)))
    size = np.diff(words.first)
    open_ = np.flatnonzero(size)
    if not len(open_) or not model.names:
        return out
    scores = _word_likelihoods(data, words, model.table)
    scores -= scores.max(axis=0)
    single = np.add.reduceat(scores, words.first[:-1][open_], axis=1)
    out[open_, single.argmax(axis=0)] = 1.0
    reached = single.max(axis=0)
    likely = np.exp(np.maximum(scores, -60))
    owner = words.owner()
    rank = np.zeros((0, 0))
    for languages in range(2, len(model.names) + 1):
        penalty = PENALTY * np.log(size[open_] + 1)
        wanting = -reached > penalty  # no mixture has a likelihood above the best language's for every word
        open_, reached, penalty, rank = open_[wanting], reached[wanting], penalty[wanting], rank[:, wanting[: rank.shape[1]]]
        if not len(open_):
            break
        taken = np.zeros(len(size), bool)
        taken[open_] = True
        own = likely[:, taken[owner]]
        begins = np.cumsum(size[open_]) - size[open_]
        if languages == 2:
            shares, _ = _mixture(own, begins, size[open_], np.ones((len(model.names), len(open_))))
            rank = np.argsort(np.argsort(-shares, axis=0, kind="stable"), axis=0)
        shares, total = _mixture(own, begins, size[open_], rank < languages)
        better = total - reached > penalty
        out[open_[better]] = shares.T[better]
        open_, reached, rank = open_[better], total[better], rank[:, better]
    return out


def predictor(model: LanguageModel, docs: DataFrame) -> F.Column:
    """A column of ``text``: its main language and that language's share of the words.

    A null text and one without a letter are ``und`` with share 0, as is every text when
    no labelled document was there to learn from. Whole texts count.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(PREDICTION)
    def predict(texts: pa.Array) -> pa.Array:
        names, shares = [], []
        for part in text_slices(texts):
            found = proportions(part, sent.value)
            for text, row in zip(part, found, strict=True):
                lettered = len(row) and next(filter(str.isalpha, text.as_py() or ""), None)
                names.append(sent.value.names[int(row.argmax())] if lettered else UNKNOWN)
                shares.append(min(1.0, float(row.max())) if lettered else 0.0)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(shares, pa.float64())], ["lang", "share"])

    return predict(F.col("text"))


def in_one_language(docs: DataFrame, model: LanguageModel, least_share: float = 0.4) -> DataFrame:
    """The documents of which one language has ``least_share`` of the words; text without letters goes."""
    judged = docs.withColumn("_language", predictor(model, docs))
    return judged.filter((F.col("_language.lang") != UNKNOWN) & (F.col("_language.share") >= least_share)).select(
        docs.columns
    )
