"""Licence notices in documents, by a positional index of licence words.

The index lists where each word stands in each licence's notice. All rare licence words of
a file are looked up. A notice that stands in the file at some place has its words
there in the same relative positions, so postings that agree on the place vote for it.
The licence is reported if enough of the notice, weighted by rarity, stands there and one
of its mandatory phrases does too.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwatch.llm.frequencies import bucket_of, document_weights
from barwatch.llm.words import Words, hash_of, slices, words_of

#: Phrases that name a licence wherever they stand.
NAMES = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}

#: Notices of common licences: label, wording, and phrases of which one must be there.
NOTICES = [
    ("mit", "released under the mit license", ["mit license"]),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software "
     "and associated documentation files", ["permission is hereby granted free of charge"]),
    ("apache-2", "licensed under the apache license version 2 0", ["apache license"]),
    ("cc-by-nc", "licensed under cc by nc 4 0", ["cc by nc"]),
    ("gpl-3", "this work is licensed under the gnu general public license version 3",
     ["gnu general public license version 3"]),
    ("gpl-3", "free software you can redistribute it and or modify it under the terms of the gnu general public "
     "license as published by the free software foundation either version 3", ["gnu general public license"]),
    ("bsd-3", "redistribution and use in source and binary forms with or without modification are permitted "
     "provided that the following conditions are met", ["redistribution and use in source and binary forms"]),
    ("mpl-2", "subject to the terms of the mozilla public license v 2 0", ["mozilla public license"]),
    ("cc-by-sa", "licensed under cc by sa 4 0", ["cc by sa"]),
]

TERMS = 1 << 16
#: Words that a notice may have gained or lost before a place where they still agree.
SLACK = 2
COVERED = 0.7

FOUND = (
    "doc_id long, n_words long, n_base long, first_word long, last_word long, "
    "base_labels string, labels string, score double"
)


class Notice(NamedTuple):
    label: str
    words: np.ndarray
    weights: np.ndarray
    phrases: list[np.ndarray]


class Index(NamedTuple):
    """``postings``: for each licence word its (notice, position) places; ``rare``: sorted, worth looking up."""

    notices: list[Notice]
    postings: dict[int, list[tuple[int, int]]]
    weight: dict[int, float]
    rare: np.ndarray


def build_index(idf: np.ndarray) -> Index:
    notices, postings, weight = [], defaultdict(list), {}
    for number, (label, wording, phrases) in enumerate(NOTICES):
        words = hash_of(wording)
        weights = idf[bucket_of(words, TERMS)].astype(float)
        notices.append(Notice(label, words, weights, [hash_of(p) for p in phrases]))
        for position, word in enumerate(words.tolist()):
            postings[word].append((number, position))
            weight[word] = float(weights[position])
    # Each notice's rarest words suffice to find it; frequent words only confirm a place.
    rare = {int(w) for n in notices for w in n.words[np.argsort(-n.weights, kind="stable")[: 1 + len(n.words) // 2]]}
    return Index(notices, dict(postings), weight, np.array(sorted(rare), np.uint64))


def _phrase(words: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """Where the phrase's words stand one after the other."""
    if len(words) < len(phrase):
        return np.zeros(0, np.int64)
    at = np.flatnonzero(words[len(phrase) - 1 :] == phrase[-1])
    for k, word in enumerate(phrase[:-1]):
        at = at[words[at + k] == word]
    return at


def notices_in(words: np.ndarray, seen: np.ndarray, index: Index) -> dict[str, float]:
    """The covered share of each licence's notice in one text; ``seen``: where rare licence words stand."""
    votes: dict[tuple[int, int], float] = defaultdict(float)
    for at, word in zip(seen.tolist(), words[seen].tolist(), strict=True):
        for notice, position in index.postings[word]:
            votes[notice, at - position] += index.weight[word]
    found: dict[str, float] = {}
    for (number, start), vote in votes.items():
        notice = index.notices[number]
        if vote < notice.weights.max():
            continue
        place = words[max(0, start - SLACK) : max(0, start + len(notice.words) + SLACK)]
        covered = float(notice.weights[np.isin(notice.words, place)].sum() / notice.weights.sum())
        if covered >= COVERED and any(len(_phrase(place, p)) for p in notice.phrases):
            found[notice.label] = max(found.get(notice.label, 0.0), covered)
    return found


def scan(docs: DataFrame) -> DataFrame:
    """One row per document: its licence names and notices.

    ``n_base`` counts the places of all ``NAMES``, of which ``first_word`` and ``last_word``
    are the first and last, counted in words from 0 (null if there is none). ``labels`` adds
    those found by their notices. ``score`` is the largest covered share of a notice, 1 with
    a name. Null, empty and wordless texts have no labels (an empty string) and score 0.
    Repeated rows are scanned each; other columns are ignored.
    """
    index = docs.sparkSession.sparkContext.broadcast(build_index(document_weights(docs, 1, TERMS)))
    names = {label: hash_of(phrase) for label, phrase in NAMES.items()}
    columns = [c.split()[0] for c in FOUND.split(", ")]
    types = {"long": pa.int64(), "string": pa.string(), "double": pa.float64()}

    def named(words: Words) -> dict[int, list[tuple[int, str]]]:
        places = defaultdict(list)
        for label, phrase in names.items():
            at = _phrase(words.hashes, phrase)
            text = np.searchsorted(words.first, at, side="right") - 1
            for t, a in zip(text.tolist(), at.tolist(), strict=True):
                if a + len(phrase) <= words.first[t + 1]:
                    places[t].append((a - int(words.first[t]), label))
        return places

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rare = index.value.rare
        hint = np.zeros(TERMS, bool)
        hint[bucket_of(rare, TERMS)] = True
        for batch in slices(batches):
            words = words_of(batch.column(1))
            seen = np.flatnonzero(hint[bucket_of(words.hashes, TERMS)])
            seen = seen[np.isin(words.hashes[seen], rare)]
            bounds = np.searchsorted(seen, words.first)
            places = named(words)
            rows = []
            for i in range(batch.num_rows):
                start, end = int(words.first[i]), int(words.first[i + 1])
                base = places.get(i, [])
                at = [a for a, _ in base]
                own = seen[bounds[i] : bounds[i + 1]]
                found = notices_in(words.hashes[start:end], own - start, index.value) if len(own) else {}
                labels = {label for _, label in base}
                rows.append(
                    (end - start, len(base), min(at, default=None), max(at, default=None), ",".join(sorted(labels)),
                     ",".join(sorted(labels | set(found))), 1.0 if base else max(found.values(), default=0.0))
                )
            kinds = [types[c.split()[1]] for c in FOUND.split(", ")][1:]
            made = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *made], columns)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, FOUND)
