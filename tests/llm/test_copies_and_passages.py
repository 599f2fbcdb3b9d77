"""Near copies and repeated passages against brute force. All texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from barwatch.llm import near_copies, passages
from barwatch.llm.classes import connecting_links, linked_classes
from barwatch.llm.near_copies import near_copy_classes, one_of_each
from barwatch.llm.passages import compact_windows, repeated_passages, shared_passages, without_repeats
from barwatch.llm.words import SLICE_BYTES, slices

SCHEMA = "doc_id long, text string, key string, n_chars long"


def _text(seed: int, words: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choice("abcdefghij") for _ in range(5)) for _ in range(words)]


def _frame(spark, texts):
    return spark.createDataFrame([(i, t, "x", len(t or "")) for i, t in texts], SCHEMA)


def test_classes_of_near_copies(spark):
    base = _text(1, 300)
    texts = [(10, " ".join(base))]
    for k in range(12):  # each copy has two words of its own
        copy = list(base)
        copy[20 * k + 5], copy[20 * k + 9] = f"own{k}", f"new{k}"
        texts.append((20 + k, " ".join(copy)))
    texts += [(k, " ".join(_text(k, 200))) for k in range(50, 60)]
    texts += [(70, None), (71, ""), (72, "?!"), (73, "?!"), (74, "one two"), (None, "one two"), (74, "one two")]
    docs = _frame(spark, texts)
    got = {(r["doc_id"], r["class_id"]) for r in near_copy_classes(docs).collect()}
    want = {(10, 10), *((20 + k, 10) for k in range(12)), *((k, k) for k in range(50, 60))}
    assert got == want | {(70, 70), (71, 70), (72, 72), (73, 72), (74, 74), (None, 74)}
    kept = sorted(r["doc_id"] for r in one_of_each(docs).filter("doc_id is not null").collect())
    assert kept == [10, *range(50, 60), 70, 72, 74]
    assert near_copy_classes(docs.limit(0)).count() == 0


def test_a_copy_of_a_copy_joins_a_large_group(spark):
    """Forty copies vary an original; one text varies a copy and is unlike the original.

    With a single band for all texts, only the comparison within that band can link it.
    """
    base, rows = _text(1, 300), []
    for k in range(40):
        copy = list(base)
        copy[7 * k + 3] = f"own{k}"
        rows.append((k + 1, " ".join(copy)))
    copy = list(base)
    for at in (20, 100):
        copy[at] = f"first{at}"
    rows.append((50, " ".join(copy)))
    for at in (180, 240):
        copy[at] = f"second{at}"
    rows += [(60, " ".join(copy)), (0, " ".join(base))]
    docs = _frame(spark, rows)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(near_copies, "_banded", _one_band)
        classes = {r["doc_id"]: r["class_id"] for r in near_copy_classes(docs).collect()}
    assert classes == dict.fromkeys(classes, 0)


def _one_band(docs, idf):
    """All texts in one band; the original shares two more with a copy each, so that it leads."""
    bands = F.expr("explode(case doc_id when 0 then array(1L, 2L, 3L) when 1 then array(1L, 2L) when 2 then array(1L, 3L) else array(1L) end)")
    return docs.select(near_copies.text_key().alias("key"), F.lit(300).cast("long").alias("size"), bands.alias("band"))


def test_compact_windows_hold_every_long_subsequence_once():
    values = np.array([0, *np.random.default_rng(2).integers(1, 40, 60), 0, *range(1, 30), 0], np.uint64)
    windows = list(zip(*map(np.ndarray.tolist, compact_windows(values, 12)), strict=True))
    for i in range(len(values)):
        for j in range(i + 11, len(values)):
            part = values[i : j + 1]
            holding = [c for l, c, r in windows if l <= i <= c <= j <= r]
            assert len(holding) == (0 if 0 in part else 1)
            assert all(values[c] == part.min() for c in holding)


def test_repeated_passages_are_found_and_cut(spark):
    shared, short = _text(100, 60), _text(101, 40)
    texts = [(k, " ".join(_text(k, 80) + shared + short[:k] + _text(k + 50, 30))) for k in (1, 2, 3)]
    texts += [(k, " ".join(_text(k, 70) + short + _text(k + 50, 20))) for k in (4, 5)]
    texts += [(6, " ".join(shared)), (7, None), (8, ""), (None, " ".join(shared)), (9, "a " * 400)]
    docs = _frame(spark, texts)
    rows = {(r["doc_id"], r["source_id"], r["first_word"], r["last_word"] >= 139) for r in repeated_passages(docs).collect()}
    # The third text has one word more in common with the second than with the first.
    assert rows == {(2, 1, 80, True), (3, 1, 80, True), (3, 2, 80, True), (6, 1, 0, False)}
    left = {r["doc_id"]: r for r in without_repeats(docs).collect()}
    assert set(left) == {1, 2, 3, 4, 5, 7, 8, 9, None}
    assert left[1]["text"] == texts[0][1] and shared[5] not in left[2]["text"] and left[2]["text"].startswith(_text(2, 80)[0])
    assert left[2]["n_chars"] == len(left[2]["text"]) and left[7]["text"] is None
    assert repeated_passages(docs.limit(0)).count() == 0


def test_a_passage_is_found_behind_documents_that_have_its_phrases(spark):
    """Earlier texts hold the passage's halves, so its rarest phrases all lead to them first."""
    passages = [_text(200 + k, 60) for k in range(30)]
    texts = [(k, " ".join(p[:30] + _text(300 + k, 40) + p[30:] + _text(400 + k, 40))) for k, p in enumerate(passages)]
    for base in (100, 200):
        texts += [(base + k, " ".join(_text(5 * base + k, 70) + p + _text(7 * base + k, 30))) for k, p in enumerate(passages)]
    rows = {(r["doc_id"], r["source_id"], r["first_word"], r["last_word"]) for r in repeated_passages(_frame(spark, texts)).collect()}
    assert rows == {(200 + k, 100 + k, 70, 129) for k in range(30)}


def test_an_edited_passage_is_found_behind_documents_that_have_its_phrases(spark):
    """Earlier texts hold both halves, far apart; the later two differ in the word between them."""
    passages = [_text(600 + k, 61) for k in range(12)]
    texts = [(k, " ".join(p[:30] + _text(700 + k, 90) + p[31:] + _text(800 + k, 40))) for k, p in enumerate(passages)]
    for base in (100, 200):
        texts += [(base + k, " ".join(_text(9 * base + k, 70) + p[:30] + [f"new{base}"] + p[31:] + _text(11 * base + k, 30))) for k, p in enumerate(passages)]
    rows = {(r["doc_id"], r["source_id"], r["first_word"], r["last_word"]) for r in repeated_passages(_frame(spark, texts)).collect()}
    assert rows == {(200 + k, 100 + k, 70, 130) for k in range(12)}


def test_only_surroundings_that_may_be_alike_are_compared(spark, monkeypatch):
    """A common line stands in unrelated texts; two of them share a passage with an edit around it."""
    line, passage = _text(900, 14), _text(901, 60)
    texts = [(k, " ".join(_text(1000 + k, 60) + line + _text(2000 + k, 60))) for k in range(40)]
    texts += [(k, " ".join(_text(3000 + k, 70) + passage[:10] + line + passage[10:34] + [f"new{k}"] + passage[35:] + _text(4000 + k, 70))) for k in (50, 60)]
    monkeypatch.setattr(passages, "BLOCK", 8)
    rows = {(r["doc_id"], r["source_id"], r["first_word"], r["last_word"]) for r in repeated_passages(_frame(spark, texts)).collect()}
    assert rows == {(60, 50, 70, 143)}
    width = 46
    own = np.arange(1, 119, dtype=np.uint64)
    unlike = np.where((own >= 50) & (own < 60), own.astype(np.int32), -1)
    alike = np.where((own < 70) | (own >= 75), own.astype(np.int32), -1)
    dense = np.where(own % 15 < 10, own.astype(np.int32), -1)
    places = np.array([unlike, alike, dense], np.int32)
    assert passages._may_share(own, places, places, np.zeros(3, np.int64), 55, width).tolist() == [False, True, False]


def test_a_passage_is_found_though_its_phrase_stands_earlier_in_the_source():
    passage, ids = _text(1, 60), {}
    source = _text(2, 40) + passage[28:33] + _text(3, 200) + passage + _text(4, 30)
    own = _text(5, 20) + passage + _text(6, 20)
    a, b = (np.array([ids.setdefault(tuple(x[k : k + 5]), len(ids)) for k in range(len(x) - 4)], np.uint64) for x in (own, source))
    assert shared_passages(a, b, 46) == [(20, 76, 245, 301, 1.0)]


def test_texts_unlike_the_leader_are_linked_across_blocks(spark, monkeypatch):
    """All texts share one band; every pair that a direct comparison finds is linked."""
    monkeypatch.setattr(near_copies, "BLOCK_TEXTS", 4)
    words = [f"w{n}" for n in range(60)]
    texts = [" ".join(words[:at] + [f"new{at}"] + words[at + 1 :]) for at in range(0, 60, 4)]
    texts += [" ".join(f"{kind}{n}" for n in range(40)) + end for kind in "abcd" for end in ("", " more")]
    weight = np.ones(near_copies.BUCKETS, np.float32)
    table = spark.createDataFrame([(f"k{n:02}", text) for n, text in enumerate(texts)], "key string, text string")
    open_ = table.selectExpr("1L as band", "key", "60L as size")
    links = near_copies._links_within(open_, table, spark.sparkContext.broadcast(weight)).collect()
    shingles, weights, first = near_copies.weighted_shingles(pa.array(texts), weight)
    parts = [(shingles[a:b], weights[a:b]) for a, b in zip(first, first[1:])]
    expected = {
        (f"k{i:02}", f"k{j:02}")
        for i in range(len(texts))
        for j in range(i)
        if near_copies.similarity(parts[i], parts[j]) >= near_copies.SIMILARITY
    }
    assert expected
    assert {(max(r.a, r.b), min(r.a, r.b)) for r in links} == expected
    assert len(links) == len(expected)


def test_slices_count_both_texts_of_a_row():
    """A long text beside short ones is cut off too, unless it is the same one again."""
    short, long = ["ab"] * 6, ["x" * SLICE_BYTES, "y" * SLICE_BYTES]
    for beside, sizes in ((long * 3, [1] * 6), (long[:1] * 6, [6])):
        batch = pa.RecordBatch.from_arrays([pa.array(short), pa.array(beside)], ["text", "source"])
        assert max(len(s) for s in slices(iter([batch]), "text", "source")) <= max(sizes)
        assert sum(len(s) for s in slices(iter([batch]), "text", "source")) == 6


def test_connecting_links_give_the_same_classes(spark):
    """Many items all linked, a chain, a pair given twice and an item linked with itself."""
    many = [(f"m{i}", f"m{j}") for i in range(40) for j in range(i)]
    chain = [(f"c{i}", f"c{i + 1}") for i in range(30)]
    links = spark.createDataFrame([*many, *chain, ("x", "y"), ("y", "x"), ("z", "z")], "a string, b string").repartition(3)
    fewer = connecting_links(links)
    assert fewer.count() <= 3 * (39 + 30 + 1)
    classes = {(r["item"], r["label"]) for r in linked_classes(fewer).collect()}
    assert classes == {(f"m{i}", "m0") for i in range(40)} | {(f"c{i}", "c0") for i in range(31)} | {("x", "x"), ("y", "x")}
    assert connecting_links(links.limit(0)).count() == 0
