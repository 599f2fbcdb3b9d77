"""Repeated lines, collocations and whitened embeddings against plain loops. All rows are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from barwatch.llm import collocations, eigenpairs, repeated_lines, whitening
from barwatch.llm.tries import trie_of

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


# ---- lines --------------------------------------------------------------------------


def key_of(line: str) -> str:
    return line.strip(" \t\n\v\f\r").translate(LOWER)


def without(rows: list[tuple], least: int, keep_first: bool) -> list[tuple]:
    documents, first = Counter(), {}
    lines = [(i, (text or "").split("\n")) for i, text, *_ in rows]
    for i, of_text in lines:
        documents.update({key_of(line) for line in of_text})
    for i, of_text in sorted((x for x in lines if x[0] is not None), key=lambda x: x[0]):
        for at, line in enumerate(of_text):
            first.setdefault(key_of(line), (i, at))
    out = []
    for i, of_text in lines:
        kept = [
            line for at, line in enumerate(of_text)
            if not key_of(line) or documents[key_of(line)] < least or (keep_first and first[key_of(line)] == (i, at))
        ]
        out.append((i, "\n".join(kept), len(of_text), len(of_text) - len(kept)))
    return sorted(out, key=repr)


@pytest.fixture(scope="module")
def pages(spark):
    pick = random.Random(3)
    common = ["Home | About", "  home | about\t", "Été", "été", "", " ", "-", "All rights reserved."]
    texts = ["\n".join(pick.choice(common) if pick.random() < 0.5 else f"line {pick.random()}" for _ in range(pick.randrange(9))) for _ in range(120)]
    texts += [None, "", "\n", "\n\n", "one\r\ntwo", "x\n" * 40_000 + "end", "- "]
    rows = [(k, text, "clash", k) for k, text in enumerate(texts)]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, key string, line int").repartition(5)


@pytest.mark.parametrize("least, keep_first", [(2, True), (10, False), (30, False)])
def test_lines_go_as_in_a_plain_loop(pages, least, keep_first):
    rows, docs = pages
    got = repeated_lines.without_repeated_lines(docs, least, keep_first).collect()
    assert sorted(map(tuple, got), key=repr) == without(rows, least, keep_first)


def test_lines_survive_a_crowded_filter(pages):
    """With hardly any room in the filters, every line is suspected and none is lost."""
    rows, docs = pages
    got = repeated_lines.without_repeated_lines(docs, 10, False, filter_words=2).collect()
    assert sorted(map(tuple, got), key=repr) == without(rows, 10, False)


def test_lines_of_repeated_rows_and_missing_ids(spark, pages):
    rows = [(7, "a\nb")] * 2 + [(7, "a\nc"), (None, "a\nd"), (None, "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((tuple(r)[:2] for r in repeated_lines.without_repeated_lines(docs, 3, False).collect()), key=repr)
    assert got == [(7, "b"), (7, "b"), (7, "c"), (None, "d"), (None, "e")]
    assert repeated_lines.without_repeated_lines(docs.limit(0)).count() == 0


# ---- phrases ------------------------------------------------------------------------


def phrases(rows: list[tuple], least: int, top: int) -> list[tuple]:
    words, found = Counter(), defaultdict(Counter)
    for text, lang, *_ in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            run = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(run)
            found[lang].update(tuple(run[i : i + k]) for k in range(1, 5) for i in range(len(run) - k + 1))
    out = []
    for lang, count in found.items():
        known = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inner = {p[i : i + k] for p, a in known.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * a >= 80 * known[p[i : i + k]]}
        ranked = []
        for p in known.keys() - inner:
            score, cut = min((2_000_000 * known[p] // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -known[p], " ".join(p).encode(), count[p[:cut]], count[p[cut:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, rank, p.decode(), -a, left, right, words[lang], -score))
    return sorted(out)


def test_phrases_equal_a_plain_loop(spark):
    pick = random.Random(8)
    common = ["New", "York", "city", "of", "the", "Été", "a-b", "\x00", "und"]
    rows = []
    for k in range(300):
        run = [pick.choice(common) if pick.random() < 0.8 else f"w{pick.randrange(500)}" for _ in range(pick.randrange(40))]
        text = "".join(w + pick.choice([" ", " ", " ", "\t ", ", ", "\n"]) for w in run)
        rows.append((text, pick.choice(["en", "de", None, "und"]), "clash", k))
    rows += [(None, "en", "x", 1), ("", "en", "x", 2), ("one two " * 30_000, "en", "x", 3), (rows[0])]
    docs = spark.createDataFrame(rows, "text string, lang string, phrase string, n long").repartition(4)
    for least, top in ((5, 2000), (30, 7)):
        got = collocations.collocations(docs, least, top).collect()
        assert got and sorted(map(tuple, got)) == phrases(rows, least, top)
    assert collocations.collocations(docs.limit(0)).count() == 0
    assert collocations.collocations(docs, 10**6).count() == 0


def test_phrases_are_not_collected(spark, monkeypatch):
    """With 8 words there are 64 pairs but 4,600 longer phrases: these stay distributed."""
    pick, collected = random.Random(2), []
    docs = spark.createDataFrame([(" ".join(pick.choices("abcdefgh", k=500)), "en") for _ in range(60)], "text string, lang string")
    collect = type(docs).toArrow

    def counted(df):
        table = collect(df)
        collected.append(table.num_rows)
        return table

    monkeypatch.setattr(type(docs), "toArrow", counted)
    assert collocations.collocations(docs, 2).count() == 2000
    assert max(collected) <= 64


def test_a_trie_knows_its_sequences_and_no_others():
    pick = np.random.default_rng(1)
    pairs = np.unique(np.minimum(pick.pareto(0.6, (4000, 2)).astype(int) + 1, 900), axis=0)
    threes = np.unique(np.column_stack([pairs[pick.integers(0, len(pairs), 900)], pick.integers(1, 900, 900)]), axis=0)
    sequences = np.vstack([np.pad(pairs, ((0, 0), (0, 1))), threes])
    trie = trie_of(sequences, 900)
    states = trie.walk(sequences)
    assert states.min() > 900 and len(np.unique(states)) == len(sequences)
    asked = pick.integers(0, 901, (50_000, 2))
    known = set(map(tuple, pairs.tolist()))
    assert [s > 0 for s in trie.step(asked[:, 0], asked[:, 1])] == [tuple(x) in known for x in asked.tolist()]


# ---- whitening ----------------------------------------------------------------------


def test_whitening_equals_a_full_decomposition(spark):
    pick = np.random.default_rng(4)
    vectors = pick.normal(size=(400, 12)) @ np.diag(np.linspace(3, 0.2, 12)) @ pick.normal(size=(12, 12))
    vectors[:, 5] = 1.5  # a constant dimension
    odd = [None, [], [None] * 12, [float("nan")] * 12, [*[0.0] * 11, float("inf")], [1.0, 2.0]]
    rows = [(k, v.tolist(), "x") for k, v in enumerate(vectors)] + [(1000 + k, vectors[0].tolist(), "x") for k in range(300)]
    rows += [(2000 + k, v, "x") for k, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, whitened string").repartition(5)
    got = whitening.whitened(table, 8).toPandas()
    assert len(got) == 700 * 8 and set(got["n"]) == {400}
    x = np.floor(64 * vectors).astype(np.int64) + 1_000_000
    centred = x - x.sum(axis=0) / 400
    values, directions = np.linalg.eigh(centred.T @ centred / 400)
    want = centred @ directions[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    found = got[got["vec_id"] < 1000].pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.allclose(found * np.sign((found * want).sum(axis=0)), want, atol=1e-8)
    exact = [sum((400 * int(a) - int(b)) ** 2 for a, b in zip(row, x.sum(axis=0))) for row in x]
    assert got[(got["vec_id"] < 1000) & (got["component"] == 1)].sort_values("vec_id")["deviation"].tolist() == exact
    shares = got[got["vec_id"] == 0].sort_values("component")["explained"].to_numpy()
    assert np.allclose(shares, values[::-1][:8] / values.sum()) and got["identity_error"].max() < 1e-12


def test_whitening_passes_need_few_tasks(spark):
    """Hundreds of shuffle partitions do not make as many tasks of every pass over little data."""
    rows = [(k, [float(k % 7), float(k % 11), k / 5]) for k in range(500)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(9)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        blocks = whitening._distinct_blocks(table)
        assert blocks.rdd.getNumPartitions() == 1 and blocks.toPandas()["vectors"].sum() == 500
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_whitening_of_few_vectors(spark):
    rows = [(1, [1.0, 2.0, 0.0]), (2, [1.0, 2.0, 0.0]), (3, [4.0, 2.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {r["vec_id"]: (r["n"], abs(r["whitened"]), r["explained"]) for r in whitening.whitened(table).collect()}
    assert got == {k: (2, pytest.approx(1.0), pytest.approx(1.0)) for k in (1, 2, 3)}  # they vary in one direction
    assert whitening.whitened(table.limit(1)).count() == 0 and whitening.whitened(table.limit(0)).count() == 0


@pytest.mark.parametrize("values", [1 / np.arange(1, 201), np.linspace(1, 0.5, 150), [5, 3, 3, 3, 1, 0, 0, 0]])
def test_leading_pairs(values):
    values = np.array(values, float)
    turn = np.linalg.qr(np.random.default_rng(2).normal(size=(len(values),) * 2))[0]
    matrix = turn * values @ turn.T
    found = eigenpairs.leading(lambda x: matrix @ x, len(values), 6)
    assert np.allclose(found.values, values[:6], atol=1e-13)
    assert np.allclose(matrix @ found.vectors, found.vectors * found.values, atol=1e-12)
    assert np.allclose(found.vectors.T @ found.vectors, np.eye(6), atol=1e-12)
