"""Shards, toxicity, URLs, paragraph trees, licences, languages and leaks on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from barwatch.llm import languages, leaks, licenses, paragraph_trees, shards, toxicity
from barwatch.llm.queries import URL_RULES
from barwatch.llm.url_templates import Rule, has_prose, judge

LONG = "alpha beta gamma delta. " * 5000


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows: nulls, empty, wordless, repeated and very long texts, and columns whose names clash."""
    texts = [(1, "One two. Three four.\nFive"), (2, None), (3, ""), (4, "?!"), (5, LONG), (5, LONG), (None, "no id"), (6, "é")]
    rows = [(i, t, None, 1, "x", dt.date(2025, 1, 1)) for i, t in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score int, key string, bucket date")


def test_shards_are_even_and_slots_gapless(spark, docs):
    rows = [(k, f"text {k % 700} " * (k % 23)) for k in range(2000)] + [(k, "copy " * 40) for k in range(3000, 4000)]
    many = spark.createDataFrame(rows, "doc_id long, text string")
    got = shards.deal(many, 8).groupBy("shard").agg(
        F.sum("size").alias("bytes"), F.collect_list("slot").alias("slots")
    ).collect()
    assert len(got) == 8 and all(sorted(r["slots"]) == list(range(len(r["slots"]))) for r in got)
    assert max(r["bytes"] for r in got) < 1.02 * min(r["bytes"] for r in got)
    assert shards.deal(docs, 3).count() == docs.count()
    assert shards.deal(docs.limit(0), 3).count() == 0


def test_best_fit_takes_the_tightest_bin():
    assert shards.best_fit_decreasing([7, 5, 4, 3, 3, 2], 10) == [0, 1, 1, 0, 2, 2]
    assert shards.best_fit_decreasing([], 10) == []


def test_languages_and_mixtures(spark, docs):
    english, german = "the cat and the dog are in the house with them ", "der hund und die katze sind in dem haus bei ihnen "
    rows = [(k, (english, german)[k % 2] * (1 + k % 5), ("en", "de")[k % 2]) for k in range(40)]
    model = languages.learn(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = spark.createDataFrame(
        [(1, "the dog and the cat"), (2, "die katze und der hund"), (3, english * 6 + german * 4), (4, "12 !"), (5, None)],
        "doc_id long, text string",
    )
    got = {r["doc_id"]: r["p"] for r in asked.select("doc_id", languages.predictor(model, asked).alias("p")).collect()}
    assert [got[k]["lang"] for k in range(1, 6)] == ["en", "de", "en", "und", "und"]
    assert 0.5 < got[3]["share"] < 0.7
    assert languages.in_one_language(asked, model).count() == 3
    nothing = languages.learn(docs)
    assert {r[0] for r in docs.select(languages.predictor(nothing, docs)["lang"]).collect()} == {"und"}


def test_toxic_sentences_are_located(spark, docs):
    clean = "the day was long. we went home. it rained a lot."
    rows = [(clean + (" you zork fool." if k % 4 == 0 else f" fine {k}."), int(k % 4 == 0)) for k in range(400)]
    model = toxicity.learn(spark.createDataFrame(rows, "text string, toxic int"))
    asked = spark.createDataFrame([(1, clean), (2, "It rained. A zork fool! We went."), (3, None), (4, "")], "doc_id long, text string")
    got = {r["doc_id"]: r["s"] for r in asked.select("doc_id", toxicity.score(asked, model).alias("s")).collect()}
    assert got[1] < 0.3 <= got[2] and got[3] == got[4] == 0
    spots = toxicity.toxic_sentences(asked, model).collect()
    assert [(r["doc_id"], r["first_byte"], r["last_byte"]) for r in spots] == [(2, 11, 22)]
    assert docs.select(toxicity.score(docs, toxicity.learn(docs.limit(0).withColumn("toxic", F.lit(1))))).count() == 8


def test_late_sentences_of_long_texts_are_learned(spark):
    """Made-up texts whose offending sentence stands behind many clean ones."""
    clean = "the day was long. we went home. it rained a lot. " * 1500
    rows = [(clean + (" you zork fool." if k % 4 == 0 else f" fine {k}."), int(k % 4 == 0)) for k in range(80)]
    model = toxicity.learn(spark.createDataFrame(rows, "text string, toxic int"))
    asked = spark.createDataFrame([(1, "It rained. We went home."), (2, "A zork fool!")], "doc_id long, text string")
    got = {r["doc_id"]: r["s"] for r in asked.select("doc_id", toxicity.score(asked, model).alias("s")).collect()}
    assert got[1] < 0.3 <= got[2]


def test_urls_follow_rules_then_templates(spark):
    urls = {
        "http://A.example.COM/en/1?x": ("a.example.com", "/en/1", "example.com/en/", "block"),
        "https://www.example.com/en/1": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://b.com": ("b.com", "", None, "allow"),
        "b.com/x": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(k, u, "x") for k, u in enumerate(urls)]
    rows += [(100 + k, f"http://bad.net/{'es' if k % 2 else 'fr'}/{k}", "x") for k in range(60)]
    rows += [(200 + k, f"http://fine{k}.com/a/{k}", "x") for k in range(60)] + [(300, "http://bad.net/de/7", "x")]  # no label
    got = {r["page_id"]: r for r in judge(spark.createDataFrame(rows, "page_id long, url string, purity string"), URL_RULES).collect()}
    assert len(got) == len(rows)
    assert [tuple(got[k][c] for c in ("host", "path", "rule", "verdict")) for k in range(5)] == list(urls.values())
    assert got[300]["rule"] is None and got[300]["verdict"] == "allow"
    assert {got[k]["verdict"] for k in range(100, 160)} == {"block"}


def test_urls_share_the_verdict_of_their_template(spark):
    rows = [(k, f"http://shop.org/p1{k}/x") for k in range(60)] + [(100, "http://shop.org/p2/x"), (101, "http://shop.org/about/x")]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    got = {r["page_id"]: r["verdict"] for r in judge(pages, [Rule.of("block", "shop.org/p1")]).collect()}
    assert got[100] == "block" and got[101] == "allow"


def test_pages_with_hidden_content_are_judged_by_their_template(spark):
    prose = "<nav>a b c</nav><p>" + "it rained all day " * 10 + "</p>"
    rows = []
    for k in range(240):
        author, title = f"author{'abcdefghij'[k % 10]}{'klmnop'[k // 10 % 6]}", "tuv"[k // 2 % 3]
        kind, html = ("tags", "<p>none</p>") if k % 2 else ("posts", prose)
        rows.append((k, f"http://blog.org/{kind}/{author}/{title}", html if k % 5 else None, kind == "posts"))
    rows += [(500, "http://alone.org/x", None, True), (501, "http://deep.org" + "/y" * 50, prose, True), (502, None, None, True)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, good boolean")
    got = {r["page_id"]: r for r in judge(pages, URL_RULES, has_prose(F.col("html"))).collect()}
    assert len(got) == len(rows)
    assert all((got[k]["verdict"] == "allow") == good for k, _, _, good in rows)
    # All authors are one branch: every page of a kind and title has the same purity.
    assert len({got[k]["purity"] for k in range(1, 240, 6)}) == 1
    assert judge(pages.limit(0), URL_RULES).count() == 0


def test_one_good_page_beside_blocked_branches_stays(spark):
    rows = [(k, f"http://bad.net/{'es' if k % 2 else 'fr'}/{k}", "") for k in range(60)] + [(99, "http://bad.net/de/7", "w " * 50)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: r["verdict"] for r in judge(pages, URL_RULES, has_prose(F.col("html"))).collect()}
    assert got.pop(99) == "allow" and set(got.values()) == {"block"}


def test_paragraph_trees_follow_ids(docs):
    rows = {r["doc_id"]: r for r in paragraph_trees.edited_by_next(docs.filter("doc_id < 5")).collect()}
    assert set(rows) == {1, 2, 3, 4} and rows[2]["fingerprint"] == rows[3]["fingerprint"] != rows[4]["fingerprint"]
    edited = "One two. Three four.\nFive"[:17] + "?!"  # the first follows the last
    assert rows[1]["edited_fingerprint"] == paragraph_trees.fingerprint(edited) and rows[1]["near_edited"] > 0
    assert paragraph_trees.edited_by_next(docs).count() == docs.count()
    assert paragraph_trees.edited_by_next(docs.limit(0)).count() == 0
    a, b = (paragraph_trees.fingerprint(t) for t in ("a.\nb.\nc.", "a.\nx.\nc."))
    assert paragraph_trees.changed_sections(a, b) == [1] and paragraph_trees.changed_sections(a, a) == []


def test_licences(spark, docs):
    texts = ["Under the MIT License, not the mit license; under\nthe mit license", "Licensed under the Apache License, Version 2.0.", "apache version", None,
             "This work is licensed under the GNU General Public License, version 3."]
    asked = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [tuple(r)[2:7] for r in licenses.scan(asked).orderBy("doc_id").collect()]
    assert got == [(2, 0, 8, "mit", "mit"), (1, 3, 3, "apache-2", "apache-2"), (0, None, None, "", ""),
                   (0, None, None, "", ""), (0, None, None, "", "gpl-3")]
    assert licenses.scan(docs).count() == docs.count() and licenses.scan(docs.limit(0)).count() == 0


def test_neighbouring_notices_are_all_found(spark):
    """A long notice beside a short one does not hide it."""
    gpl = "This work is licensed under the GNU General Public License, version 3."
    others = {n[0]: n[1] for n in licenses.NOTICES if n[0] in ("mit", "bsd-3")}
    filler = [(k, " ".join(f"word{k * n % 97}" for n in range(60)) + " the work is under this license") for k in range(10, 300)]
    asked = spark.createDataFrame([*enumerate(f"{gpl} {o}" for o in others.values()), *filler], "doc_id long, text string")
    got = {r["doc_id"]: r["labels"] for r in licenses.scan(asked).filter("doc_id < 10").collect()}
    assert got == {k: ",".join(sorted(["gpl-3", label])) for k, label in enumerate(others)}


def test_leaks(spark, docs):
    item = "which river runs through the old town of velden before it meets the northern sea the answer is marn"
    filler = " ".join(f"word{k}" for k in range(150))
    texts = [(1, f"{filler} {item} {filler}"), (2, filler), (3, None), (4, "")]
    asked = spark.createDataFrame(texts, "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, ""), (None, item)], "item_id long, text string")
    assert [(r["doc_id"], r["item_id"]) for r in leaks.leaked_items(asked, benchmark).collect()] == [(1, 7)]
    assert sorted(r["doc_id"] for r in leaks.without_leaks(asked, benchmark).collect()) == [2, 3, 4]
    assert leaks.leaked_items(docs, benchmark.limit(0)).count() == 0
    assert leaks.leaked_items(docs, benchmark).count() == 0


def test_leak_tables_are_as_large_as_the_benchmark(spark):
    docs = spark.createDataFrame([(k, f"word{k} and more") for k in range(500)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, "what lies under the bridge")], "item_id long, text string")
    (items,) = leaks._passes(docs, benchmark)
    assert len(items.basis) == 6  # its five words, and one row for all others
    assert leaks.leaked_items(docs, spark.createDataFrame([(8, "...")], benchmark.schema)).count() == 0


def test_no_item_of_a_large_benchmark_is_lost(spark):
    """Made-up items, far more than the latent space has directions, each planted word for word."""
    pick = random.Random(4)
    vocabulary = [f"word{k}" for k in range(3000)]
    items = [(k, " ".join(pick.choices(vocabulary, k=pick.randint(15, 59)))) for k in range(2000)]
    texts = [(k, " ".join([*pick.choices(vocabulary, k=90), item, *pick.choices(vocabulary, k=90)])) for k, item in items]
    docs, benchmark = spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in leaks.leaked_items(docs, benchmark).collect()}
    assert found == {(k, k) for k, _ in items}


def test_tables_of_a_small_benchmark_are_small(spark):
    passages = spark.createDataFrame([("one two three four",), ("three four five",), ("...",)], "text string")
    row_of = leaks._terms_in(passages)
    weights = np.ones(leaks.BUCKETS, np.float32)
    tracemalloc.start()
    basis = leaks.latent_basis(passages, weights, row_of)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert basis.shape == (6, 2)
    assert most < 8 << 20
    assert np.allclose(basis.T @ basis, np.eye(2), atol=1e-5)
