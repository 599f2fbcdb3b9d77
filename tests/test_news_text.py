"""Sentiment, headlines, time parsing, number formats, snippets and briefs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barwatch.functions import text, timeparse
from barwatch.operators import news
from barwatch.sources import schemas

# A made-up phrase list for the tests.
TERMS = [("upgraded", 1), ("upgrade", 1), ("strong", 1), ("downgraded", -1), ("downgrade", -1), ("weak", -1)]

FETCHED = dt.datetime(2026, 1, 9, 12, 0)


def _articles(spark, rows, fetch_id=1, symbol="AAA", fetched=FETCHED):
    """Rows of (pos, title, text, url, publishedDate, published_at, site, source)."""
    data = [(fetch_id, symbol, fetched, *r, None) for r in rows]
    return spark.createDataFrame(data, schemas.NEWS_ARTICLES)


def test_sentiment_counts_each_phrase_once(spark):
    df = _articles(spark, [(i, t, None, None, None, None, None, None) for i, t in
                           enumerate(["Upgraded", "downgraded", "strong strong", "strong but weak", ""])])
    got = [r["sentiment"] for r in news.with_sentiment(df, TERMS).orderBy("pos").collect()]
    assert got == [2, -2, 1, 0, 0]


def test_headlines_cut_then_drop_empty_titles(spark):
    df = _articles(spark, [
        (0, "", None, None, "2026-01-09 10:00:00", None, None, None),
        (1, "Second.", None, None, "2026-01-09 09:00:00", None, None, None),
        (2, "Third — ", None, None, "2026-01-08T09:00:00Z", None, None, None),
        (3, "Undated", None, None, "recently", None, None, None),
    ])
    scored = news.with_sentiment(df, TERMS)
    heads = news.notable_headlines(scored).orderBy("position").collect()
    assert [(r["position"], r["title"]) for r in heads] == [(2, "Second."), (3, "Third — ")]
    themes = news.headline_themes(news.notable_headlines(scored)).first()["themes"]
    assert themes == "Second; Third"


def test_latest_fetch_takes_newest_and_caps(spark):
    old = _articles(spark, [(0, "old", None, None, None, None, None, None)], fetch_id=1)
    new = _articles(spark, [(i, f"n{i}", None, None, None, None, None, None) for i in range(60)],
                    fetch_id=2, fetched=FETCHED + dt.timedelta(hours=1))
    rows = news.latest_fetch(old.unionByName(new).unionByName(new)).collect()
    assert len(rows) == 50 and {r["fetch_id"] for r in rows} == {2}


def test_news_sentence_forms(spark):
    df = _articles(spark, [(0, "Strong quarter.", "", None, "2026-01-09", None, None, None)])
    s = news.news_summary(df, TERMS).first()["news_sentence"]
    assert s == ("News flow over the last few days was **positive** (1 positive, 0 negative, "
                 "0 neutral headline). Notable themes include: Strong quarter.")
    members = spark.createDataFrame([("AAA",), ("ZZZ",)], "symbol string")
    out = {r["symbol"]: r["news_sentence"] for r in
           news.member_news_sentences(members, news.news_summary(df, TERMS)).collect()}
    assert out["ZZZ"] == news.NO_NEWS_SENTENCE


@pytest.mark.parametrize(
    "raw, expected",
    [("2024-03-05 14:03:00", dt.datetime(2024, 3, 5, 14, 3)),
     ("2024-03-05T14:03:00.000Z", dt.datetime(2024, 3, 5, 14, 3)),
     ("2024-03-05T16:03:00+02:00", dt.datetime(2024, 3, 5, 14, 3)),
     ("2024-03-05", dt.datetime(2024, 3, 5)),
     ("Tue, 05 Mar 2024 14:03:00 GMT", dt.datetime(2024, 3, 5, 14, 3)),
     ("recently", None), ("", None), (None, None), ("2024-02-30 10:00:00", None)],
)
def test_publication_time(spark, raw, expected):
    df = spark.createDataFrame([(raw,)], "t string")
    got = df.select(timeparse.parse_publication_time(F.col("t")).alias("ts")).first()["ts"]
    assert got == expected


@pytest.mark.parametrize(
    "value, digits, expected",
    [(0.125, 2, "0.13"), (2.675, 2, "2.68"), (-0.001, 2, "-0.00"), (None, 2, "n/a"), (1.25, 1, "1.3")],
)
def test_fixed_decimals(spark, value, digits, expected):
    df = spark.createDataFrame([(value,)], "x double")
    assert df.select(text.fixed_decimals(F.col("x"), digits).alias("s")).first()["s"] == expected


def test_signed_percent(spark):
    df = spark.createDataFrame([(0.006,), (-0.00001,), (None,)], "x double")
    got = [r["s"] for r in df.select(text.signed_percent(F.col("x")).alias("s")).collect()]
    assert got == ["+0.60%", "-0.00%", "n/a"]
