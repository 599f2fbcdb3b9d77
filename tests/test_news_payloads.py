"""News responses in both shapes become article rows; other shapes hold none."""

from __future__ import annotations

import datetime as dt
import json

from barwatch.sources.news_payloads import articles_from_responses

T = dt.datetime(2026, 1, 9, 12)


def test_list_and_items_shapes(spark):
    art = {"title": "A", "text": "body", "url": "http://a", "publishedDate": "2026-01-09 10:00:00", "site": "Wire"}
    rows = [
        (1, "AAA", T, json.dumps([art, dict(art, title="B")])),
        (2, "BBB", T, json.dumps({"items": [art]})),
        (3, "CCC", T, None),
        (4, "DDD", T, json.dumps("not a list")),
        (5, "EEE", T, json.dumps({"items": []})),
        (6, "FFF", T, json.dumps([art])[:-3]),
    ]
    df = spark.createDataFrame(rows, "fetch_id long, symbol string, fetched_at timestamp, body string")
    got = articles_from_responses(df).orderBy("fetch_id", "pos").collect()
    assert [(r["symbol"], r["pos"], r["title"]) for r in got] == [("AAA", 0, "A"), ("AAA", 1, "B"), ("BBB", 0, "A")]
    assert got[0]["published_at"] is None and got[0]["site"] == "Wire"


def test_every_article_of_a_response_is_read(spark):
    body = json.dumps([{"title": str(i)} for i in range(70)])
    df = spark.createDataFrame([(1, "AAA", T, body)], "fetch_id long, symbol string, fetched_at timestamp, body string")
    assert articles_from_responses(df).count() == 70
