"""The backfill's news choice: the latest fetch made by the end of each UTC day."""

from __future__ import annotations

import datetime as dt

from barwatch.plans.briefs import fetch_as_of_day
from barwatch.sources import schemas


def test_latest_fetch_by_end_of_day(spark):
    fetches = [
        (1, dt.datetime(2026, 1, 8, 23, 59, 59)),
        (2, dt.datetime(2026, 1, 9, 0, 0, 0)),
        (3, dt.datetime(2026, 1, 9, 12, 0, 0)),
        (4, dt.datetime(2026, 1, 9, 12, 0, 0)),
        (5, dt.datetime(2026, 1, 10, 0, 0, 0)),
    ]
    news = spark.createDataFrame(
        [(fid, "AAA", ts, 0, "t", None, None, None, None, None, None, None) for fid, ts in fetches],
        schemas.NEWS_ARTICLES,
    )
    keys = spark.createDataFrame(
        [("AAA", dt.date(2026, 1, 7)), ("AAA", dt.date(2026, 1, 8)), ("AAA", dt.date(2026, 1, 9)),
         ("AAA", dt.date(2026, 1, 10)), ("BBB", dt.date(2026, 1, 9))],
        "symbol string, run_date date",
    )
    got = {(r["symbol"], r["run_date"]): r["fetch_id"] for r in fetch_as_of_day(news, keys).collect()}
    assert got == {
        ("AAA", dt.date(2026, 1, 8)): 1,
        ("AAA", dt.date(2026, 1, 9)): 4,
        ("AAA", dt.date(2026, 1, 10)): 5,
    }
