"""Jobs over a market of three symbols and four days, small enough to derive every row by hand.

AAA closes at 10, 9, 12 and 8 on constant volume. BBB stands still at 5 and trades five times
its volume on the last day. OLD left the index; whatever it does must not appear in a screen.
"""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest
from builders import bars

from barwatch.plans import analysis, briefs, news, prices, refresh, screens, signals, studies
from barwatch.settings import Settings
from barwatch.sources import schemas, tables
from barwatch.storage import read_current, store_version, table_location, versions

D = [dt.date(2025, 1, 6) + dt.timedelta(days=i) for i in range(4)]
LONG_AGO = D[3] - dt.timedelta(days=400)
SMA_AAA = 9.75
Z_AAA = (8 - 31 / 3) / math.sqrt(14 / 9)
SCORE_AAA = 0.5 * abs(Z_AAA) + 0.3 + 0.2
LAST_DAY = Settings(run_date=D[2])


def bar(symbol, day, close, volume=1000):
    return (symbol, day, close, close + 1, close - 1, close, volume)


def response(symbol, body, at=9):
    return (symbol, "2025-01-10", dt.datetime(2025, 1, 10, 6), dt.datetime(2025, 1, 10, at), 200, json.dumps(body))


def article(fetch, symbol, fetched_at, title, published):
    return (fetch, symbol, fetched_at, 0, title, "", None, published, None, "Wire", None, None)


@pytest.fixture(scope="module")
def market(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("market"))
    members = [("AAA", "A Co", "Tech"), ("BBB", "B Co", "Food")]
    universe = [(*m, None, None, None, None, None, "2025-01-10") for m in members]
    universe += [("AAA", "A Co", "Tech", *[None] * 5, "2024-12-01"), ("OLD", "Old Co", "Tech", *[None] * 5, "2024-12-01")]
    rows = [bar("AAA", d, c) for d, c in zip(D, [10, 9, 12, 8])]
    rows += [bar("BBB", LONG_AGO, 5)] + [bar("BBB", d, 5, v) for d, v in zip(D, [1000, 1000, 1000, 5000])]
    rows += [bar("OLD", d, c, v) for d, c, v in zip(D, [10, 10, 11, 99], [10, 10, 10, 9999])]
    rows += rows[:1]  # one bar landed twice
    fetched = {
        "AAA": article(1, "AAA", dt.datetime(2025, 1, 9, 8), "Known only a day later", "2025-01-08"),
        "BBB": article(2, "BBB", dt.datetime(2025, 1, 9, 23), "Deal beats hopes.", "2025-01-09"),
        "late": article(3, "BBB", dt.datetime(2025, 1, 10, 1), "Too late to be known", "2025-01-09"),
    }
    found = {
        "universe_snapshots": spark.createDataFrame(universe, schemas.UNIVERSE_SNAPSHOTS),
        "price_bars": bars(spark, rows),
        "news_articles": spark.createDataFrame(list(fetched.values()), schemas.NEWS_ARTICLES),
        "sentiment_lexicon": spark.createDataFrame([("beats", 1)], schemas.SENTIMENT_LEXICON),
        "price_payloads": spark.createDataFrame(
            [response("AAA", [{"date": "2025-01-09", "open": 1, "high": 2, "low": 1, "close": 2, "volume": 7}]),
             response("BBB", "no list"), response("OLD", [{"date": "2025-01-09", "close": 2}])],
            schemas.PRICE_PAYLOADS,
        ),
    }
    for name, df in found.items():
        df.write.parquet(tables.table_path(folder, name))
    return folder


@pytest.fixture()
def store(spark, scratch_dir):
    spark.conf.set("barwatch.store.dir", scratch_dir)
    yield scratch_dir
    spark.conf.unset("barwatch.store.dir")


def rows_of(df, *columns):
    return sorted(tuple(r[c] for c in columns) for r in df.collect())


def test_breadth(spark, market):
    got = {r["run_date"]: r.asDict() for r in screens.market_breadth(spark, market).collect()}
    assert set(got) == {LONG_AGO, *D}
    names = ["n_symbols", "n_52w_high", "n_52w_low", "n_cross_up", "n_cross_down", "n_large_move", "n_high_rvol"]
    assert [tuple(got[d][n] for n in names) for d in D] == [
        (2, 1, 1, 0, 0, 0, 0), (2, 1, 2, 0, 0, 0, 0), (2, 2, 1, 1, 0, 1, 0), (2, 1, 2, 0, 1, 0, 1)
    ]
    assert [got[d]["mean_score"] for d in D] == pytest.approx([0.15, 0.3, 1.5, (SCORE_AAA + 2.1) / 2])


def test_crosses_and_events(spark, market):
    crosses = rows_of(screens.cross_events(spark, market), "symbol", "run_date", "direction", "close_d1", "sma_200")
    assert crosses == [("AAA", D[2], "up", 12.0, pytest.approx(31 / 3)), ("AAA", D[3], "down", 8.0, SMA_AAA)]
    events = rows_of(screens.event_days(spark, market), "symbol", "run_date", "event_flag_count", "interestingness_score")
    assert events == [
        ("AAA", D[2], 2, pytest.approx(2.7)), ("AAA", D[3], 1, pytest.approx(SCORE_AAA)), ("BBB", D[3], 3, pytest.approx(2.1))
    ]


def test_screens_of_all_dates(spark, market):
    top = rows_of(screens.screen_backfill_top(spark, market), "run_date", "rank", "symbol")
    # BBB leads on the first day, where AAA has no past; on the second day both score 0.3.
    assert top == [(LONG_AGO, 1, "BBB")] + [
        (d, i + 1, s) for d, order in zip(D, ["BA", "AB", "AB", "BA"]) for i, s in enumerate(x * 3 for x in order)
    ]
    assert rows_of(screens.daily_screen_all_dates(spark, market), "run_date", "rank", "symbol") == [
        (D[2], 1, "AAA"), (D[3], 1, "BBB")
    ]


def test_scan_and_histories_of_the_latest_day(spark, market):
    assert rows_of(screens.scan_top10(spark, market), "rank", "symbol") == [(1, "BBB"), (2, "AAA")]
    # The bar of 400 days ago lies outside the year.
    assert rows_of(screens.screened_histories(spark, market), "symbol", "date", "close", "volume") == [
        ("BBB", d, 5.0, v) for d, v in zip(D, [1000, 1000, 1000, 5000])
    ]


MOVE_AAA = (
    "On **2025-01-08**, **AAA** moved **+33.33% (5.00σ)** on **1.0×** its 60-day median volume and reached a new "
    "52-week high; crossed up through its 200-day moving average.\n\n"
)
CONTEXT_AAA = (
    "\n\n**Key technical context:**\n- Reached a new 52-week high\n- Crossed up through its 200-day moving average"
)


def test_backfilled_briefs_know_only_the_news_of_their_day(spark, market):
    got = {(r["run_date"], r["symbol"]): r["brief"] for r in briefs.briefs_backfill(spark, market).collect()}
    assert got == {
        (D[2], "AAA"): MOVE_AAA + "No recent headlines were available in the last few days." + CONTEXT_AAA,
        (D[3], "BBB"): (
            "On **2025-01-09**, **BBB** moved **+0.00% (n/aσ)** on **5.0×** its 60-day median volume and reached a "
            "new 52-week high; hit a new 52-week low.\n\nNews flow over the last few days was **positive** (1 positive, "
            "0 negative, 0 neutral headline). Notable themes include: Deal beats hopes.\n\n**Key technical context:**\n"
            "- Reached a new 52-week high\n- Hit a new 52-week low"
        ),
    }


def test_every_landing_is_kept(spark, market):
    got = rows_of(refresh.bronze_prices_all_days(spark, market), "symbol", "date", "ingestion_date", "close")
    landed = [r for r in got if r[2] == dt.date(2025, 1, 10) and r[3] == 2.0]
    assert landed == [("AAA", D[3], dt.date(2025, 1, 10), 2.0)]  # BBB's response is no list, OLD is no member
    assert len(got) == 15 and got.count(("AAA", D[0], dt.date(2025, 1, 10), 10.0)) == 2


def test_small_lists(spark, market):
    assert rows_of(signals.available_dates(spark, market), "position", "date") == [
        (i + 1, d) for i, d in enumerate([*D[::-1], LONG_AGO])
    ]
    assert {r["symbol"] for r in prices.active_bars(spark, market).collect()} == {"AAA", "BBB"}
    assert prices.active_bars(spark, market).count() == 9
    assert rows_of(prices.price_history(spark, market, symbol="OLD", run_date=D[1]), "date", "close") == [(D[0], 10.0), (D[1], 10.0)]
    assert rows_of(refresh.universe_symbols(spark, market), "position", "symbol") == [(1, "AAA"), (2, "BBB")]
    assert rows_of(refresh.universe_changes(spark, market), "ingestion_date", "symbol", "change") == [
        (dt.date(2025, 1, 10), "BBB", "added"), (dt.date(2025, 1, 10), "OLD", "removed")
    ]
    assert rows_of(refresh.universe_payload_mismatch(spark, market), "symbol", "kind") == [("OLD", "not_in_universe")]


# ---- a chosen day -------------------------------------------------------------------


def test_jobs_of_one_day_take_the_chosen_one(spark, market, store):
    for job in (signals.signals_daily_append, signals.signals_legacy_cross, signals.signals_legacy_universe):
        assert {r["run_date"] for r in job(spark, market, LAST_DAY).collect()} == {D[2]}, job.__name__


@pytest.mark.parametrize(
    "job",
    [signals.signals_all_dates, screens.market_breadth, briefs.briefs_backfill, studies.move_catalysts,
     studies.configured_signals, studies.event_study, studies.market_relative_moves],
)
def test_jobs_of_all_days_reject_a_chosen_one(spark, market, job):
    with pytest.raises(ValueError, match="every trading day"):
        job(spark, market, LAST_DAY)


def test_news_of_a_past_day_is_that_known_then(spark, market):
    (row,) = briefs.symbol_summary_briefs(spark, market, LAST_DAY).collect()
    assert row["symbol"] == "AAA" and "No recent headlines" in row["brief"]
    (bundle,) = briefs.export_bundles(spark, market, LAST_DAY).collect()
    assert "Known only a day later" not in bundle["bundle"]
    assert rows_of(news.news_latest_fetch(spark, market, LAST_DAY), "symbol") == []


def test_analysis_of_a_day(spark, market):
    (row,) = analysis.run_date_analysis(spark, market, LAST_DAY).collect()
    assert (row["rank"], row["symbol"], row["run_date"], row["event_flag_count"]) == (1, "AAA", D[2], 2)
    assert (row["n_passing"], row["max_score"], row["mean_abs_z"]) == (1, pytest.approx(2.7), pytest.approx(5.0))
    assert [tuple(x) for x in row["history"]] == [(d, c, 1000) for d, c in zip(D[:3], [10.0, 9.0, 12.0])]
    assert row["brief"] == MOVE_AAA + "No recent headlines were available in the last few days." + CONTEXT_AAA
    assert row["context"] in row["bundle"] and row["news"] in row["bundle"]
    lower = analysis.run_date_analysis(spark, market, Settings(run_date=D[2], min_score=0.3, top_n=1)).collect()
    assert [(r["symbol"], r["n_passing"]) for r in lower] == [("AAA", 2)]
    looser = analysis.run_date_analysis(spark, market, Settings(run_date=D[3], min_abs_ret_z=1.5, min_score=1.6)).collect()
    assert [(r["symbol"], r["event_flag_count"]) for r in looser] == [("BBB", 3), ("AAA", 2)]
    assert analysis.run_date_analysis(spark, market, Settings(run_date=D[2], min_score=4.5)).count() == 0
    with pytest.raises(ValueError):
        analysis.run_date_analysis(spark, market, Settings(run_date=dt.date(2025, 1, 4)))


def test_analysis_takes_the_latest_day_by_default(spark, market):
    (row,) = analysis.run_date_analysis(spark, market).collect()
    assert row["symbol"] == "BBB" and "Deal beats hopes" in row["news"] and "Too late" not in row["bundle"]


# ---- stored news and versions of tables ---------------------------------------------


def test_news_lands_once_and_whole(spark, market, store):
    at = dt.datetime(2025, 1, 9, 8)
    long = json.dumps([{"title": str(i), "url": ""} for i in range(120)])
    batch = [(1, "AAA", at, long), (2, "BBB", at, json.dumps({"items": [{"title": "x"}]})), (3, "CCC", at, None)]
    schema = "fetch_id long, symbol string, fetched_at timestamp, body string"
    first = news.land_news(spark, market, spark.createDataFrame(batch, schema))
    assert rows_of(first, "fetch_id", "pos") == [(1, i) for i in range(120)] + [(2, 0)]
    assert {(r["url"], r["site"]) for r in first.collect() if r["fetch_id"] == 1} == {("", None)}
    more = batch[1:] + [(4, "AAA", dt.datetime(2025, 1, 10, 8), json.dumps([{"title": "y"}]))]
    again = news.land_news(spark, market, spark.createDataFrame(more + more, schema))
    assert rows_of(again, "fetch_id", "pos", "title") == [(2, 0, "x"), (4, 0, "y")]
    assert spark.read.parquet(table_location(spark, market, news.BRONZE_NEWS)).count() == 122


def test_no_news_at_all(spark, market, store):
    schema = "fetch_id long, symbol string, fetched_at timestamp, body string"
    assert news.land_news(spark, market, spark.createDataFrame([], schema)).count() == 0


def test_a_failed_write_leaves_the_old_version_live(spark, scratch_dir):
    path = f"{scratch_dir}/table"
    store_version(spark.range(3), path)
    reader = read_current(spark, path)
    with pytest.raises(Exception, match="made to fail"):
        store_version(spark.range(100).selectExpr("if(id < 99, id, raise_error('made to fail')) as id"), path)
    assert read_current(spark, path).count() == 3
    assert store_version(spark.range(5), path).count() == 5
    assert read_current(spark, path).count() == 5 and len(versions(spark, path)) == 2
    assert reader.count() == 3  # a reader that began before the switch keeps its files


def test_a_missing_table_is_an_error(spark, scratch_dir):
    with pytest.raises(ValueError, match="no complete version"):
        read_current(spark, f"{scratch_dir}/nothing")
