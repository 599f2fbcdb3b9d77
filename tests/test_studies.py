"""Studies over history: worked examples, and plain loops over small random inputs."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import pytest
from builders import bars, silver

from barwatch.operators import news, price_quality, studies
from barwatch.operators.signals import all_dates_signals
from barwatch.sources import schemas

DAY = dt.date(2025, 1, 6)  # a Monday


def day(i):
    return DAY + dt.timedelta(days=i)


def signal_rows(spark, rows, columns):
    return spark.createDataFrame(rows, ", ".join(f"{n} {t}" for n, t in columns.items()))


def article(symbol, published, title, text="", fetch=1, pos=0):
    return (fetch, symbol, dt.datetime(2026, 1, 1), pos, title, text, None, published, None, None, None, None)


# ---- event study --------------------------------------------------------------------

FLAGS = studies.FLAG_COLUMNS


def study_input(spark, closes, flagged):
    """Signal rows from closes by symbol; ``flagged`` names (symbol, day) pairs with a large move."""
    rows = [
        (s, day(i), c, *[f == "flag_large_move" and (s, i) in flagged for f in FLAGS], int((s, i) in flagged))
        for s, values in closes.items() for i, c in enumerate(values)
    ]
    columns = {"symbol": "string", "run_date": "date", "close_d1": "double"}
    columns |= {f: "boolean" for f in FLAGS} | {"event_flag_count": "long"}
    return signal_rows(spark, rows, columns)


def test_event_study_by_hand(spark):
    # Next-day returns: A +10 %, -10 %; B 0 %, +50 %. A's first day is flagged.
    rows = study_input(spark, {"A": [10.0, 11.0, 9.9], "B": [2.0, 2.0, 3.0]}, {("A", 0)})
    got = {(r["event"], r["horizon"]): r for r in studies.event_study(rows).collect()}
    assert len(got) == 24
    moved = got["flag_large_move", 1]
    assert (moved["n_events"], moved["share_up"]) == (1, 1.0)
    assert moved["mean_return"] == pytest.approx(0.1) and moved["market_return"] == pytest.approx(0.05)
    rest = got["none", 1]
    assert (rest["n_events"], rest["share_up"]) == (3, pytest.approx(1 / 3))
    assert rest["mean_return"] == pytest.approx(0.4 / 3) and rest["market_return"] == pytest.approx((0.05 + 0.2 + 0.2) / 3)
    whole = got["all", 1]
    assert whole["mean_return"] == pytest.approx(whole["market_return"]) == pytest.approx(0.125)
    unseen = got["all", 5]
    assert unseen["n_events"] == 0 and unseen["mean_return"] is None and unseen["market_return"] is None


def test_event_study_skips_closes_without_a_return(spark):
    rows = study_input(spark, {"A": [0.0, 5.0, None, 5.0]}, set())
    assert {r["n_events"] for r in studies.event_study(rows).collect()} == {0}
    assert studies.event_study(rows.limit(0)).count() == 24


# ---- moves against the market -------------------------------------------------------


def relative(spark, returns, sectors):
    rows = [(s, day(i), r) for s, values in returns.items() for i, r in enumerate(values)]
    universe = spark.createDataFrame(list(sectors.items()), "symbol string, sector string")
    found = studies.market_relative_moves(
        signal_rows(spark, rows, {"symbol": "string", "run_date": "date", "ret_1d": "double"}), universe
    )
    return {(r["symbol"], r["run_date"]): r for r in found.collect()}


def test_others_exclude_the_row_itself(spark):
    got = relative(spark, {"A": [0.1], "B": [0.2], "C": [0.6], "D": [None]}, {"A": "x", "B": "x", "C": None, "D": "x"})
    assert len(got) == 3  # D has no return, so it is neither a row nor one of the others
    a, c = got["A", day(0)], got["C", day(0)]
    assert a["market_ret"] == pytest.approx(0.4) and a["sector_ret"] == pytest.approx(0.2)
    assert a["excess_ret"] == pytest.approx(-0.3) and a["excess_z"] is None and a["own_move"] is False
    assert c["market_ret"] == pytest.approx(0.15) and c["sector_ret"] is None


def test_null_sectors_are_one_group_and_a_lone_symbol_has_no_market(spark):
    got = relative(spark, {"A": [0.1, 0.3], "B": [0.2]}, {"A": None, "B": None})
    assert got["A", day(0)]["sector_ret"] == pytest.approx(0.2)
    assert got["A", day(1)]["market_ret"] is None and got["A", day(1)]["excess_ret"] is None


def test_later_rows_do_not_change_earlier_ones(spark):
    rng = random.Random(5)
    returns = {s: [rng.gauss(0, 0.02) for _ in range(70)] for s in "ABC"}
    sectors = {"A": "x", "B": "x", "C": "y"}
    whole = relative(spark, returns, sectors)
    early = relative(spark, {s: v[:66] for s, v in returns.items()}, sectors)
    for key, row in early.items():
        assert row["excess_z"] == pytest.approx(whole[key]["excess_z"], abs=1e-9)
    excess = [returns["A"][i] - (returns["B"][i] + returns["C"][i]) / 2 for i in range(70)]
    past = excess[65 - 59 : 65]
    want = (excess[65] - statistics.fmean(past)) / statistics.pstdev(past)
    assert early["A", day(65)]["excess_z"] == pytest.approx(want)
    assert early["A", day(65)]["own_move"] == (abs(want) >= 2)


# ---- catalysts ----------------------------------------------------------------------

TERMS = [("beats", 1), ("probe", -1)]


def catalysts(spark, trading_days, event_days, articles):
    events = signal_rows(
        spark, [("A", day(i), 0.05, 1) for i in event_days],
        {"symbol": "string", "run_date": "date", "ret_1d": "double", "event_flag_count": "long"},
    )
    known = signal_rows(spark, [("A", day(i)) for i in trading_days], {"symbol": "string", "run_date": "date"})
    dated = news.dated_articles(spark.createDataFrame(articles, schemas.NEWS_ARTICLES))
    found = studies.move_catalysts(events, known, news.with_sentiment(dated, TERMS)).collect()
    return {(r["run_date"] - DAY).days: r for r in found}


def test_weekend_news_counts_for_the_next_bar_and_shared_days_twice(spark):
    # Friday is day 4, Monday day 7, Tuesday day 8.
    articles = [
        article("A", "2025-01-12", "Sunday: beats"),
        article("A", "2025-01-13 09:00:00", "Monday"),
        article("A", "2025-01-13 09:00:00", "Monday", fetch=2),  # the same article, fetched again
        article("A", "2025-01-09", "Thursday: before the span"),
        article("A", "no date", "Undated"),
        article("B", "2025-01-12", "Another symbol"),
    ]
    got = catalysts(spark, [3, 4, 7, 8], [7, 8], articles)
    assert (got[7]["n_articles"], got[7]["n_positive"], got[7]["skew"]) == (2, 1, "positive")
    assert (got[8]["n_articles"], got[8]["skew"], got[8]["lead_title"]) == (1, "mixed", "Monday")
    assert got[7]["lead_title"] == "Monday"


def test_lead_title_ties_and_days_without_news(spark):
    at = "2025-01-08T10:00:00"
    articles = [article("A", at, t) for t in ("b probe", "a probe", "zzz", "", None)]
    got = catalysts(spark, [0, 1, 2, 3, 4], [2, 4], articles)
    assert got[2]["lead_title"] == "a probe" and got[2]["n_negative"] == 2 and got[2]["n_articles"] == 5
    assert (got[4]["n_articles"], got[4]["skew"], got[4]["lead_title"]) == (0, "none", None)
    only_untitled = catalysts(spark, [0, 1], [1], [article("A", "2025-01-07", "")])
    assert only_untitled[1]["n_articles"] == 1 and only_untitled[1]["lead_title"] is None


def test_spans_equal_a_plain_loop(spark):
    rng = random.Random(11)
    trading = {s: sorted(rng.sample(range(60), 25)) for s in "AB"}
    days = {s: sorted(rng.sample(range(-5, 65), 40)) for s in "ABC"}
    known = [(s, day(i)) for s, v in trading.items() for i in v]
    asked = [(s, day(i)) for s, v in days.items() for i in v]
    got = studies.spans_of_news_days(
        spark.createDataFrame(asked, "symbol string, pub_date date"),
        spark.createDataFrame(known, "symbol string, run_date date"),
    )
    want = {
        (s, day(p), day(b))
        for s, v in trading.items() for i, b in enumerate(v) for p in days[s]
        if (v[i - 1] if i else b if p == b else -99) <= p <= b and (i or p <= b)
    } | {(s, day(p), day(v[0])) for s, v in trading.items() for p in days[s] if p < v[0]}
    assert {tuple(r) for r in got.collect()} == want


# ---- further signals ----------------------------------------------------------------


def z(value, past):
    past = [x for x in past if x is not None]
    if value is None or not past or statistics.pstdev(past) == 0:
        return None
    return (value - statistics.fmean(past)) / statistics.pstdev(past)


def test_configured_signals_equal_a_plain_loop(spark):
    rng = random.Random(3)
    series, counts = {}, {}
    for s in ["A", "B", "C", "D"]:
        price, rows = 50.0, []
        for i in range(80):
            if rng.random() < 0.1:
                continue  # a day without a bar
            price = max(5, price + rng.choice([-2, -1, 0, 1, 2]))
            o, h, lo = price + rng.choice([-1, 0, 1]), price + 2, price - 2
            rows.append((s, day(i), o, None if rng.random() < 0.05 else h, lo, price, None if rng.random() < 0.05 else rng.randrange(0, 9) * 100))
        series[s] = rows
        counts[s] = {i: rng.randrange(1, 5) for i in range(-3, 85) if rng.random() < 0.4}
    news_days = [(s, day(i), n) for s, c in counts.items() for i, n in c.items()]
    got = studies.configured_signals(
        silver(bars(spark, [r for rows in series.values() for r in rows])),
        spark.createDataFrame(news_days, "symbol string, pub_date date, n_articles long"),
    ).collect()
    assert len(got) == sum(map(len, series.values()))
    rows = {(r["symbol"], r["run_date"]): r for r in got}
    change = {
        (s, r[1]): r[5] / v[i - 60][5] for s, v in series.items() for i, r in enumerate(v) if i >= 60
    }
    for s, v in series.items():
        ranges, per_bar = [], []
        for i, (_, d, o, h, lo, c, volume) in enumerate(v):
            r = rows[s, d]
            last = v[i - 1][5] if i else None
            at = (d - DAY).days
            since = (v[i - 1][1] - DAY).days if i else at - 1
            told = sum(n for k, n in counts[s].items() if since < k <= at)
            past = [x for x in ranges[-59:] if x is not None]
            want = (o - last) / statistics.fmean(past) if past and last is not None else None
            assert r["gap_atr"] == pytest.approx(want) and r["flag_gap"] == (want is not None and abs(want) >= 1.5)
            assert r["vol_spike_z"] == pytest.approx(z(volume, [x[6] for x in v[max(0, i - 59) : i]]))
            assert r["news_z"] == pytest.approx(z(told, per_bar[-59:]))
            others = [x for (o_s, o_d), x in change.items() if o_d == d and o_s != s]
            own = change.get((s, d))
            share = None if own is None or not others else sum(x < own for x in others) / len(others)
            assert r["rs_pct"] == pytest.approx(share)
            assert r["flag_rs_top"] == (share is not None and share >= 0.9)
            assert r["flag_rs_bottom"] == (share is not None and share <= 0.1)
            ranges.append(None if h is None or last is None else max(h, last) - min(lo, last))
            per_bar.append(told)


# ---- price quality ------------------------------------------------------------------


def test_every_problem_and_no_other(spark):
    nan = float("nan")
    rows = [
        ("A", day(0), 10, 11, 9, 10, 5),
        ("A", day(2), 10, 11, 9, 10, 0),  # day 1 is missing: B traded
        ("A", day(3), 12, 11, 9, None, 5),
        ("A", day(4), 10, 8, 9, 0, None),
        ("B", day(1), 10, 11, 9, 10, 5),
        ("B", day(2), nan, 11, 9, 10, 5),
        ("C", day(6), 10, 11, 9, 11, 5),  # one bar only: nothing lies between
    ]
    got = {(r["symbol"], (r["date"] - DAY).days, r["problem"]) for r in price_quality.price_quality_audit(silver(bars(spark, rows))).collect()}
    assert got == {
        ("A", 1, "missing_day"), ("A", 2, "no_trade"), ("A", 3, "missing_value"), ("A", 3, "bad_range"),
        ("A", 4, "missing_value"), ("A", 4, "bad_price"), ("A", 4, "bad_range"), ("B", 2, "missing_value"),
    }


def test_studies_of_no_bars(spark):
    none = silver(bars(spark, []))
    signals = all_dates_signals(none)
    no_news = spark.createDataFrame([], "symbol string, pub_date date, n_articles long")
    universe = spark.createDataFrame([], "symbol string, sector string")
    assert price_quality.price_quality_audit(none).count() == 0
    assert studies.configured_signals(none, no_news).count() == 0
    assert studies.market_relative_moves(signals, universe).count() == 0
