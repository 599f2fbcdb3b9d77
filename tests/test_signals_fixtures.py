"""Exact signal values on small series built in the test, through both plans."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from builders import bars, closes, silver
from pyspark.sql import functions as F

from barwatch.operators import signals


def _all(df):
    return {r["run_date"]: r for r in signals.all_dates_signals(silver(df)).collect()}


def _on(df, day):
    rows = signals.signals_on_date(silver(df), day).collect()
    assert len(rows) == 1
    return rows[0]


@pytest.fixture()
def rising(spark):
    start = dt.date(2025, 1, 1)
    rows = [
        ("AAA", start + dt.timedelta(days=i), 100 + i, 101 + i, 99 + i, 100 + i, 1000 + 100 * (i % 5))
        for i in range(70)
    ]
    return bars(spark, rows)


EXPECTED_RISING = {
    "close_d1": 169, "close_d2": 168, "volume_d1": 1400, "volume_d2": 1300,
    "sma_50": 144.5, "sma_200": 134.5, "close_60d_mean": 139.0, "close_60d_std": math.sqrt(290),
    "vol_60d_median": 1200.0, "high_252d_max": 169.0, "low_252d_min": 99.0,
    "ret_1d": 1 / 168, "z_ret_1d": 30 / math.sqrt(290), "rvol_60": 1400 / 1200,
    "is_52w_high": True, "is_52w_low": False, "above_200_curr": True, "above_200_prev": True,
    "flag_200d_cross_up": False, "flag_200d_cross_down": False, "flag_large_move": False,
    "flag_high_rvol": False, "flag_52w_high": False, "flag_52w_low": False, "event_flag_count": 0,
    "interestingness_score": 0.5 * 30 / math.sqrt(290) + 0.3 * 1400 / 1200,
}


def _check(row, expected):
    for k, v in expected.items():
        got = row[k]
        if isinstance(v, float):
            assert got == pytest.approx(v, rel=1e-9), k
        else:
            assert got == v, k


def test_rising_series_all_dates(rising):
    row = _all(rising)[dt.date(2025, 3, 11)]
    _check(row, EXPECTED_RISING)
    assert row["interestingness_score"] == pytest.approx(1.230830, abs=1e-6)


def test_rising_series_single_date(rising):
    _check(_on(rising, dt.date(2025, 3, 11)), EXPECTED_RISING)


def test_crosses_fire_after_lag(spark):
    df = closes(spark, "AAA", [10, 9, 12, 8])
    rows = _all(df)
    days = sorted(rows)
    assert [rows[d]["flag_200d_cross_up"] for d in days] == [False, False, True, False]
    assert [rows[d]["flag_200d_cross_down"] for d in days] == [False, False, False, True]
    assert _on(df, days[2])["flag_200d_cross_up"] is True
    assert _on(df, days[3])["flag_200d_cross_down"] is True


def test_legacy_cross_never_fires(spark):
    df = closes(spark, "AAA", [10, 9, 12, 8])
    for r in signals.all_dates_signals(silver(df), legacy_cross=True).collect():
        assert r["above_200_prev"] is None
        assert not r["flag_200d_cross_up"] and not r["flag_200d_cross_down"]
    day = dt.date(2025, 1, 3)
    r = signals.signals_on_date(silver(df), day, legacy_cross=True).first()
    assert not r["flag_200d_cross_up"]


def test_first_bar_is_null_and_scores_zero(spark):
    r = _on(closes(spark, "AAA", [10]), dt.date(2025, 1, 1))
    for k in ["ret_1d", "z_ret_1d", "rvol_60", "is_52w_high", "is_52w_low", "above_200_prev"]:
        assert r[k] is None, k
    assert r["interestingness_score"] == 0.0
    assert r["event_flag_count"] == 0


def test_zero_divisors_give_null(spark):
    flat = _on(closes(spark, "AAA", [5, 5, 5, 5]), dt.date(2025, 1, 4))
    assert flat["close_60d_std"] == 0.0 and flat["z_ret_1d"] is None
    quiet = _on(closes(spark, "AAA", [5, 6, 7], volumes=[0, 0, 0]), dt.date(2025, 1, 3))
    assert quiet["vol_60d_median"] == 0.0 and quiet["rvol_60"] is None
    zero_prev = _on(closes(spark, "AAA", [5, 0, 7]), dt.date(2025, 1, 3))
    assert zero_prev["ret_1d"] is None


def test_even_median_interpolates(spark):
    r = _on(closes(spark, "AAA", [5, 6, 7], volumes=[100, 200, 999]), dt.date(2025, 1, 3))
    assert r["vol_60d_median"] == 150.0


@pytest.mark.parametrize(
    "back, inside, column, lookback",
    [(59, True, "close_60d_mean", 60), (60, False, "close_60d_mean", 60),
     (251, True, "high_252d_max", 252), (252, False, "high_252d_max", 252)],
)
def test_frame_edges(spark, back, inside, column, lookback):
    n = back + 1
    values = [10.0] * n
    values[0] = 1000.0  # spike `back` bars before the last bar
    df = closes(spark, "AAA", values)
    last = dt.date(2025, 1, 1) + dt.timedelta(days=n - 1)
    for row in (_all(df)[last], _on(df, last)):
        if column == "high_252d_max":
            assert (row[column] == 1001.0) is inside
        else:
            assert (row[column] > 10.0) is inside


def test_score_caps(spark):
    values = [10.0] * 60 + [10.0, 11.0, 9.0] * 3 + [500.0]
    volumes = [1000] * (len(values) - 1) + [10 ** 9]
    r = _all(closes(spark, "AAA", values, volumes))[dt.date(2025, 1, 1) + dt.timedelta(days=len(values) - 1)]
    assert r["interestingness_score"] <= 4.5
    assert r["flag_large_move"] and r["flag_high_rvol"] and r["flag_52w_high"]


def test_null_close_is_skipped_by_frames(spark):
    df = closes(spark, "AAA", [10.0, None, 14.0])
    r = _all(df)[dt.date(2025, 1, 3)]
    assert r["close_d2"] is None and r["ret_1d"] is None
    assert r["sma_50"] == pytest.approx(12.0)
    assert _on(df, dt.date(2025, 1, 3))["sma_50"] == pytest.approx(12.0)


def test_later_bars_never_change_earlier_rows(spark):
    base = closes(spark, "AAA", [float(10 + (i * 7) % 13) for i in range(80)])
    more = closes(spark, "AAA", [float(10 + (i * 7) % 13) for i in range(80)] + [99.0, 1.0])
    a = {r["run_date"]: r.asDict() for r in signals.all_dates_signals(silver(base)).collect()}
    b = {r["run_date"]: r.asDict() for r in signals.all_dates_signals(silver(more)).collect()}
    for d, row in a.items():
        assert b[d] == row


def test_partition_count_does_not_matter(spark):
    df = silver(closes(spark, "AAA", [float(10 + (i * 7) % 13) for i in range(120)]))
    one = sorted(map(tuple, signals.all_dates_signals(df.coalesce(1)).collect()))
    many = sorted(map(tuple, signals.all_dates_signals(df.repartition(7)).collect()))
    assert one == many


def test_both_plans_agree_on_sample_data(spark, sf001):
    from barwatch.plans.inputs import Inputs

    inputs = Inputs(spark, sf001)
    bars_ = inputs.member_bars
    all_rows = signals.all_dates_signals(bars_)
    days = [r["date"] for r in bars_.select("date").distinct().orderBy(F.rand(7)).limit(6).collect()]
    for day in days:
        a = {r["symbol"]: r.asDict() for r in all_rows.filter(F.col("run_date") == day).collect()}
        b = {r["symbol"]: r.asDict() for r in signals.signals_on_date(bars_, day).collect()}
        assert a.keys() == b.keys()
        for sym in a:
            for k, v in a[sym].items():
                w = b[sym][k]
                if isinstance(v, float) and w is not None:
                    assert w == pytest.approx(v, rel=1e-9, abs=1e-12), (day, sym, k)
                else:
                    assert w == v, (day, sym, k)
