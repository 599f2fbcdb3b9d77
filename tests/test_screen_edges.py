"""Screen edge cases on signal rows built in the test."""

from __future__ import annotations

import datetime as dt

from barwatch.operators import screen
from barwatch.settings import Settings
from barwatch.sources import schemas

DAY = dt.date(2026, 1, 9)


def _signals(spark, rows):
    """Signal rows from (symbol, score, z, flag count); other columns null or false."""
    names = [f.name for f in schemas.SIGNALS.fields]
    data = []
    for sym, score, z, count in rows:
        rec = {n: None for n in names}
        rec.update(symbol=sym, run_date=DAY, interestingness_score=score, z_ret_1d=z, event_flag_count=count)
        for f in ["flag_200d_cross_up", "flag_200d_cross_down", "flag_large_move", "flag_high_rvol",
                  "flag_52w_high", "flag_52w_low"]:
            rec[f] = False
        data.append(tuple(rec[n] for n in names))
    return spark.createDataFrame(data, schemas.SIGNALS)


def _universe(spark, rows):
    return spark.createDataFrame([(s, s, sec, None, True) for s, sec in rows], schemas.SILVER_UNIVERSE)


def test_overview_without_passing_rows(spark):
    ranked = screen.ranked(_signals(spark, [("A", 1.0, None, 0), ("B", 0.5, 1.0, 0)]))
    row = screen.screen_overview(ranked).first()
    assert (row["n_passing"], row["max_score"], row["mean_abs_z"]) == (0, None, None)
    assert screen.daily_screen(ranked).count() == 0


def test_overview_counts_all_passing_but_measures_the_shown_rows(spark):
    rows = [(f"S{i:02d}", 2.0 + i / 100, (-1) ** i * 2.5 if i % 3 else None, 1) for i in range(6)]
    ranked = screen.ranked(_signals(spark, rows))
    settings = Settings(top_n=4)
    row = screen.screen_overview(ranked, settings).first()
    shown = screen.daily_screen(ranked, settings).collect()
    assert row["n_passing"] == 6 and len(shown) == 4
    assert row["max_score"] == max(r["interestingness_score"] for r in shown)
    zs = [abs(r["z_ret_1d"]) for r in shown if r["z_ret_1d"] is not None]
    assert row["mean_abs_z"] == sum(zs) / len(zs)


def test_ties_break_by_symbol(spark):
    ranked = screen.ranked(_signals(spark, [("B", 3.0, 1.0, 1), ("A", 3.0, 1.0, 1), ("C", 3.5, 1.0, 1)]))
    assert [r["symbol"] for r in ranked.orderBy("rank").collect()] == ["C", "A", "B"]


def test_null_sector_is_its_own_group(spark):
    sig = _signals(spark, [("A", 2.5, 1.0, 1), ("B", 1.0, 0.1, 0), ("C", 3.0, 2.0, 2), ("D", 0.1, 0.0, 0)])
    uni = _universe(spark, [("A", "Tech"), ("B", None), ("C", None), ("D", "Tech")])
    summary = {r["sector"]: r for r in screen.sector_summary(sig, uni).collect()}
    assert set(summary) == {"Tech", None}
    assert (summary[None]["n_symbols"], summary[None]["n_flagged"], summary[None]["n_passing"]) == (2, 1, 1)
    movers = screen.sector_top_movers(sig, uni).collect()
    by_sector = {}
    for r in movers:
        by_sector.setdefault(r["sector"], []).append((r["rank"], r["symbol"]))
    assert sorted(by_sector[None]) == [(1, "C"), (2, "B")]
    assert sorted(by_sector["Tech"]) == [(1, "A"), (2, "D")]
