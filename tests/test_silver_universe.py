"""Restatement, multiple snapshots and the literal universe form."""

from __future__ import annotations

import datetime as dt

from builders import bars

from barwatch.operators import prices, universe
from barwatch.sources import schemas

D1, D2 = dt.date(2025, 1, 2), dt.date(2025, 1, 3)


def test_newest_landing_wins_and_old_bars_survive(spark):
    old = bars(spark, [("AAA", D1, 1, 2, 0.5, 1.5, 100), ("AAA", D2, 1, 2, 0.5, 1.7, 100)], "2025-01-05")
    new = bars(spark, [("AAA", D1, 1, 2, 0.5, 9.9, 50)], "2025-01-10")
    rows = {r["date"]: r for r in prices.silver_prices(old.unionByName(new)).collect()}
    assert rows[D1]["close"] == 9.9 and rows[D1]["volume"] == 50
    assert rows[D2]["close"] == 1.7


def test_tie_within_a_landing_prefers_larger_volume_and_nulls_lowest(spark):
    df = bars(
        spark,
        [("AAA", D1, 1, 2, 0.5, 1.5, 100), ("AAA", D1, 1, 2, 0.5, 1.4, 200),
         ("AAA", D1, 1, 2, 0.5, 1.6, None), ("AAA", D1, 1, 2, 0.5, 1.5, 100)],
    )
    (row,) = prices.silver_prices(df).collect()
    assert row["volume"] == 200 and row["close"] == 1.4


def test_restatement_audit_lists_changed_bars(spark):
    old = bars(spark, [("AAA", D1, 1, 2, 0.5, 1.5, 100), ("AAA", D2, 1, 2, 0.5, 1.7, 100)], "2025-01-05")
    new = bars(spark, [("AAA", D1, 1, 2, 0.5, 1.5, None), ("AAA", D2, 1, 2, 0.5, 1.7, 100)], "2025-01-10")
    rows = prices.restated_bars(old.unionByName(new)).collect()
    assert [(r["date"], r["prev_volume"], r["volume"]) for r in rows] == [(D1, 100, None)]


def _snapshots(spark, rows):
    full = [(s, n, sec, sub, None, None, None, None, d) for s, n, sec, sub, d in rows]
    return spark.createDataFrame(full, schemas.UNIVERSE_SNAPSHOTS)


def test_silver_universe_one_row_per_symbol(spark):
    snaps = _snapshots(
        spark,
        [("AAA", "AAA Corp", "Tech", "Software", "2025-01-01"),
         ("BBB", "BBB Inc", "Finance", "Banks", "2025-01-01"),
         ("AAA", "AAA Corp ", "Tech", "Software", "2025-02-01"),
         ("AAA", "AAA Corp ", "Tech", "Software", "2025-02-01")],
    )
    rows = {r["symbol"]: r for r in universe.silver_universe(snaps).collect()}
    assert rows["AAA"]["is_active"] is True and rows["AAA"]["company_name"] == "AAA Corp "
    assert rows["BBB"]["is_active"] is False
    assert universe.silver_universe_all_rows(snaps).count() == 4
    changes = {(r["symbol"], r["change"]) for r in universe.membership_changes(snaps).collect()}
    assert changes == {("BBB", "removed")}
    assert [r["symbol"] for r in universe.sorted_symbols(snaps).orderBy("position").collect()] == ["AAA"]


def test_landing_an_empty_snapshot_fails(spark):
    import pytest

    from barwatch.errors import EmptyInputError

    empty = spark.createDataFrame([], schemas.UNIVERSE_SNAPSHOTS)
    with pytest.raises(EmptyInputError):
        universe.landed_snapshot(empty)
