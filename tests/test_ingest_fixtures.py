"""The small universe and price responses of the original ingest checks, run through the jobs."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from barwatch.plans import refresh
from barwatch.sources import schemas, tables

DAY = "2025-01-10"
RUN = dt.datetime(2025, 1, 10, 6, 0)


def _bar(date, o, h, lo, c, v):
    return {"date": date, "open": o, "high": h, "low": lo, "close": c, "adjClose": c, "volume": v}


@pytest.fixture()
def landed(spark, scratch_dir):
    data = os.path.join(scratch_dir, "data")
    universe = [("AAA", "AAA Corp", "Tech", "Software"), ("BBB", "BBB Inc", "Finance", "Banks")]
    spark.createDataFrame(
        [(*u, None, None, None, None, DAY) for u in universe], schemas.UNIVERSE_SNAPSHOTS
    ).write.parquet(tables.table_path(data, "universe_snapshots"))
    bodies = {
        "AAA": json.dumps([_bar("2025-01-01", 10, 11, 9, 10.5, 1000), _bar("2025-01-02", 10.5, 11.5, 10, 11, 1200)]),
        "BBB": json.dumps({"symbol": "BBB", "historical": [_bar("2025-01-01", 20, 21, 19, 20.5, 2000)]}),
    }
    spark.createDataFrame(
        [(s, DAY, RUN, RUN + dt.timedelta(seconds=i), 200, b) for i, (s, b) in enumerate(bodies.items())],
        schemas.PRICE_PAYLOADS,
    ).write.parquet(tables.table_path(data, "price_payloads"))
    spark.createDataFrame([], schemas.PRICE_BARS).write.parquet(tables.table_path(data, "price_bars"))
    spark.conf.set("barwatch.store.dir", os.path.join(scratch_dir, "store"))
    yield data
    spark.conf.unset("barwatch.store.dir")


def test_universe_lands_both_symbols(spark, landed):
    rows = refresh.universe_ingest(spark, landed).orderBy("symbol").collect()
    assert [r["symbol"] for r in rows] == ["AAA", "BBB"]
    assert rows[0]["name"] == "AAA Corp" and rows[0]["ingestion_date"] == dt.date(2025, 1, 10)


def test_prices_land_three_bars_over_two_symbols(spark, landed):
    rows = refresh.price_ingest(spark, landed).collect()
    assert len(rows) == 3 and {r["symbol"] for r in rows} == {"AAA", "BBB"}
    assert all(r["ingestion_date"] == dt.date(2025, 1, 10) for r in rows)
    assert refresh.price_ingest_rejects(spark, landed).count() == 0
    tally = refresh.ingest_tally(spark, landed).first()
    assert (tally["symbols_total"], tally["symbols_loaded"], tally["bars_loaded"]) == (2, 2, 3)


def test_full_refresh_builds_silver_from_the_new_landing(spark, landed):
    rows = refresh.full_refresh(spark, landed).orderBy("symbol", "date").collect()
    assert [(r["symbol"], r["date"].isoformat(), r["close"]) for r in rows] == [
        ("AAA", "2025-01-01", 10.5), ("AAA", "2025-01-02", 11.0), ("BBB", "2025-01-01", 20.5)]


def test_no_accepted_response_fails(spark, landed, scratch_dir):
    data = os.path.join(scratch_dir, "bad")
    tables.universe_snapshots(spark, landed).write.parquet(tables.table_path(data, "universe_snapshots"))
    spark.createDataFrame([("AAA", DAY, RUN, RUN, 500, None)], schemas.PRICE_PAYLOADS).write.parquet(
        tables.table_path(data, "price_payloads")
    )
    from barwatch.errors import EmptyInputError

    with pytest.raises(EmptyInputError):
        refresh.price_ingest(spark, data)
