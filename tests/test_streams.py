"""Incremental jobs equal their batch counterparts after late corrections and restarts."""

from __future__ import annotations

import os

import pytest
from sql_compare import mismatches
from pyspark.sql import functions as F

from barwatch.plans import refresh, signals
from barwatch.sources import tables
from barwatch.streaming import price_refresh, signals_stream


@pytest.fixture()
def store(spark, scratch_dir):
    spark.conf.set("barwatch.store.dir", os.path.join(scratch_dir, "store"))
    yield scratch_dir
    spark.conf.unset("barwatch.store.dir")


def _copy_static(spark, src, dst, names):
    for name in names:
        tables.read_table(spark, src, name).coalesce(1).write.parquet(tables.table_path(dst, name))


def _append(df, path):
    df.coalesce(1).write.mode("append").parquet(path)


def test_signals_stream_handles_late_corrections_and_restarts(spark, sf0001, store):
    data = os.path.join(store, "data")
    _copy_static(spark, sf0001, data, ["universe_snapshots"])
    bars = tables.price_bars(spark, sf0001)
    days = sorted(r["ingestion_date"] for r in bars.select("ingestion_date").distinct().collect())
    path = tables.table_path(data, "price_bars")
    _append(bars.filter(F.col("ingestion_date") == days[0]), path)
    first = signals_stream.signals_stream(spark, data).toPandas()
    assert mismatches(first, signals.signals_all_dates(spark, data).toPandas()) == []
    for day in days[1:]:
        _append(bars.filter(F.col("ingestion_date") == day), path)
    # A late correction of an old bar, landed on a newer day, changes later rows too.
    late = bars.filter(F.col("ingestion_date") == days[0]).orderBy("symbol", "date").limit(1).withColumns(
        {"close": F.col("close") * 3, "ingestion_date": F.lit("2030-01-01")}
    )
    _append(late, path)
    final = signals_stream.signals_stream(spark, data).toPandas()
    batch = signals.signals_all_dates(spark, data).toPandas()
    assert mismatches(final, batch) == []
    again = signals_stream.signals_stream(spark, data).toPandas()
    assert mismatches(again, batch) == []


def test_price_refresh_stream_lets_a_later_run_supersede(spark, sf001, store):
    data = os.path.join(store, "data")
    _copy_static(spark, sf001, data, ["universe_snapshots", "price_bars"])
    payloads = tables.price_payloads(spark, sf001)
    runs = sorted(r["run_started_at"] for r in payloads.select("run_started_at").distinct().collect())
    path = tables.table_path(data, "price_payloads")
    for run in runs:
        _append(payloads.filter(F.col("run_started_at") == run), path)
        # Each run is read by a fresh start of the stream from its saved progress.
        price_refresh.price_refresh_stream(spark, data)
    got = price_refresh.price_refresh_stream(spark, data).toPandas()
    want = refresh.full_refresh(spark, data).toPandas()
    assert mismatches(got, want) == []


def test_a_fresh_store_never_resumes_old_progress(spark, sf0001, scratch_dir):
    batch = signals.signals_all_dates(spark, sf0001).toPandas()
    for store_name in ("first", "second"):
        spark.conf.set("barwatch.store.dir", os.path.join(scratch_dir, store_name))
        try:
            got = signals_stream.signals_stream(spark, sf0001).toPandas()
        finally:
            spark.conf.unset("barwatch.store.dir")
        assert mismatches(got, batch) == []


def test_superseded_response_bars_leave_the_silver_table(spark, scratch_dir):
    import datetime as dt
    import json

    from barwatch.sources import schemas

    spark.conf.set("barwatch.store.dir", os.path.join(scratch_dir, "store"))
    try:
        data = os.path.join(scratch_dir, "data")
        spark.createDataFrame(
            [("NEW", "New Co", "Tech", "Software", None, None, None, None, "2025-01-10")],
            schemas.UNIVERSE_SNAPSHOTS,
        ).write.parquet(tables.table_path(data, "universe_snapshots"))
        spark.createDataFrame([], schemas.PRICE_BARS).write.parquet(tables.table_path(data, "price_bars"))
        bar = {"date": "2025-01-09", "open": 1, "high": 2, "low": 0.5, "close": 1.5, "volume": 10}
        path = tables.table_path(data, "price_payloads")
        first = dt.datetime(2025, 1, 10, 6)
        second = dt.datetime(2025, 1, 10, 9)
        _append(spark.createDataFrame([("NEW", "2025-01-10", first, first, 200, json.dumps([bar]))],
                                      schemas.PRICE_PAYLOADS), path)
        assert price_refresh.price_refresh_stream(spark, data).count() == 1
        # The later run's failed response supersedes the earlier accepted one.
        _append(spark.createDataFrame([("NEW", "2025-01-10", second, second, 500, None)],
                                      schemas.PRICE_PAYLOADS), path)
        assert price_refresh.price_refresh_stream(spark, data).count() == 0
    finally:
        spark.conf.unset("barwatch.store.dir")


def test_a_batch_cut_short_while_replacing_bars_replays(spark, scratch_dir):
    import datetime as dt

    from builders import bars

    from barwatch.settings import DEFAULT

    clean, staged = (os.path.join(scratch_dir, t) for t in ("clean", "staged"))
    day = dt.date(2025, 1, 6)

    def merge(rows, batch, landing):
        signals_stream.merge_bars(spark, clean, staged, bars(spark, rows, landing), batch, DEFAULT)
        return {(r["date"], r["close"]) for r in spark.read.parquet(clean).collect()}

    old = ("AAA", day.replace(year=2024), 1, 1, 1, 1, 1)
    assert merge([old, ("AAA", day, 1, 1, 1, 5, 1)], 0, "2025-01-10") == {(old[1], 1.0), (day, 5.0)}
    assert merge([("AAA", day, 1, 1, 1, 7, 1)], 1, "2025-01-12") == {(old[1], 1.0), (day, 7.0)}
    # As if the run had ended after the old partition was gone and before the new one was there.
    spark.read.parquet(clean).filter(F.col("year") == 2024).write.partitionBy("bucket", "year").parquet(clean + "_left")
    clean += "_left"
    assert merge([("AAA", day, 1, 1, 1, 7, 1)], 1, "2025-01-12") == {(old[1], 1.0), (day, 7.0)}
    # An older landing that arrives late does not win.
    assert merge([("AAA", day, 1, 1, 1, 9, 1)], 2, "2025-01-11") == {(old[1], 1.0), (day, 7.0)}
