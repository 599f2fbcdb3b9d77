"""The literal compatibility forms agree with the clean ones where their rules coincide."""

from __future__ import annotations

import datetime as dt
import os

from builders import closes
from sql_compare import mismatches
from pyspark.sql import functions as F

from barwatch.operators import signals, universe
from barwatch.plans import signals as signal_jobs
from barwatch.sources import schemas, tables


def test_single_universe_row_per_symbol_equals_the_clean_scan(spark, sf001, scratch_dir):
    data = os.path.join(scratch_dir, "data")
    snaps = tables.universe_snapshots(spark, sf001)
    newest = universe.newest_snapshot(snaps).dropDuplicates(["symbol"])
    newest.coalesce(1).write.parquet(tables.table_path(data, "universe_snapshots"))
    tables.price_bars(spark, sf001).coalesce(1).write.parquet(tables.table_path(data, "price_bars"))
    legacy = signal_jobs.signals_legacy_universe(spark, data).toPandas()
    clean = signal_jobs.signals_latest(spark, data).toPandas()
    assert mismatches(legacy, clean) == []


def test_repeated_universe_rows_repeat_bars(spark):
    bars = closes(spark, "AAA", [10.0, 11.0, 12.0]).drop("ingestion_date")
    rows = spark.createDataFrame([("AAA",), ("AAA",)], "symbol string")
    repeated = bars.join(rows, "symbol")
    out = signals.all_dates_signals(repeated).filter(F.col("run_date") == dt.date(2025, 1, 3)).collect()
    assert sorted(r["ret_1d"] for r in out) == [0.0, 1 / 11]
    best = signals.best_row_per_symbol_date(signals.all_dates_signals(repeated))
    assert best.count() == 3


def test_all_snapshot_rows_are_kept_in_the_literal_universe(spark, sf001):
    snaps = tables.universe_snapshots(spark, sf001)
    legacy = universe.silver_universe_all_rows(snaps)
    assert legacy.count() == snaps.count()
    assert legacy.filter(~F.col("is_active")).count() == 0
    assert [f.name for f in legacy.schema.fields] == [f.name for f in schemas.SILVER_UNIVERSE.fields]
