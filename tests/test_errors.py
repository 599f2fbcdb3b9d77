"""Inputs that cannot give a meaningful result raise instead of returning nothing."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from barwatch.errors import EmptyInputError
from barwatch.plans import refresh, signals
from barwatch.sources import schemas, tables


def test_no_bar_on_the_chosen_day(spark, sf001):
    with pytest.raises(EmptyInputError):
        signals.signals_for_date(spark, sf001, run_date=dt.date(1990, 1, 2))


def test_empty_price_table(spark, sf001, scratch_dir):
    data = os.path.join(scratch_dir, "data")
    tables.universe_snapshots(spark, sf001).write.parquet(tables.table_path(data, "universe_snapshots"))
    spark.createDataFrame([], schemas.PRICE_BARS).write.parquet(tables.table_path(data, "price_bars"))
    with pytest.raises(EmptyInputError):
        signals.run_date_resolve(spark, data)
    with pytest.raises(EmptyInputError):
        signals.signals_latest(spark, data)


def test_empty_universe(spark, scratch_dir):
    data = os.path.join(scratch_dir, "empty")
    spark.createDataFrame([], schemas.UNIVERSE_SNAPSHOTS).write.parquet(tables.table_path(data, "universe_snapshots"))
    with pytest.raises(EmptyInputError):
        refresh.latest_universe_snapshot(spark, data)
