"""Refresh jobs write day partitions, replace only that day and are idempotent."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from barwatch.plans import refresh, signals
from barwatch.storage import table_location


@pytest.fixture()
def store(spark, scratch_dir):
    spark.conf.set("barwatch.store.dir", scratch_dir)
    yield scratch_dir
    spark.conf.unset("barwatch.store.dir")


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_full_refresh_is_idempotent(spark, sf001, store):
    first = _rows(refresh.full_refresh(spark, sf001))
    second = _rows(refresh.full_refresh(spark, sf001))
    assert first == second
    keys = {(r[0], r[1]) for r in first}
    assert len(keys) == len(first)
    bronze = spark.read.parquet(table_location(spark, sf001, refresh.BRONZE_PRICES))
    assert bronze.select("ingestion_date").distinct().count() == 1
    rejects = spark.read.parquet(table_location(spark, sf001, refresh.PRICE_REJECTS))
    assert rejects.count() == refresh.price_ingest_rejects(spark, sf001).count()


def test_full_refresh_prefers_accepted_newest_landing(spark, sf001, store):
    silver = refresh.full_refresh(spark, sf001)
    landed = refresh.price_ingest_rows(refresh.Inputs(spark, sf001))
    keys = landed.select("symbol", "date").distinct()
    assert keys.join(silver, ["symbol", "date"], "left_anti").count() == 0
    newest = landed.groupBy("symbol", "date").agg(F.max("volume").alias("landed_volume"))
    agree = newest.join(silver, ["symbol", "date"]).filter(
        ~F.col("landed_volume").eqNullSafe(F.col("volume"))
    )
    assert agree.count() == 0


def test_universe_ingest_replaces_only_its_day(spark, sf001, store):
    path = table_location(spark, sf001, refresh.BRONZE_UNIVERSE)
    other = spark.createDataFrame([("ZZZ", "Other day")], "symbol string, name string").withColumn(
        "ingestion_date", F.to_date(F.lit("2020-01-01"))
    )
    other.write.mode("overwrite").partitionBy("ingestion_date").parquet(path)
    a = _rows(refresh.universe_ingest(spark, sf001))
    b = _rows(refresh.universe_ingest(spark, sf001))
    assert a == b
    stored = spark.read.parquet(path)
    assert stored.filter(F.col("symbol") == "ZZZ").count() == 1


def test_signals_daily_append_replaces_that_date(spark, sf001, store):
    a = signals.signals_daily_append(spark, sf001).count()
    b = signals.signals_daily_append(spark, sf001).count()
    assert a == b == signals.signals_latest(spark, sf001).count()
    stored = spark.read.parquet(table_location(spark, sf001, "signals"))
    assert stored.count() == a


def test_price_ingest_lands_accepted_bars_only(spark, sf001, store):
    landed = refresh.price_ingest(spark, sf001)
    tally = refresh.ingest_tally(spark, sf001).first()
    assert landed.count() == tally["bars_loaded"]
    assert tally["symbols_total"] == tally["symbols_loaded"] + tally["symbols_rejected"]
