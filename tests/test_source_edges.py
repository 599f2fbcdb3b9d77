"""Responses, phrase lists, times and folders that are easily misread."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from sql_compare import mismatches

from barwatch.functions.timeparse import parse_publication_time
from barwatch.operators.news import sentiment_score
from barwatch.plans import briefs, refresh, signals
from barwatch.sources import tables
from barwatch.storage import replace_day, table_location
from barwatch.streaming import signals_stream


@pytest.fixture()
def store(spark, scratch_dir):
    spark.conf.set("barwatch.store.dir", os.path.join(scratch_dir, "store"))
    yield scratch_dir
    spark.conf.unset("barwatch.store.dir")


def test_stream_reads_a_folder_of_part_files_by_uri(spark, sf0001, store):
    data = os.path.join(store, "data")
    for name in ("universe_snapshots", "price_bars"):
        tables.read_table(spark, sf0001, name).repartition(3).write.parquet(tables.table_path(data, name))
    got = signals_stream.signals_stream(spark, "file://" + data).toPandas()
    assert len(got) > 0
    assert mismatches(got, signals.signals_all_dates(spark, data).toPandas()) == []


def test_sentiment_is_the_same_for_long_and_short_phrase_lists(spark):
    # Made-up headlines.
    rows = [("Profit UP, outlook cut", "strong demand"), (None, "lawsuit"), ("", None), ("up up", "up")]
    terms = [("up", 1), ("strong", 1), ("cut", -1), ("lawsuit", -1), ('a "quoted" phrase', 1)]
    df = spark.createDataFrame(rows, "title string, text string")
    short, long = (sentiment_score(F.col("title"), F.col("text"), terms, n) for n in (99, 0))
    assert [tuple(r) for r in df.select(short, long).collect()] == [(1, 1), (-1, -1), (0, 0), (1, 1)]
    many = terms + [(f"phrase {k}", 1) for k in range(20_000)]
    assert df.select(sentiment_score(F.col("title"), F.col("text"), many)).first()[0] == 1


def test_only_bar_objects_give_rows(spark, store):
    # Made-up responses.
    bodies = ['{"error": "slow down"}', "[1, 2]", "[]", '{"historical": []}', '[1, {"date": "2025-01-02", "close": 3}]']
    at = dt.datetime(2026, 1, 10, 9)
    rows = [(f"S{k}", "2026-01-10", at, at, 200, b) for k, b in enumerate(bodies)]
    schema = "symbol string, ingestion_date string, run_started_at timestamp, requested_at timestamp, status int, body string"
    data = os.path.join(store, "data")
    spark.createDataFrame(rows, schema).write.parquet(tables.table_path(data, "price_payloads"))
    assert sorted(r["symbol"] for r in refresh.adj_close_resolution(spark, data).collect()) == ["S2", "S3"]
    assert [(r["symbol"], r["pos"], r["close"]) for r in refresh.bar_typing(spark, data).collect()] == [("S4", 1, 3.0)]


def test_a_day_is_replaced_by_no_rows(spark, store):
    path = os.path.join(store, "rejects")
    df = spark.createDataFrame([("BB", "2026-01-10")], "symbol string, ingestion_date string")
    replace_day(df, path, "ingestion_date", "2026-01-10")
    replace_day(df, path, "ingestion_date", "2026-01-09")
    replace_day(df.limit(0), path, "ingestion_date", "2026-01-10")
    assert [str(r["ingestion_date"]) for r in spark.read.parquet(path).collect()] == ["2026-01-09"]


def test_publication_times_are_strict_about_names(spark):
    texts = {
        "Tue, 05 Mar 2024 14:03:00 GMT": dt.datetime(2024, 3, 5, 14, 3),
        "Wed, 05 Mar 2024 14:03:00 GMT": None,
        "Tue, 05 Mar 2024 14:03:00 UTC": None,
        "Xyz, 05 Mar 2024 14:03:00 GMT": None,
    }
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_publication_time(F.col("t")).alias("p"))
    assert {r["t"]: r["p"] and r["p"].replace(tzinfo=None) for r in df.collect()} == texts


def test_brief_files_are_those_of_the_current_screen(spark, data_root, store):
    data = os.path.join(data_root, "sf0.1")
    first = briefs.brief_files(spark, data).collect()
    day = first[0]["run_date"]
    path = table_location(spark, data, "exports/briefs")
    stale = spark.createDataFrame([("old", day, "0700")], "value string, run_date date, symbol string")
    stale.write.mode("append").partitionBy("run_date", "symbol").text(path)
    again = briefs.brief_files(spark, data)
    assert sorted(r["symbol"] for r in again.collect()) == sorted(r["symbol"] for r in first)
    assert dict(again.dtypes)["symbol"] == "string"
