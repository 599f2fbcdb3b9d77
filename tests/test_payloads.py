"""Whole-response validation, shapes and typed bars of raw price responses."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from barwatch.sources import schemas

T = dt.datetime(2026, 1, 10, 9, 30)

BAR = {"date": "2025-01-02", "open": 10, "high": 11, "low": 9, "close": 10.5, "adjClose": 10.4, "volume": 1000}


def _rows(spark, bodies, status=200):
    data = [
        (sym, "2026-01-10", T, T + dt.timedelta(seconds=i), status, body)
        for i, (sym, body) in enumerate(bodies)
    ]
    return spark.createDataFrame(data, schemas.PRICE_PAYLOADS)


@pytest.mark.parametrize(
    "text, expected",
    [("2024-01-02", dt.date(2024, 1, 2)), ("2024-01-02 00:00:00", dt.date(2024, 1, 2)),
     ("2024-01-02T10:00:00Z", dt.date(2024, 1, 2)), ("2024-02-30", None), ("20240102", None),
     ("2024-1-2", None), (None, None)],
)
def test_iso_day_parse(spark, text, expected):
    from barwatch.functions.dates import iso_text_to_date

    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(iso_text_to_date(F.col("t")).alias("d")).first()["d"] == expected
