"""Small inputs built inside tests."""

from __future__ import annotations

import datetime as dt

from barwatch.sources import schemas


def bars(spark, rows, ingestion_date="2025-01-10"):
    """Bronze bars from (symbol, date, open, high, low, close, volume) tuples."""
    data = [
        (s, d, float(o) if o is not None else None, float(h) if h is not None else None,
         float(lo) if lo is not None else None, float(c) if c is not None else None,
         float(c) if c is not None else None, v, ingestion_date)
        for s, d, o, h, lo, c, v in rows
    ]
    return spark.createDataFrame(data, schemas.PRICE_BARS)


def closes(spark, symbol, values, volumes=None, start=dt.date(2025, 1, 1)):
    """A daily series with open = close, high = close + 1, low = close - 1."""
    volumes = volumes or [1000] * len(values)
    rows = [
        (symbol, start + dt.timedelta(days=i), c, None if c is None else c + 1,
         None if c is None else c - 1, c, v)
        for i, (c, v) in enumerate(zip(values, volumes))
    ]
    return bars(spark, rows)


def silver(df):
    return df.drop("ingestion_date")
