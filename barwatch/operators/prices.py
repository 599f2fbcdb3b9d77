"""Bronze price landings to clean daily bars, and the audit of restated bars."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwatch.errors import EmptyInputError
from barwatch.functions.ranking import with_position
from barwatch.operators.universe import ingestion_day
from barwatch.sources.schemas import BAR_VALUE_COLUMNS, SILVER_PRICE_COLUMNS

# Order that decides between different rows of one landing for one bar:
# largest volume, then close, high, low, open and adjusted close, nulls lowest.
LANDING_TIE_ORDER = ["volume", "close", "high", "low", "open", "adj_close"]


def silver_prices(bronze: DataFrame) -> DataFrame:
    """One row per (symbol, date) from the newest landing of that bar."""
    return newest_bars(bronze).drop("ingestion_date")


def newest_bars(bronze: DataFrame) -> DataFrame:
    """``silver_prices`` with the landing day of each bar, so that later landings can be merged in.

    The newest bars of some landings, united with other landings, have the same newest bars as
    all these landings. ``max`` over a struct led by the landing day picks the newest landing and
    then the tie order, with nulls lowest; it is a plain aggregate, so copies
    and older landings collapse map-side before the shuffle.
    """
    best = bronze.groupBy("symbol", "date").agg(
        F.max(
            F.struct(ingestion_day(bronze).alias("landing"), *[F.col(c) for c in LANDING_TIE_ORDER])
        ).alias("b")
    )
    values = [F.col(f"b.{c}").alias(c) for c in BAR_VALUE_COLUMNS]
    return best.select("symbol", "date", *values, F.col("b.landing").alias("ingestion_date"))


def member_bars(silver: DataFrame, members: DataFrame) -> DataFrame:
    """Clean bars of the given member symbols; each bar once, no universe column added."""
    return silver.join(members.select("symbol").distinct(), "symbol", "left_semi")


def latest_bar_date(bars: DataFrame) -> dt.date:
    """The latest trading day among the bars; an empty table is an error."""
    row = bars.select(F.max("date").alias("d")).first()
    if row is None or row["d"] is None:
        raise EmptyInputError("the price table holds no bar")
    return row["d"]


def trading_days(bars: DataFrame) -> DataFrame:
    """Distinct trading days, newest first, numbered from 1."""
    days = bars.select("date").filter(F.col("date").isNotNull()).distinct()
    return with_position(days, [F.col("date").desc()])


def history_window(
    silver: DataFrame, run_date: dt.date, days: int, open_ended: bool = False
) -> DataFrame:
    """Bars from ``days`` before ``run_date`` through it, both ends included.

    With ``open_ended`` the upper bound is dropped (the compatibility form of the chart).
    Both bounds are literals, so they reach the Parquet scan as pushed filters.
    """
    start = run_date - dt.timedelta(days=days)
    cond = F.col("date") >= F.lit(start)
    if not open_ended:
        cond = cond & (F.col("date") <= F.lit(run_date))
    return silver.filter(cond)


def restated_bars(bronze: DataFrame) -> DataFrame:
    """Bars whose values changed between one landing and the next later one."""
    per_landing = bronze.groupBy("symbol", "date", ingestion_day(bronze).alias("landing")).agg(
        F.max(F.struct(*[F.col(c) for c in LANDING_TIE_ORDER])).alias("b")
    )
    w = Window.partitionBy("symbol", "date").orderBy("landing")
    paired = per_landing.select(
        "symbol",
        "date",
        F.lag("landing").over(w).alias("prev_ingestion_date"),
        F.col("landing").alias("ingestion_date"),
        F.lag("b").over(w).alias("prev"),
        "b",
    ).filter(F.col("prev_ingestion_date").isNotNull())
    changed = None
    for c in BAR_VALUE_COLUMNS:
        diff = ~F.col(f"prev.{c}").eqNullSafe(F.col(f"b.{c}"))
        changed = diff if changed is None else (changed | diff)
    return paired.filter(changed).select(
        "symbol",
        "date",
        "prev_ingestion_date",
        "ingestion_date",
        F.col("prev.close").alias("prev_close"),
        F.col("b.close").alias("close"),
        F.col("prev.volume").alias("prev_volume"),
        F.col("b.volume").alias("volume"),
    )


def typed_bronze(bronze: DataFrame) -> DataFrame:
    """Bronze rows with the landing day as a date."""
    return bronze.select(*SILVER_PRICE_COLUMNS, ingestion_day(bronze).alias("ingestion_date"))
