"""Price jobs: clean bars, member bars, history for charts and the restatement audit."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwatch.operators import prices
from barwatch.plans.inputs import Inputs
from barwatch.settings import DEFAULT, Settings

# Example parameters of the symbol detail view.
EXAMPLE_SYMBOL = "AXMQB"
EXAMPLE_RUN_DATE = dt.date(2025, 10, 15)


def silver_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean daily bars: the newest landing of every (symbol, date)."""
    return Inputs(spark, data_dir).silver_prices


def active_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bars of symbols in the newest constituent snapshot: the input of every signal."""
    return Inputs(spark, data_dir).member_bars


def price_history(
    spark: SparkSession,
    data_dir: str,
    symbol: str = EXAMPLE_SYMBOL,
    run_date: dt.date = EXAMPLE_RUN_DATE,
    settings: Settings = DEFAULT,
) -> DataFrame:
    """One symbol's close and volume for the year up to the run date."""
    bars = Inputs(spark, data_dir).price_bars.filter(F.col("symbol") == F.lit(symbol))
    return prices.history_window(prices.silver_prices(bars), run_date, settings.history_days).select(
        "date", "close", "volume"
    )


def price_history_open_ended(
    spark: SparkSession,
    data_dir: str,
    symbol: str = EXAMPLE_SYMBOL,
    run_date: dt.date = EXAMPLE_RUN_DATE,
    settings: Settings = DEFAULT,
) -> DataFrame:
    """As ``price_history`` without the upper bound: the compatibility form of the chart query."""
    bars = Inputs(spark, data_dir).price_bars.filter(F.col("symbol") == F.lit(symbol))
    return prices.history_window(
        prices.silver_prices(bars), run_date, settings.history_days, open_ended=True
    ).select("date", "close", "volume")


def restatement_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars whose values changed between one landing and the next."""
    return prices.restated_bars(Inputs(spark, data_dir).price_bars)
