"""Screen and report jobs over the latest day and over all history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwatch.operators import briefs, prices, screen, signals
from barwatch.plans.inputs import Inputs
from barwatch.plans.prices import EXAMPLE_SYMBOL
from barwatch.plans.signals import ranked_signals_for
from barwatch.settings import DEFAULT, Settings


def _latest(inputs: Inputs, settings: Settings) -> DataFrame:
    return ranked_signals_for(inputs, settings.run_date or inputs.latest_date, settings)


def _all_dates(inputs: Inputs, settings: Settings) -> DataFrame:
    return signals.all_dates_signals(inputs.member_bars, settings.over_all_dates())


def daily_screen(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """The latest day's highest-scoring member symbols that reach the minimum score."""
    return screen.daily_screen(_latest(Inputs(spark, data_dir), settings), settings)


def screen_overview(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Passing-row count, best shown score and mean |z| of the shown rows."""
    return screen.screen_overview(_latest(Inputs(spark, data_dir), settings), settings)


def screen_backfill_top(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Each trading day's ten most interesting member symbols over all history."""
    return screen.backfill_top(_all_dates(Inputs(spark, data_dir), settings), settings)


def daily_screen_all_dates(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """The daily screen for every trading day of history."""
    return screen.daily_screen_by_date(_all_dates(Inputs(spark, data_dir), settings), settings)


def cross_events(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Every 200-bar moving-average cross over all history."""
    return screen.cross_events(_all_dates(Inputs(spark, data_dir), settings))


def event_days(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Every symbol-day on which an event flag fired."""
    return screen.event_days(_all_dates(Inputs(spark, data_dir), settings))


def market_breadth(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Per trading day: new highs and lows, crosses, sharp moves and heavy volume."""
    return screen.market_breadth(_all_dates(Inputs(spark, data_dir), settings))


def sector_screen_summary(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """The latest day's signals summarised by sector."""
    inputs = Inputs(spark, data_dir)
    return screen.sector_summary(_latest(inputs, settings), inputs.silver_universe, settings)


def top_movers_by_sector(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """The three highest-scoring member symbols of each sector on the latest day."""
    inputs = Inputs(spark, data_dir)
    return screen.sector_top_movers(_latest(inputs, settings), inputs.silver_universe, settings)


def symbol_detail(
    spark: SparkSession, data_dir: str, symbol: str = EXAMPLE_SYMBOL, settings: Settings = DEFAULT
) -> DataFrame:
    """One symbol's latest-day feature row as a JSON document."""
    return screen.feature_document(_latest(Inputs(spark, data_dir), settings), symbol)


def move_size_label(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """The worded size of each latest-day move."""
    return briefs.move_size_labels(_latest(Inputs(spark, data_dir), settings))


def signal_text_formats(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Return, z-score and relative volume of each latest-day row as the briefs print them."""
    return briefs.text_formats(_latest(Inputs(spark, data_dir), settings))


def flag_phrases(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """The flag phrases, clause and bullets of each latest-day row."""
    return briefs.flag_phrases(_latest(Inputs(spark, data_dir), settings))


def screened_histories(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """The year of price history up to the run date of every symbol passing the latest screen.

    The screen holds at most ``top_n`` symbols, so it is broadcast to the bar scan.
    """
    inputs = Inputs(spark, data_dir)
    return histories_of(inputs, screen.daily_screen(_latest(inputs, settings), settings), settings)


def histories_of(inputs: Inputs, shown: DataFrame, settings: Settings) -> DataFrame:
    """The year of clean bars up to the run date of each screened symbol."""
    # Before the landings are reconciled, so that only the screened symbols' bars are shuffled.
    landed = prices.typed_bronze(inputs.price_bars).join(F.broadcast(shown.select("symbol")), "symbol", "left_semi")
    run_date = settings.run_date or inputs.latest_date
    window = prices.history_window(prices.silver_prices(landed), run_date, settings.history_days)
    return window.select("symbol", "date", "close", "volume")


def scan_top10(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """The latest day's ten most interesting member symbols, no score threshold: the console scan."""
    rows = _latest(Inputs(spark, data_dir), settings)
    return rows.filter(F.col("rank") <= settings.backfill_top_n).select(
        "rank", "symbol", "run_date", "interestingness_score", "event_flag_count", "z_ret_1d", "rvol_60",
        "ret_1d",
    )
