"""Signal jobs: the daily anomaly scan, one past day, all history and the compatibility forms."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwatch.functions.ranking import top_per_group
from barwatch.operators import prices, screen, signals, universe
from barwatch.plans.inputs import Inputs
from barwatch.settings import DEFAULT, Settings
from barwatch.sources.schemas import SIGNAL_COLUMNS
from barwatch.storage import ensure_checkpoint_dir, replace_partition, table_location

# Example past day for the single-date job.
EXAMPLE_RUN_DATE = dt.date(2025, 10, 15)


def ranked_signals_for(
    inputs: Inputs, run_date: dt.date, settings: Settings = DEFAULT, legacy_cross: bool = False
) -> DataFrame:
    """Ranked signal rows of one date; no member bar on that date is an error."""
    rows = signals.signals_on_date(inputs.member_bars, run_date, settings, legacy_cross)
    return screen.ranked(rows, require_rows=f"no member symbol has a bar on {run_date}")


def signals_latest(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Score and rank every member symbol on the latest trading day."""
    inputs = Inputs(spark, data_dir)
    return ranked_signals_for(inputs, settings.run_date or inputs.latest_date, settings)


def signals_for_date(
    spark: SparkSession, data_dir: str, run_date: dt.date = EXAMPLE_RUN_DATE, settings: Settings = DEFAULT
) -> DataFrame:
    """Ranked signal rows of one chosen past day; later bars never change them."""
    return ranked_signals_for(Inputs(spark, data_dir), run_date, settings)


def signals_legacy_cross(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """The latest-day scan with the previous-bar comparison nulled, so crosses never fire."""
    inputs = Inputs(spark, data_dir)
    return ranked_signals_for(inputs, settings.run_date or inputs.latest_date, settings, legacy_cross=True)


def signals_legacy_universe(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """The latest-day scan where every universe row joins the bars and repeats them.

    Each bar appears once per universe row of its symbol; frames then count the
    repeated rows. One row per symbol survives, the highest score.
    """
    inputs = Inputs(spark, data_dir)
    run_date = settings.run_date or inputs.latest_date
    rows = universe.silver_universe_all_rows(inputs.universe_snapshots).select("symbol")
    # No frame reaches behind a symbol's last bars, so only these are repeated.
    bars = inputs.silver_prices.filter(F.col("date") <= F.lit(run_date))
    recent = top_per_group(bars, ["symbol"], [F.desc("date")], settings.widest_frame, "_age").drop("_age")
    repeated = recent.join(rows, "symbol")
    scored = signals.all_dates_signals(repeated, settings).filter(F.col("run_date") == F.lit(run_date))
    # Ranking samples its input, so the windows over repeated bars are kept from running twice.
    ensure_checkpoint_dir(spark)
    best = signals.best_row_per_symbol_date(scored).checkpoint(eager=True)
    return screen.ranked(best, require_rows=f"no symbol has a bar on {run_date}")


def signals_all_dates(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """The full signal row of every clean bar of every member symbol."""
    return signals.all_dates_signals(Inputs(spark, data_dir).member_bars, settings.over_all_dates())


def signals_daily_append(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Store one day's ranked rows, by default the latest day's, as that run date's partition of the signals table.

    A rerun for the same date replaces exactly that partition; other dates stay.
    """
    inputs = Inputs(spark, data_dir)
    run_date = settings.run_date or inputs.latest_date
    rows = ranked_signals_for(inputs, run_date, settings)
    path = table_location(spark, data_dir, "signals")
    replace_partition(rows, path, "run_date")
    stored = spark.read.parquet(path).filter(F.col("run_date") == F.lit(run_date))
    return stored.select(*SIGNAL_COLUMNS, "rank")


def run_date_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default run date: the latest trading day among the clean bars."""
    inputs = Inputs(spark, data_dir)
    inputs.latest_date  # raises on an empty table
    return inputs.price_bars.agg(F.max("date").alias("run_date"))


def available_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trading days available for analysis, newest first."""
    return prices.trading_days(Inputs(spark, data_dir).price_bars)
