"""The whole analysis of one trading day, one row per screened symbol."""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwatch.operators import briefs, news, screen
from barwatch.plans.briefs import latest_news_of
from barwatch.plans.inputs import Inputs
from barwatch.plans.screens import histories_of
from barwatch.plans.signals import ranked_signals_for
from barwatch.settings import DEFAULT, Settings

# Example of a past day looked at with a lower minimum score.
EXAMPLE = Settings(run_date=dt.date(2025, 11, 13), min_score=1.0)


def run_date_analysis(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Screen, headline metrics, price history, brief and export bundle of one trading day.

    The day is the run date in ``settings``, else the latest one. Only what was known at its end
    counts: later bars and news fetched later change nothing. A day without any member's bar is
    an error; one on which no symbol passes gives no rows.
    """
    inputs = Inputs(spark, data_dir)
    settings = dataclasses.replace(settings, run_date=settings.run_date or inputs.latest_date)
    ranked = ranked_signals_for(inputs, settings.run_date, settings)
    metrics = screen.screen_overview(ranked, settings).first()  # one row
    shown = screen.daily_screen(ranked, settings)
    latest = latest_news_of(inputs, shown, settings)
    # A year of days per symbol, so each list is short.
    history = histories_of(inputs, shown, settings).groupBy("symbol").agg(
        F.array_sort(F.collect_list(F.struct("date", "close", "volume"))).alias("history")
    )
    texts = briefs.briefs(shown, news.news_summary(latest, inputs.lexicon_terms, settings)).drop("run_date")
    bundles = briefs.bundle_parts(shown, briefs.article_blocks(latest, settings)).drop("run_date")
    joined = shown.join(history, "symbol").join(texts, "symbol").join(bundles, "symbol")
    return joined.select(
        "rank", "symbol", "run_date", "interestingness_score", "event_flag_count",
        F.lit(metrics["n_passing"]).cast("long").alias("n_passing"),
        F.lit(metrics["max_score"]).cast("double").alias("max_score"),
        F.lit(metrics["mean_abs_z"]).cast("double").alias("mean_abs_z"),
        "history", "brief", "context", "news", "bundle",
    )


def analysis_of_example_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """``run_date_analysis`` of a past day with a minimum score of 1."""
    return run_date_analysis(spark, data_dir, EXAMPLE)
