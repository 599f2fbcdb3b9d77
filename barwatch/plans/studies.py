"""Study jobs over all of history: catalysts, further signals, event outcomes, own moves and price flaws."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwatch.operators import news, price_quality, signals, studies
from barwatch.plans.inputs import Inputs
from barwatch.settings import DEFAULT, Settings


def _member_articles(inputs: Inputs) -> DataFrame:
    return news.dated_articles(inputs.news_articles.join(inputs.members, "symbol", "left_semi"))


def move_catalysts(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Every event day of history with the news published around it, weekends included."""
    inputs = Inputs(spark, data_dir)
    events = signals.all_dates_signals(inputs.member_bars, settings.over_all_dates()).filter("event_flag_count > 0")
    bars = inputs.member_bars.select("symbol", F.col("date").alias("run_date"))
    return studies.move_catalysts(events, bars, news.with_sentiment(_member_articles(inputs), inputs.lexicon_terms))


def configured_signals(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Opening gaps, volume spikes, relative strength and news intensity over all history."""
    inputs = Inputs(spark, data_dir)
    news_days = _member_articles(inputs).groupBy("symbol", "pub_date").agg(F.count(F.lit(1)).alias("n_articles"))
    return studies.configured_signals(inputs.member_bars, news_days, settings.over_all_dates())


def event_study(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """How prices went on after each kind of event flag, compared with the whole universe."""
    return studies.event_study(signals.all_dates_signals(Inputs(spark, data_dir).member_bars, settings.over_all_dates()))


def market_relative_moves(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Every daily return against its market and sector, scored against the symbol's past."""
    inputs = Inputs(spark, data_dir)
    rows = signals.all_dates_signals(inputs.member_bars, settings.over_all_dates())
    return studies.market_relative_moves(rows, inputs.silver_universe, settings)


def price_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing days and values, impossible prices and days without trade among the clean bars."""
    return price_quality.price_quality_audit(Inputs(spark, data_dir).silver_prices)
