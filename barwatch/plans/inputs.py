"""Shared derivations of the landed tables used by many jobs."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from barwatch.operators import news, prices, universe
from barwatch.sources import tables


class Inputs:
    """Lazy views of one data folder: raw tables, silver tables and member bars."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    @cached_property
    def universe_snapshots(self) -> DataFrame:
        return tables.universe_snapshots(self.spark, self.data_dir)

    @cached_property
    def price_bars(self) -> DataFrame:
        return tables.price_bars(self.spark, self.data_dir)

    @cached_property
    def price_payloads(self) -> DataFrame:
        return tables.price_payloads(self.spark, self.data_dir)

    @cached_property
    def news_articles(self) -> DataFrame:
        return tables.news_articles(self.spark, self.data_dir)

    @cached_property
    def lexicon_terms(self) -> list[tuple[str, int]]:
        return news.lexicon_terms(tables.sentiment_lexicon(self.spark, self.data_dir))

    @cached_property
    def newest_universe_day(self) -> dt.date:
        return universe.newest_day(self.universe_snapshots)

    @cached_property
    def members(self) -> DataFrame:
        """Distinct symbols of the newest constituent snapshot."""
        return universe.member_symbols(self.universe_snapshots, self.newest_universe_day)

    @cached_property
    def silver_universe(self) -> DataFrame:
        return universe.silver_universe(self.universe_snapshots)

    @cached_property
    def silver_prices(self) -> DataFrame:
        return prices.silver_prices(self.price_bars)

    @cached_property
    def member_bars(self) -> DataFrame:
        """Clean bars of member symbols; the member filter runs before the dedup shuffle."""
        return prices.silver_prices(prices.member_bars(self.price_bars, self.members))

    @cached_property
    def latest_date(self) -> dt.date:
        """Latest trading day over all bars, member or not (equal to the silver maximum)."""
        return prices.latest_bar_date(self.price_bars)

    @cached_property
    def latest_news(self) -> DataFrame:
        return news.latest_fetch(self.news_articles)
