"""Read the landed tables of a data folder with declared schemas.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``
(a file or a directory of part files). Declaring the schema avoids a schema
inference pass over the footers and pins the types the jobs rely on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barwatch.sources import schemas

TABLE_SCHEMAS = {
    "universe_snapshots": schemas.UNIVERSE_SNAPSHOTS,
    "price_bars": schemas.PRICE_BARS,
    "price_payloads": schemas.PRICE_PAYLOADS,
    "news_articles": schemas.NEWS_ARTICLES,
    "sentiment_lexicon": schemas.SENTIMENT_LEXICON,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table by name with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def universe_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "universe_snapshots")


def price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_bars")


def price_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_payloads")


def news_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "news_articles")


def sentiment_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sentiment_lexicon")
