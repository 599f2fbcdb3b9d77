"""News jobs: latest responses, normalized fields, sentiment, skew, headlines and history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from barwatch.functions.dates import utc_date
from barwatch.operators import news
from barwatch.plans.inputs import Inputs
from barwatch.settings import DEFAULT, Settings
from barwatch.sources.news_payloads import articles_from_responses
from barwatch.sources.schemas import ARTICLE_CONTENT_COLUMNS, NEWS_ARTICLES
from barwatch.storage import table_exists, table_location

BRONZE_NEWS = "bronze_news"
RESPONSE_KEY = ["fetch_id", "symbol", "fetched_at"]
LANDED_NEWS = StructType([*NEWS_ARTICLES.fields, StructField("fetch_day", DateType(), True)])


def news_latest_fetch(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Each symbol's most recent news response, capped at the article limit."""
    rows = news.latest_fetch(Inputs(spark, data_dir).news_articles, settings)
    return rows.select("symbol", "pos", "fetch_id", "fetched_at", *ARTICLE_CONTENT_COLUMNS)


def news_article_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article fields with their defaults and fallbacks."""
    return news.article_fields(Inputs(spark, data_dir).news_articles)


def publication_time_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every article's publication time parsed leniently; failures are null."""
    rows = news.with_published_ts(news.distinct_rows(Inputs(spark, data_dir).news_articles))
    return rows.select("fetch_id", "pos", "published", "published_ts")


def article_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword sentiment of every article."""
    inputs = Inputs(spark, data_dir)
    scored = news.with_sentiment(news.distinct_rows(inputs.news_articles), inputs.lexicon_terms)
    return scored.select("fetch_id", "pos", "symbol", "sentiment")


def _scored_latest(inputs: Inputs, settings: Settings) -> DataFrame:
    latest = news.latest_fetch(inputs.news_articles, settings)
    return news.with_published_ts(news.with_sentiment(latest, inputs.lexicon_terms))


def symbol_news_tally(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Latest-response articles of each symbol counted by sentiment sign."""
    return news.sentiment_tally(_scored_latest(Inputs(spark, data_dir), settings))


def symbol_news_skew(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Positive, negative, mixed or no news flow for every member symbol."""
    inputs = Inputs(spark, data_dir)
    tally = news.sentiment_tally(_scored_latest(inputs, settings))
    return news.news_skew(inputs.members, tally)


def notable_headlines(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Each symbol's notable headlines, newest and strongest first."""
    return news.notable_headlines(_scored_latest(Inputs(spark, data_dir), settings), settings)


def headline_themes(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Each symbol's notable headlines joined into one themes string."""
    heads = news.notable_headlines(_scored_latest(Inputs(spark, data_dir), settings), settings)
    return news.headline_themes(heads)


def news_sentence(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Each member symbol's one-sentence news summary."""
    inputs = Inputs(spark, data_dir)
    latest = news.latest_fetch(inputs.news_articles, settings)
    summary = news.news_summary(latest, inputs.lexicon_terms, settings)
    return news.member_news_sentences(inputs.members, summary)


def daily_news_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """News volume and sentiment per symbol and publication day over all history."""
    inputs = Inputs(spark, data_dir)
    return news.daily_sentiment(inputs.news_articles, inputs.lexicon_terms)


def news_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles repeated across fetches collapsed into one row each."""
    return news.deduplicated_articles(Inputs(spark, data_dir).news_articles)


def land_news(spark: SparkSession, data_dir: str, responses: DataFrame) -> DataFrame:
    """Land raw news responses in the stored news table; returns their stored articles.

    ``responses`` holds ``fetch_id``, ``symbol``, ``fetched_at`` and ``body``. A response never
    changes once fetched, so only those that the table lacks are added, to the partition of
    their UTC day, and a rerun adds nothing. Each response is written whole by one task: after
    an interrupted run, the next one adds just the missing ones.
    """
    path = table_location(spark, data_dir, BRONZE_NEWS)
    asked = responses.dropDuplicates(RESPONSE_KEY).withColumn("fetch_day", utc_date(F.col("fetched_at")))
    span = asked.agg(F.min("fetch_day").alias("first"), F.max("fetch_day").alias("last")).first()

    def landed() -> DataFrame:
        # The days are literals, so other partitions are not even listed.
        stored = spark.read.schema(LANDED_NEWS).parquet(path)
        return stored.filter(F.col("fetch_day").between(F.lit(span["first"]), F.lit(span["last"])))

    missing = asked
    if table_exists(spark, path):
        missing = asked.join(landed().select(*RESPONSE_KEY).distinct(), RESPONSE_KEY, "left_anti")
    # Responses of one day meet first, in tasks of even size, so that a day gets few files.
    gathered = missing.hint("rebalance", "fetch_day")
    articles = articles_from_responses(gathered).withColumn("fetch_day", utc_date(F.col("fetched_at")))
    articles.write.mode("append").partitionBy("fetch_day").parquet(path)
    if not table_exists(spark, path):
        return spark.createDataFrame([], NEWS_ARTICLES)
    keys = asked.select(*RESPONSE_KEY)
    stored = landed()
    # Mostly all of these days' responses were asked for; the keys alone tell, and the texts need no shuffle.
    if not stored.select(*RESPONSE_KEY).distinct().join(keys, RESPONSE_KEY, "left_anti").isEmpty():
        stored = stored.join(keys, RESPONSE_KEY, "left_semi")
    return stored.select(*NEWS_ARTICLES.names)
