"""Brief jobs: markdown briefs, article snippets, cards, export blocks and backfills."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwatch.functions.dates import utc_date
from barwatch.operators import briefs, news, screen, signals
from barwatch.plans.inputs import Inputs
from barwatch.plans.signals import ranked_signals_for
from barwatch.settings import DEFAULT, Settings
from barwatch.storage import ensure_checkpoint_dir, table_location


def article_snippets(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """List and export snippets of each latest-response article with text."""
    return briefs.snippets(news.latest_fetch(Inputs(spark, data_dir).news_articles, settings), settings)


def article_cards(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Display cards of each latest-response article."""
    return briefs.article_cards(news.latest_fetch(Inputs(spark, data_dir).news_articles, settings), settings)


def article_blocks(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Numbered plain-text article blocks per symbol for the export bundle."""
    return briefs.article_blocks(news.latest_fetch(Inputs(spark, data_dir).news_articles, settings), settings)


def signals_with_news(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Each latest-day signal row with its symbol's latest articles, kept when there are none."""
    inputs = Inputs(spark, data_dir)
    rows = ranked_signals_for(inputs, settings.run_date or inputs.latest_date, settings)
    return briefs.signals_with_articles(rows, news.latest_fetch(inputs.news_articles, settings))


def latest_news_of(inputs: Inputs, shown: DataFrame, settings: Settings) -> DataFrame:
    """The latest response of the screened symbols, at most ``top_n``, and of no others."""
    symbols = F.broadcast(shown.select("symbol"))
    return news.latest_fetch(inputs.news_articles.join(symbols, "symbol", "left_semi"), settings)


def symbol_summary_briefs(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """The markdown brief of each symbol on the latest day's screen."""
    inputs = Inputs(spark, data_dir)
    shown = screen.daily_screen(ranked_signals_for(inputs, settings.run_date or inputs.latest_date, settings), settings)
    latest = latest_news_of(inputs, shown, settings)
    summary = news.news_summary(latest, inputs.lexicon_terms, settings)
    return briefs.briefs(shown, summary)


def fetch_as_of_day(news_rows: DataFrame, keys: DataFrame) -> DataFrame:
    """For each (symbol, run_date) key, the latest fetch made by the end of that UTC day.

    Fetches are first reduced to the last one of each (symbol, UTC day), a
    partially aggregated step, so a symbol's rows in the as-of window are
    bounded by the calendar rather than by its article count. Keys then take
    the last fetch at or before their day.
    """
    daily = (
        news_rows.groupBy("symbol", utc_date(F.col("fetched_at")).alias("day"))
        .agg(F.max(F.struct("fetched_at", "fetch_id")).alias("f"))
        .select("symbol", "day", F.col("f.fetch_id").alias("fetch_id"), F.lit(0).alias("is_key"))
    )
    wanted = keys.select(
        "symbol", F.col("run_date").alias("day"), F.lit(None).cast("long").alias("fetch_id"),
        F.lit(1).alias("is_key"),
    )
    w = Window.partitionBy("symbol").orderBy("day", "is_key").rowsBetween(Window.unboundedPreceding, 0)
    both = daily.unionByName(wanted).withColumn("as_of", F.last("fetch_id", ignorenulls=True).over(w))
    return both.filter(F.col("is_key") == 1).select(
        "symbol", F.col("day").alias("run_date"), F.col("as_of").alias("fetch_id")
    ).filter(F.col("fetch_id").isNotNull())


def briefs_backfill(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Markdown briefs of every past day's screen, with the news known by the end of that day."""
    inputs = Inputs(spark, data_dir)
    all_rows = signals.all_dates_signals(inputs.member_bars, settings.over_all_dates())
    # At most top_n rows per day, read twice below: checkpointed so the windows run once.
    ensure_checkpoint_dir(spark)
    shown = screen.daily_screen_by_date(all_rows, settings).checkpoint(eager=True)
    keys = shown.select("symbol", "run_date")
    as_of = fetch_as_of_day(inputs.news_articles, keys)
    # Several run dates may share one fetch; its sentence is written once and joined to them.
    chosen = as_of.select("symbol", "fetch_id").distinct()
    articles = (
        inputs.news_articles.filter(F.col("pos") < F.lit(settings.news_limit))
        .join(chosen, ["symbol", "fetch_id"], "left_semi")
        .dropDuplicates(["fetch_id", "pos"])
    )
    of_fetch = news.news_summary(articles, inputs.lexicon_terms, settings, keys=("symbol", "fetch_id"))
    summary = as_of.join(of_fetch, ["symbol", "fetch_id"]).drop("fetch_id")
    return briefs.briefs(shown, summary, keys=("symbol", "run_date")).select("run_date", "symbol", "brief")


def export_bundles(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """The plain-text export bundle of each symbol on the latest day's screen."""
    inputs = Inputs(spark, data_dir)
    shown = screen.daily_screen(ranked_signals_for(inputs, settings.run_date or inputs.latest_date, settings), settings)
    blocks = briefs.article_blocks(latest_news_of(inputs, shown, settings), settings)
    return briefs.export_bundles(shown, blocks)


def brief_files(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Write each screened symbol's brief and bundle as text files by run date and symbol.

    A rerun replaces the files of its own run date and symbols only. Returns the
    stored files, one row each, read back whole.
    """
    inputs = Inputs(spark, data_dir)
    shown = screen.daily_screen(ranked_signals_for(inputs, settings.run_date or inputs.latest_date, settings), settings)
    latest = latest_news_of(inputs, shown, settings)
    summary = news.news_summary(latest, inputs.lexicon_terms, settings)
    brief_rows = briefs.briefs(shown, summary)
    bundles = briefs.export_bundles(shown, briefs.article_blocks(latest, settings))
    text = brief_rows.join(bundles.select("symbol", "bundle"), "symbol").select(
        "run_date", "symbol", F.concat(F.col("brief"), F.lit("\n\n"), F.col("bundle")).alias("value")
    )
    path = table_location(spark, data_dir, "exports/briefs")
    (
        text.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_date", "symbol")
        .text(path)
    )
    # A declared type keeps a symbol such as 0700 as it is.
    stored = spark.read.schema("value string, run_date string, symbol string").text(path, wholetext=True)
    today = stored.withColumn("run_date", F.col("run_date").cast("date")).filter(F.col("run_date") == F.lit(settings.run_date or inputs.latest_date))
    current = F.broadcast(shown.select("symbol"))
    return today.join(current, "symbol", "left_semi").select("run_date", "symbol", F.col("value").alias("text"))
