"""News articles: latest responses, field fallbacks, keyword sentiment and summaries.

Articles recur across fetches, and one symbol may own a large share of them.
Per-symbol work therefore runs as aggregates (partially combined before any
shuffle) or on the latest response only, which is capped at ``news_limit``
articles per symbol.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwatch.functions.dates import utc_date, utc_midnight
from barwatch.functions.text import first_non_empty, is_blank, strip_trailing_marks
from barwatch.functions.timeparse import parse_publication_time
from barwatch.settings import DEFAULT, Settings
from barwatch.sources.schemas import ARTICLE_CONTENT_COLUMNS

# Up to this many phrases are compiled into one expression each; more go through one array.
COMPILED_PHRASES = 200

NO_NEWS_SENTENCE = "No recent headlines were available in the last few days."


def distinct_rows(news: DataFrame) -> DataFrame:
    """One row per (fetch_id, pos); rows sharing that key are copies."""
    return news.dropDuplicates(["fetch_id", "pos"])


def latest_fetch(news: DataFrame, settings: Settings = DEFAULT, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Each symbol's most recent response (largest fetched_at, then fetch_id), capped.

    With a run date in ``settings``, responses fetched after that UTC day are unknown.
    The choice is one aggregate per symbol; the articles are then picked with a
    semi-join on the chosen fetch ids, so a symbol with a large share of the
    articles never lands whole in one task.
    """
    if settings.run_date is not None:
        news = news.filter(F.col("fetched_at") < utc_midnight(F.lit(settings.run_date + dt.timedelta(days=1))))
    chosen = news.groupBy(*keys).agg(F.max(F.struct("fetched_at", "fetch_id")).alias("m")).select(
        *keys, F.col("m.fetch_id").alias("fetch_id")
    )
    return distinct_rows(
        news.filter(F.col("pos") < F.lit(settings.news_limit)).join(
            chosen, [*keys, "fetch_id"], "left_semi"
        )
    )


def with_fields(news: DataFrame) -> DataFrame:
    """Add normalized fields: title and text default to '', publication time and publisher fall back."""
    return news.withColumns(
        {
            "title_n": F.coalesce(F.col("title"), F.lit("")),
            "text_n": F.coalesce(F.col("text"), F.lit("")),
            "published": first_non_empty(F.col("publishedDate"), F.col("published_at")),
            "publisher": first_non_empty(F.col("site"), F.col("source")),
        }
    )


def article_fields(news: DataFrame) -> DataFrame:
    return with_fields(distinct_rows(news)).select(
        "fetch_id",
        "pos",
        "symbol",
        F.col("title_n").alias("title"),
        F.col("text_n").alias("text"),
        "published",
        "publisher",
    )


def with_published_ts(news: DataFrame) -> DataFrame:
    if "published" not in news.columns:
        news = with_fields(news)
    return news.withColumn("published_ts", parse_publication_time(F.col("published")))


def lexicon_terms(lexicon: DataFrame) -> list[tuple[str, int]]:
    """The phrase list, of any length, as (phrase, polarity) pairs."""
    rows = lexicon.select("phrase", "polarity").collect()
    return [(r["phrase"].lower(), int(r["polarity"])) for r in rows if r["phrase"] is not None]


def sentiment_score(
    title: Column, text: Column, terms: Sequence[tuple[str, int]], compiled: int = COMPILED_PHRASES
) -> Column:
    """Phrases present in 'title text' (lower-cased): +1 per positive, -1 per negative.

    Substring matches, each phrase counted once, no negation handling.
    """
    content = F.lower(F.concat(F.coalesce(title, F.lit("")), F.lit(" "), F.coalesce(text, F.lit(""))))
    if len(terms) > compiled:
        listed = F.from_json(F.lit(json.dumps([{"p": p, "s": s} for p, s in terms])), "array<struct<p: string, s: int>>")
        present = F.filter(listed, lambda t: content.contains(t.p))
        return F.aggregate(present, F.lit(0), lambda total, t: total + t.s)
    score = F.lit(0)
    for phrase, polarity in terms:
        score = score + F.when(content.contains(F.lit(phrase)), F.lit(polarity)).otherwise(F.lit(0))
    return score.cast("int")


def with_sentiment(news: DataFrame, terms: Sequence[tuple[str, int]]) -> DataFrame:
    return news.withColumn("sentiment", sentiment_score(F.col("title"), F.col("text"), terms))


def sentiment_tally(scored: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Counts of articles by sentiment sign."""
    s = F.col("sentiment")
    return scored.groupBy(*keys).agg(
        F.count_if(s > 0).alias("n_positive"),
        F.count_if(s < 0).alias("n_negative"),
        F.count_if(s == 0).alias("n_neutral"),
        F.count(F.lit(1)).alias("n_articles"),
    )


def skew_label(n_positive: Column, n_negative: Column, n_articles: Column) -> Column:
    return (
        F.when(F.coalesce(n_articles, F.lit(0)) == 0, F.lit("none"))
        .when(n_positive > n_negative, F.lit("positive"))
        .when(n_negative > n_positive, F.lit("negative"))
        .otherwise(F.lit("mixed"))
    )


def news_skew(members: DataFrame, tally: DataFrame) -> DataFrame:
    """Skew of each member symbol's latest news; 'none' without articles."""
    t = members.select("symbol").distinct().join(tally, "symbol", "left")
    return t.select(
        "symbol",
        skew_label(F.col("n_positive"), F.col("n_negative"), F.col("n_articles")).alias("skew"),
        F.coalesce(F.col("n_articles"), F.lit(0).cast("long")).alias("n_articles"),
    )


def notable_headlines(
    scored: DataFrame, settings: Settings = DEFAULT, keys: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Newest first, then strongest sentiment, then response order; cut, then drop empty titles.

    Groups are one latest response each, so at most ``news_limit`` rows.
    """
    if "published_ts" not in scored.columns:
        scored = with_published_ts(scored)
    w = Window.partitionBy(*keys).orderBy(
        F.col("published_ts").desc_nulls_last(), F.abs(F.col("sentiment")).desc(), F.col("pos").asc()
    )
    return (
        scored.withColumn("position", F.row_number().over(w).cast("int"))
        .filter(F.col("position") <= settings.headline_count)
        .filter(~is_blank(F.col("title")))
        .select(*keys, "position", "pos", "title")
    )


def headline_themes(headlines: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Notable titles, trailing marks stripped, joined with '; ' in position order."""
    return headlines.groupBy(*keys).agg(
        F.array_join(
            F.transform(
                F.array_sort(F.collect_list(F.struct("position", "title"))),
                lambda x: strip_trailing_marks(x["title"]),
            ),
            "; ",
        ).alias("themes")
    )


def news_sentence_text(
    skew: Column, n_pos: Column, n_neg: Column, n_neu: Column, n_articles: Column, themes: Column
) -> Column:
    counts = F.format_string(
        "News flow over the last few days was **%s** (%d positive, %d negative, %d neutral headline%s).",
        skew,
        n_pos,
        n_neg,
        n_neu,
        F.when(n_articles == 1, F.lit("")).otherwise(F.lit("s")),
    )
    with_themes = F.concat(
        counts,
        F.when(themes.isNotNull(), F.concat(F.lit(" Notable themes include: "), themes, F.lit(".")))
        .otherwise(F.lit("")),
    )
    return F.when(F.coalesce(n_articles, F.lit(0)) == 0, F.lit(NO_NEWS_SENTENCE)).otherwise(with_themes)


def news_summary(
    latest: DataFrame, terms: Sequence[tuple[str, int]], settings: Settings = DEFAULT,
    keys: Sequence[str] = ("symbol",),
) -> DataFrame:
    """Per key with articles: tally, skew, themes and the news sentence.

    One window pass over each key's articles (a single response, so at most
    ``news_limit`` rows) orders the headlines; one aggregate on the same
    partitioning then counts sentiment signs and keeps the first headlines.
    """
    scored = with_published_ts(with_sentiment(latest, terms))
    w = Window.partitionBy(*keys).orderBy(
        F.col("published_ts").desc_nulls_last(), F.abs(F.col("sentiment")).desc(), F.col("pos").asc()
    )
    ranked = scored.withColumn("position", F.row_number().over(w))
    s = F.col("sentiment")
    notable = (F.col("position") <= settings.headline_count) & ~is_blank(F.col("title"))
    out = ranked.groupBy(*keys).agg(
        F.count_if(s > 0).alias("n_positive"),
        F.count_if(s < 0).alias("n_negative"),
        F.count_if(s == 0).alias("n_neutral"),
        F.count(F.lit(1)).alias("n_articles"),
        F.array_sort(F.collect_list(F.when(notable, F.struct("position", "title")))).alias("_heads"),
    )
    themes = F.when(
        F.size("_heads") > 0,
        F.array_join(F.transform(F.col("_heads"), lambda x: strip_trailing_marks(x["title"])), "; "),
    )
    out = out.withColumn("themes", themes).drop("_heads")
    return out.withColumn(
        "news_sentence",
        news_sentence_text(
            skew_label(F.col("n_positive"), F.col("n_negative"), F.col("n_articles")),
            F.col("n_positive"), F.col("n_negative"), F.col("n_neutral"), F.col("n_articles"),
            F.col("themes"),
        ),
    )


def member_news_sentences(members: DataFrame, summary: DataFrame) -> DataFrame:
    m = members.select("symbol").distinct().join(summary.select("symbol", "news_sentence"), "symbol", "left")
    return m.select("symbol", F.coalesce(F.col("news_sentence"), F.lit(NO_NEWS_SENTENCE)).alias("news_sentence"))


def dated_articles(news: DataFrame) -> DataFrame:
    """Every distinct article with its UTC publication day; undated articles are left out."""
    articles = with_published_ts(news.select("symbol", *ARTICLE_CONTENT_COLUMNS).distinct())
    return articles.withColumn("pub_date", utc_date(F.col("published_ts"))).filter(F.col("pub_date").isNotNull())


def daily_sentiment(news: DataFrame, terms: Sequence[tuple[str, int]]) -> DataFrame:
    """News volume and sentiment per symbol and UTC publication day, each article once."""
    dated = with_sentiment(dated_articles(news), terms)
    s = F.col("sentiment")
    return dated.groupBy("symbol", "pub_date").agg(
        F.count(F.lit(1)).alias("n_articles"),
        F.count_if(s > 0).alias("n_positive"),
        F.count_if(s < 0).alias("n_negative"),
        F.sum(s.cast("long")).alias("sum_sentiment"),
    )


def deduplicated_articles(news: DataFrame) -> DataFrame:
    """One row per distinct article with its first and last fetch time and fetch count."""
    cols = ["symbol", *ARTICLE_CONTENT_COLUMNS, "image"]
    return news.groupBy(*cols).agg(
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.count_distinct("fetch_id").alias("n_fetches"),
    )
