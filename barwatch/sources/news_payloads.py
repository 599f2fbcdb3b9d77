"""Raw news responses to article rows.

A news response body is JSON: a bare list of article objects, or an object whose
``items`` key holds that list; a null or unparsable body, or any other shape,
holds no article. Articles keep their position in the response, and
all of them are read, however many the vendor sent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ARTICLE_KEYS = [
    "title", "text", "url", "image", "publishedDate", "published_at", "site", "source",
]


def article_list(body: Column) -> Column:
    """The article objects of a response body; an empty array for any other shape."""
    v = F.try_parse_json(body)
    listed = F.try_variant_get(v, "$", "array<variant>")
    enveloped = F.try_variant_get(v, "$.items", "array<variant>")
    return F.coalesce(listed, enveloped, F.array().cast("array<variant>"))


def articles_from_responses(responses: DataFrame) -> DataFrame:
    """One row per article of every response, in the shape of the ``news_articles`` table.

    ``responses`` carries ``fetch_id``, ``symbol``, ``fetched_at`` and ``body``.
    Non-string values of the text fields are kept as their JSON text.
    """
    exploded = responses.select(
        "fetch_id", "symbol", "fetched_at", F.posexplode(article_list(F.col("body"))).alias("pos", "a")
    )
    return exploded.select(
        "fetch_id",
        "symbol",
        "fetched_at",
        F.col("pos").cast("int").alias("pos"),
        *[F.try_variant_get(F.col("a"), f"$.{k}", "string").alias(k) for k in ARTICLE_KEYS],
    ).select(
        "fetch_id", "symbol", "fetched_at", "pos", "title", "text", "url", "publishedDate",
        "published_at", "site", "source", "image",
    )
