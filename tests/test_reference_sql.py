"""Each job with reference SQL returns the same rows as that SQL run by DuckDB."""

from __future__ import annotations

import pytest
from sql_compare import duck_frame, mismatches

from barwatch.plans import briefs, news, prices, refresh, signals
from barwatch.plans.reference_sql import BY_QUERY

JOBS = {
    "silver_price_build": prices.silver_prices,
    "active_bars": prices.active_bars,
    "silver_universe_build": lambda s, d: refresh.Inputs(s, d).silver_universe,
    "silver_universe_legacy": refresh.silver_universe_legacy,
    "run_date_resolve": signals.run_date_resolve,
    "available_dates": signals.available_dates,
    "price_history": prices.price_history,
    "price_history_open_ended": prices.price_history_open_ended,
    "latest_universe_snapshot": refresh.latest_universe_snapshot,
    "universe_symbols": refresh.universe_symbols,
    "universe_changes": refresh.universe_changes,
    "restatement_audit": prices.restatement_audit,
    "news_latest_fetch": news.news_latest_fetch,
    "news_article_fields": news.news_article_fields,
    "article_sentiment": news.article_sentiment,
    "symbol_news_tally": news.symbol_news_tally,
    "news_dedup": news.news_dedup,
    "publication_time_parse": news.publication_time_parse,
    "notable_headlines": news.notable_headlines,
    "headline_themes": news.headline_themes,
    "symbol_news_skew": news.symbol_news_skew,
    "news_sentence": news.news_sentence,
    "daily_news_sentiment": news.daily_news_sentiment,
    "article_snippets": briefs.article_snippets,
    "article_cards": briefs.article_cards,
    "payload_shape_normalize": refresh.payload_shape_normalize,
    "universe_payload_mismatch": refresh.universe_payload_mismatch,
    "universe_ingest": lambda s, d: refresh.universe.landed_snapshot(refresh.Inputs(s, d).universe_snapshots),
    "article_blocks": briefs.article_blocks,
}


def test_every_reference_query_has_a_job():
    assert set(BY_QUERY) == set(JOBS)


@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_matches_reference_sql(spark, sf001, name):
    got = JOBS[name](spark, sf001).toPandas()
    want = duck_frame(sf001, BY_QUERY[name])
    assert mismatches(got, want) == []


ODD_ROWS = [
    "silver_price_build",
    "news_latest_fetch",
    "article_sentiment",
    "silver_universe_build",
    "restatement_audit",
    "universe_changes",
    "news_sentence",
    "article_snippets",
    "daily_news_sentiment",
]


@pytest.mark.parametrize("name", ODD_ROWS)
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    got = JOBS[name](spark, odd_dir).toPandas()
    want = duck_frame(odd_dir, BY_QUERY[name])
    assert mismatches(got, want) == []
