"""Every job by name, for the command-line runner."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from barwatch.plans import analysis, briefs, news, prices, refresh, screens, signals, studies
from barwatch.streaming import price_refresh, signals_stream

Job = Callable[[SparkSession, str], DataFrame]


def jobs() -> dict[str, Job]:
    return {
        "active_bars": prices.active_bars,
        "adj_close_resolution": refresh.adj_close_resolution,
        "article_blocks": briefs.article_blocks,
        "article_cards": briefs.article_cards,
        "article_sentiment": news.article_sentiment,
        "article_snippets": briefs.article_snippets,
        "available_dates": signals.available_dates,
        "bar_typing": refresh.bar_typing,
        "brief_files": briefs.brief_files,
        "briefs_backfill": briefs.briefs_backfill,
        "bronze_prices_all_days": refresh.bronze_prices_all_days,
        "configured_signals": studies.configured_signals,
        "cross_events": screens.cross_events,
        "daily_news_sentiment": news.daily_news_sentiment,
        "daily_screen": screens.daily_screen,
        "daily_screen_all_dates": screens.daily_screen_all_dates,
        "event_days": screens.event_days,
        "event_study": studies.event_study,
        "export_bundles": briefs.export_bundles,
        "flag_phrases": screens.flag_phrases,
        "full_refresh": refresh.full_refresh,
        "headline_themes": news.headline_themes,
        "ingest_tally": refresh.ingest_tally,
        "latest_universe_snapshot": refresh.latest_universe_snapshot,
        "market_breadth": screens.market_breadth,
        "market_relative_moves": studies.market_relative_moves,
        "move_catalysts": studies.move_catalysts,
        "move_size_label": screens.move_size_label,
        "news_article_fields": news.news_article_fields,
        "news_dedup": news.news_dedup,
        "news_latest_fetch": news.news_latest_fetch,
        "news_sentence": news.news_sentence,
        "notable_headlines": news.notable_headlines,
        "payload_shape_normalize": refresh.payload_shape_normalize,
        "payload_validation": refresh.payload_validation,
        "price_history": prices.price_history,
        "price_history_open_ended": prices.price_history_open_ended,
        "price_ingest": refresh.price_ingest,
        "price_ingest_rejects": refresh.price_ingest_rejects,
        "price_quality_audit": studies.price_quality_audit,
        "price_refresh_stream": price_refresh.price_refresh_stream,
        "publication_time_parse": news.publication_time_parse,
        "restatement_audit": prices.restatement_audit,
        "run_date_analysis": analysis.run_date_analysis,
        "run_date_resolve": signals.run_date_resolve,
        "scan_top10": screens.scan_top10,
        "screen_backfill_top": screens.screen_backfill_top,
        "screen_overview": screens.screen_overview,
        "screened_histories": screens.screened_histories,
        "sector_screen_summary": screens.sector_screen_summary,
        "signal_text_formats": screens.signal_text_formats,
        "signals_all_dates": signals.signals_all_dates,
        "signals_daily_append": signals.signals_daily_append,
        "signals_for_date": signals.signals_for_date,
        "signals_latest": signals.signals_latest,
        "signals_legacy_cross": signals.signals_legacy_cross,
        "signals_legacy_universe": signals.signals_legacy_universe,
        "signals_stream": signals_stream.signals_stream,
        "signals_with_news": briefs.signals_with_news,
        "silver_price_build": refresh.silver_price_build,
        "silver_prices": prices.silver_prices,
        "silver_universe_build": refresh.silver_universe_build,
        "silver_universe_legacy": refresh.silver_universe_legacy,
        "symbol_detail": screens.symbol_detail,
        "symbol_news_skew": news.symbol_news_skew,
        "symbol_news_tally": news.symbol_news_tally,
        "symbol_summary_briefs": briefs.symbol_summary_briefs,
        "top_movers_by_sector": screens.top_movers_by_sector,
        "universe_changes": refresh.universe_changes,
        "universe_ingest": refresh.universe_ingest,
        "universe_payload_mismatch": refresh.universe_payload_mismatch,
        "universe_symbols": refresh.universe_symbols,
    }
