"""Tunable parameters of the scan, kept in one frozen object."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class Settings:
    """Thresholds and limits shared by the signal, screen and news jobs.

    Frame widths are counted in bars, not calendar days: a lookback of ``n``
    covers the ``n - 1`` bars before the current one.
    """

    # The trading day that screens, briefs and exports describe; the latest one if None.
    run_date: dt.date | None = None
    # Flag thresholds: |z| of the close and relative volume.
    min_abs_ret_z: float = 2.0
    min_rvol: float = 2.0
    # Further signals: opening gap in mean true ranges, z-scores of volume and of the news
    # count, and the share of the day's other symbols that must rank below (or at most may).
    min_gap_atr: float = 1.5
    min_vol_spike_z: float = 2.0
    min_news_z: float = 2.0
    rs_top: float = 0.9
    rs_bottom: float = 0.1
    # Daily screen: minimum score and number of rows shown.
    min_score: float = 2.0
    top_n: int = 50
    # Backfill report: rows per day, no score threshold.
    backfill_top_n: int = 10
    # Articles kept from one news response.
    news_limit: int = 50
    # Headlines quoted in a news sentence.
    headline_count: int = 3
    # Top symbols per sector.
    sector_top_n: int = 3
    # Widest lookback of the features, in bars (current bar included).
    widest_frame: int = 252
    # Days of price history shown with a symbol.
    history_days: int = 365
    # Snippet lengths for article lists and the export bundle.
    list_snippet_chars: int = 400
    export_snippet_chars: int = 1000
    # Hash buckets used to co-locate incremental rewrites by symbol.
    symbol_buckets: int = 64

    def over_all_dates(self) -> Settings:
        """These settings, for a job that covers every trading day: a chosen one is an error."""
        if self.run_date is not None:
            raise ValueError("this job covers every trading day and takes no run date")
        return self


DEFAULT = Settings()
