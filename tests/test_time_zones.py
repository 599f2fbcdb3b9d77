"""Day boundaries are UTC whatever the session time zone."""

from __future__ import annotations

import pytest
from sql_compare import mismatches

from barwatch.plans import briefs, news, refresh, studies


@pytest.mark.parametrize(
    "job",
    [news.daily_news_sentiment, briefs.briefs_backfill, studies.move_catalysts,
     lambda s, d: refresh.price_ingest_rows(refresh.Inputs(s, d))],
)
def test_results_do_not_move_with_the_session_zone(spark, sf001, job):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ("Pacific/Kiritimati", "Pacific/Pago_Pago"):  # 25 hours apart
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(job(spark, sf001).toPandas())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert len(results[0]) and mismatches(*results) == []
