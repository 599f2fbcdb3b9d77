"""Jobs whose output SQL cannot state in full: validation verdicts, JSON detail, nested news, files."""

from __future__ import annotations

import json
import math
import os

import pytest
from sql_compare import duck_frame

from barwatch.plans import briefs, refresh, screens, signals
from barwatch.plans.reference_sql import PAYLOAD_VALIDATION_FLAGS


def test_validation_verdicts_match_reference_sql(spark, sf001):
    got = {(r["symbol"], r["requested_at"]): r for r in refresh.payload_validation(spark, sf001).collect()}
    want = duck_frame(sf001, PAYLOAD_VALIDATION_FLAGS)
    assert len(got) == len(want)
    for rec in want.itertuples(index=False):
        key = (rec.symbol, rec.requested_at.to_pydatetime().replace(tzinfo=None))
        row = got[key]
        assert row["accepted"] == bool(rec.accepted)
        assert (row["reason"] is None) == bool(rec.accepted)


def test_rejects_are_the_members_not_loaded(spark, sf001):
    rejects = refresh.price_ingest_rejects(spark, sf001).collect()
    tally = refresh.ingest_tally(spark, sf001).first()
    assert len(rejects) == tally["symbols_rejected"]
    assert all(r["reason"] for r in rejects)


def test_symbol_detail_is_the_feature_row(spark, sf001):
    latest = {r["symbol"]: r.asDict() for r in signals.signals_latest(spark, sf001).collect()}
    symbol = sorted(latest)[0]
    (row,) = screens.symbol_detail(spark, sf001, symbol=symbol).collect()
    doc = json.loads(row["features_json"])
    want = latest[symbol]
    assert set(doc) == set(want)
    for k, v in want.items():
        if isinstance(v, float):
            assert math.isclose(doc[k], v, rel_tol=1e-12)
        elif k == "run_date":
            assert doc[k] == v.isoformat()
        else:
            assert doc[k] == v


def test_symbol_detail_without_a_bar_is_empty(spark, sf001):
    assert screens.symbol_detail(spark, sf001, symbol="NO SUCH SYMBOL").count() == 0


def test_signals_with_news_keep_every_row(spark, sf001):
    rows = briefs.signals_with_news(spark, sf001).collect()
    assert len(rows) == signals.signals_latest(spark, sf001).count()
    for r in rows:
        assert r["n_articles"] == len(r["articles"])
        positions = [a["pos"] for a in r["articles"]]
        assert positions == sorted(positions) and all(p < 50 for p in positions)


def test_export_bundles_have_four_sections(spark, data_root):
    sf = os.path.join(data_root, "sf0.1")
    rows = briefs.export_bundles(spark, sf).collect()
    shown = screens.daily_screen(spark, sf).count()
    assert len(rows) == shown
    for r in rows:
        parts = r["bundle"].split("\n\n" + "=" * 80 + "\n\n")
        assert len(parts) == 4
        assert parts[1].startswith(f"symbol = {r['symbol']}\ntrading day = {r['run_date']}\n")
        assert parts[2].startswith(("Article 1:", "("))
        assert r["file_name"] == f"{r['symbol']}_{r['run_date'].isoformat()}_signal_bundle.txt"


def test_brief_files_are_replaced_on_rerun(spark, data_root, scratch_dir):
    sf = os.path.join(data_root, "sf0.1")
    spark.conf.set("barwatch.store.dir", scratch_dir)
    try:
        first = sorted((r["symbol"], r["text"]) for r in briefs.brief_files(spark, sf).collect())
        second = sorted((r["symbol"], r["text"]) for r in briefs.brief_files(spark, sf).collect())
    finally:
        spark.conf.unset("barwatch.store.dir")
    assert first == second
    assert len(first) == screens.daily_screen(spark, sf).count()
    assert all(text.startswith("On **") for _, text in first)


@pytest.mark.parametrize("job", [signals.signals_for_date, signals.signals_latest])
def test_ranks_are_dense_and_ordered(spark, sf001, job):
    rows = sorted(job(spark, sf001).collect(), key=lambda r: r["rank"])
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    keys = [(-r["interestingness_score"], r["symbol"]) for r in rows]
    assert keys == sorted(keys)
    assert all(0.0 <= r["interestingness_score"] <= 4.5 for r in rows)
