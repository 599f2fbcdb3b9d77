"""Plan shape: no Python in the hot path, filters at the scan, one exchange for the windows."""

from __future__ import annotations

from barwatch.plans import briefs, news, screens, signals


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation(spark, sf001):
    for job in (signals.signals_all_dates, screens.market_breadth, news.article_sentiment,
                news.daily_news_sentiment, briefs.article_blocks):
        plan = _plan(job(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_single_date_filter_reaches_the_scan(spark, sf001):
    from barwatch.operators import signals as ops
    from barwatch.plans.inputs import Inputs

    inputs = Inputs(spark, sf001)
    df = ops.signals_on_date(inputs.member_bars, inputs.latest_date)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "LessThanOrEqual(date," in plan
    assert "WindowGroupLimit" in plan


def test_all_windows_share_one_exchange(spark):
    from builders import closes, silver

    from barwatch.operators import signals as ops

    plan = _plan(ops.all_dates_signals(silver(closes(spark, "AAA", [1.0, 2.0, 3.0]))))
    assert plan.count("Exchange ") == 1 and "Exchange hashpartitioning(symbol" in plan
