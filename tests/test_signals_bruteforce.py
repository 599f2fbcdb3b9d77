"""Both signal plans against a direct computation of every frame on random series."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from barwatch.operators import signals
from barwatch.sources import schemas


def _mean(xs):
    xs = [x for x in xs if x is not None]
    return sum(xs) / len(xs) if xs else None


def _std_pop(xs):
    xs = [x for x in xs if x is not None]
    if not xs:
        return None
    m = sum(xs) / len(xs)
    return math.sqrt(sum((x - m) ** 2 for x in xs) / len(xs))


def _median(xs):
    xs = sorted(x for x in xs if x is not None)
    if not xs:
        return None
    n = len(xs)
    return float(xs[n // 2]) if n % 2 else (xs[n // 2 - 1] + xs[n // 2]) / 2


def _div(a, b):
    return None if a is None or b is None or b == 0 else a / b


def _cmp(a, b, op):
    return None if a is None or b is None else op(a, b)


def expected_rows(bars):
    """Signal rows of one series of (date, open, high, low, close, volume), by the written rules."""
    out = []
    closes = [b[4] for b in bars]
    for i, (d, o, h, lo, c, v) in enumerate(bars):
        def prior(n, col, i=i):
            return [bars[j][col] for j in range(max(0, i - n), i)]

        sma200 = _mean(closes[max(0, i - 199): i + 1])
        prev_sma200 = _mean(closes[max(0, i - 200): i]) if i > 0 else None
        c2 = bars[i - 1][4] if i > 0 else None
        mean60, std60 = _mean(prior(59, 4)), _std_pop(prior(59, 4))
        med60 = _median(prior(59, 5))
        hi252 = max([x for x in prior(251, 2) if x is not None], default=None)
        lo252 = min([x for x in prior(251, 3) if x is not None], default=None)
        ret = _div(None if c is None or c2 is None else c - c2, c2)
        z = _div(None if c is None or mean60 is None else c - mean60, std60)
        rvol = _div(v, med60)
        curr = _cmp(c, sma200, lambda a, b: a > b)
        prev = _cmp(c2, prev_sma200, lambda a, b: a > b)
        is_hi = _cmp(h, hi252, lambda a, b: a >= b)
        is_lo = _cmp(lo, lo252, lambda a, b: a <= b)
        high_rvol = bool(rvol is not None and rvol >= 2.0)
        flags = [
            prev is False and curr is True,
            prev is True and curr is False,
            bool(z is not None and abs(z) >= 2.0),
            high_rvol,
            bool(is_hi and high_rvol),
            bool(is_lo and high_rvol),
        ]
        count = sum(flags)
        score = 0.5 * min(abs(z) if z is not None else 0.0, 4.0) + 0.3 * min(rvol if rvol is not None else 0.0, 5.0) + 0.2 * count
        out.append(dict(run_date=d, close_d2=c2, sma_200=sma200, close_60d_mean=mean60, close_60d_std=std60,
                        vol_60d_median=med60, high_252d_max=hi252, low_252d_min=lo252, ret_1d=ret, z_ret_1d=z,
                        rvol_60=rvol, above_200_curr=curr, above_200_prev=prev, is_52w_high=is_hi,
                        is_52w_low=is_lo, event_flag_count=count, interestingness_score=score,
                        flag_200d_cross_up=flags[0], flag_200d_cross_down=flags[1]))
    return out


def _series(seed, n):
    rnd = random.Random(seed)
    start = dt.date(2020, 1, 1)
    rows, price = [], 50.0
    for i in range(n):
        kind = rnd.random()
        if kind < 0.05:
            c = None
        elif kind < 0.15:
            c = price  # flat stretch
        elif kind < 0.17:
            c = 0.0
        else:
            price = max(1.0, price * (1 + rnd.gauss(0, 0.03)))
            c = round(price, 2)
        v = None if rnd.random() < 0.03 else (0 if rnd.random() < 0.05 else rnd.randint(100, 5000))
        h = None if c is None else c + 1
        lo = None if c is None else c - 1
        rows.append((start + dt.timedelta(days=i + (i // 7)), c, h, lo, c, v))
    return rows


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool) or not isinstance(a, (int, float)):
        return a == b
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


@pytest.mark.parametrize("seed, n", [(1, 40), (2, 300), (3, 520)])
def test_both_plans_match_direct_computation(spark, seed, n):
    bars = _series(seed, n)
    df = spark.createDataFrame(
        [("AAA", d, o, h, lo, c, c, v) for d, o, h, lo, c, v in bars],
        schemas.StructType([f for f in schemas.PRICE_BARS.fields if f.name != "ingestion_date"]),
    )
    want = {r["run_date"]: r for r in expected_rows(bars)}
    got = {r["run_date"]: r.asDict() for r in signals.all_dates_signals(df).collect()}
    assert got.keys() == want.keys()
    for d, row in want.items():
        for k, v in row.items():
            assert _close(got[d][k], v), (d, k, got[d][k], v)
    picks = random.Random(seed).sample(sorted(want), 5)
    for d in picks:
        (one,) = signals.signals_on_date(df, d).collect()
        for k, v in want[d].items():
            assert _close(one[k], v), (d, k, one[k], v)


def test_no_window_runs_in_a_single_partition(spark, sf001):
    from barwatch.plans.inputs import Inputs

    inputs = Inputs(spark, sf001)
    for df in (signals.all_dates_signals(inputs.member_bars),
               signals.signals_on_date(inputs.member_bars, inputs.latest_date)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "SinglePartition" not in plan
