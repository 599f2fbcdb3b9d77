"""Fixed-decimal formatting against half-up rounding of the shortest decimal form."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from barwatch.functions import text


def _python(x: float, digits: int) -> str:
    q = Decimal(repr(x)).quantize(Decimal(1).scaleb(-digits), rounding=ROUND_HALF_UP)
    out = f"{q:.{digits}f}"
    if x < 0 and not out.startswith("-"):
        out = "-" + out
    return out


def _values(seed, count=3000):
    rnd = random.Random(seed)
    vals = [0.125, 2.675, 1.005, -0.001, -0.005, 0.005, 1e-7, -1e-7, 123456.785, 0.0]
    for _ in range(count):
        kind = rnd.random()
        if kind < 0.4:
            vals.append(round(rnd.uniform(-10, 10), 3))  # many exact halves at the next digit
        elif kind < 0.7:
            vals.append(rnd.uniform(-5, 5))
        else:
            vals.append(rnd.choice([-1, 1]) * rnd.randint(0, 10 ** 6) / 1000 + 0.0005)
    return vals


def test_fixed_decimals_round_half_up_on_shortest_form(spark):
    values = _values(7)
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, x double")
    for digits in (1, 2):
        got = [r["s"] for r in df.select("i", text.fixed_decimals(F.col("x"), digits).alias("s")).orderBy("i").collect()]
        want = [_python(v, digits) for v in values]
        bad = [(v, g, w) for v, g, w in zip(values, got, want) if g != w]
        assert bad == [], bad[:10]
