"""Flaws of clean bars that can fake or hide a signal."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PRICES = ["open", "high", "low", "close"]


def flawed_bars(bars: DataFrame) -> DataFrame:
    """(``symbol``, ``date``, ``problem``) for every problem that a bar itself has.

    Not-a-number counts as missing, and a missing value takes part in no comparison.
    """
    known = bars.select("symbol", "date", "volume", *[F.when(~F.isnan(p), F.col(p)).alias(p) for p in PRICES])
    c = F.col
    missing = F.greatest(*[c(x).isNull() for x in [*PRICES, "volume"]])
    outside = [(c(p) > c("high")) | (c(p) < c("low")) for p in ("open", "close")]

    def either(*tests):
        return F.greatest(*[F.coalesce(t, F.lit(False)) for t in tests])

    problems = F.array(
        F.when(missing, F.lit("missing_value")),
        F.when(either(*[c(p) <= 0 for p in PRICES]), F.lit("bad_price")),
        F.when(either(c("high") < c("low"), *outside), F.lit("bad_range")),
        F.when(c("volume") == 0, F.lit("no_trade")),
    )
    return known.select("symbol", "date", F.explode(F.array_compact(problems)).alias("problem"))


def missing_days(bars: DataFrame) -> DataFrame:
    """Days within a symbol's history on which the market has bars and the symbol has none.

    Trading days are numbered, one row a day. Two neighbouring bars of a symbol with numbers
    further apart than 1 enclose a gap, and only gaps are unfolded into days.
    """
    days = bars.select("date").distinct()
    # One row per trading day, whatever the number of symbols.
    calendar = days.select("date", F.row_number().over(Window.orderBy("date")).alias("number"))
    w = Window.partitionBy("symbol").orderBy("date")
    numbered = bars.select("symbol", "date").join(F.broadcast(calendar), "date")
    gaps = numbered.select(
        "symbol", F.col("number").alias("last"), F.lead("number").over(w).alias("next")
    ).filter(F.col("next") > F.col("last") + 1)
    missed = gaps.select("symbol", F.explode(F.sequence(F.col("last") + 1, F.col("next") - 1)).alias("number"))
    return missed.join(F.broadcast(calendar), "number").select("symbol", "date", F.lit("missing_day").alias("problem"))


def price_quality_audit(bars: DataFrame) -> DataFrame:
    """Every problem of every clean bar, and every day without one; sound bars give no row."""
    return flawed_bars(bars).unionByName(missing_days(bars))
