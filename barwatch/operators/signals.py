"""Rolling signals, event flags and the interestingness score.

Frames count bars, not calendar days, and shrink at the start of a series. A
lookback of ``n`` bars covers the ``n - 1`` bars before the current one, so the
"60-day" statistics use 59 prior bars and the "52-week" extremes 251.

Two plans compute the same rows:

* ``all_dates_signals`` runs the sliding windows over whole histories, one
  exchange on ``symbol`` shared by every window;
* ``signals_on_date`` keeps, per symbol, only the last ``widest_frame`` bars up
  to the run date (a per-group limit Spark applies before the shuffle) and
  reads every feature off them with conditional aggregates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwatch.settings import DEFAULT, Settings
from barwatch.sources.schemas import SIGNAL_COLUMNS

SMA_SHORT = 50
SMA_LONG = 200
RET_LOOKBACK = 60
PRICE_LOOKBACK = 252

# Score weights and caps: 0.5 * min(|z|, 4) + 0.3 * min(rvol, 5) + 0.2 * flag count.
Z_WEIGHT, Z_CAP = 0.5, 4.0
RVOL_WEIGHT, RVOL_CAP = 0.3, 5.0
FLAG_WEIGHT = 0.2

FLAG_COLUMNS = [
    "flag_200d_cross_up", "flag_200d_cross_down", "flag_large_move", "flag_high_rvol",
    "flag_52w_high", "flag_52w_low",
]


def _false_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def _finish(features: DataFrame, settings: Settings, legacy_cross: bool) -> DataFrame:
    """Ratios, comparisons, flags and score from the raw frame statistics.

    ``features`` holds the ``_d1``/``_d2`` bar values, the frame statistics and
    ``above_200_prev``. ``legacy_cross`` nulls the previous-bar comparison, as
    happens when the lag is taken after the date filter, so crosses never fire.
    """
    c = F.col
    df = features.select(
        *[x for x in features.columns],
        F.try_divide(c("close_d1") - c("close_d2"), c("close_d2")).alias("ret_1d"),
        F.try_divide(c("close_d1") - c("close_60d_mean"), c("close_60d_std")).alias("z_ret_1d"),
        F.try_divide(c("volume_d1").cast("double"), c("vol_60d_median")).alias("rvol_60"),
        (c("high_d1") >= c("high_252d_max")).alias("is_52w_high"),
        (c("low_d1") <= c("low_252d_min")).alias("is_52w_low"),
        (c("close_d1") > c("sma_200")).alias("above_200_curr"),
    )
    if legacy_cross:
        df = df.withColumn("above_200_prev", F.lit(None).cast("boolean"))
    prev, curr = c("above_200_prev"), c("above_200_curr")
    high_rvol = _false_if_null(c("rvol_60") >= F.lit(settings.min_rvol))
    df = df.select(
        "*",
        _false_if_null(~prev & curr).alias("flag_200d_cross_up"),
        _false_if_null(prev & ~curr).alias("flag_200d_cross_down"),
        _false_if_null(F.abs(c("z_ret_1d")) >= F.lit(settings.min_abs_ret_z)).alias("flag_large_move"),
        high_rvol.alias("flag_high_rvol"),
        _false_if_null(c("is_52w_high") & high_rvol).alias("flag_52w_high"),
        _false_if_null(c("is_52w_low") & high_rvol).alias("flag_52w_low"),
    )
    count = sum((c(f).cast("long") for f in FLAG_COLUMNS), F.lit(0).cast("long"))
    df = df.withColumn("event_flag_count", count)
    # coalesce before least: least skips nulls, so a missing z would otherwise score the cap.
    score = (
        F.lit(Z_WEIGHT) * F.least(F.coalesce(F.abs(c("z_ret_1d")), F.lit(0.0)), F.lit(Z_CAP))
        + F.lit(RVOL_WEIGHT) * F.least(F.coalesce(c("rvol_60"), F.lit(0.0)), F.lit(RVOL_CAP))
        + F.lit(FLAG_WEIGHT) * c("event_flag_count")
    )
    return df.withColumn("interestingness_score", score).select(*SIGNAL_COLUMNS)


def window_partitions(spark) -> int:
    """Partitions for the window stage: the session's shuffle partition count."""
    value = spark.conf.get("spark.sql.shuffle.partitions", "200")
    return int(value) if str(value).isdigit() else 200


def all_dates_signals(
    bars: DataFrame, settings: Settings = DEFAULT, legacy_cross: bool = False
) -> DataFrame:
    """The full signal row for every bar, run_date being the bar's date.

    ``bars`` needs symbol, date, open, high, low, close and volume. All windows
    share one partitioning and order, so the plan has a single exchange and sort.
    """
    # Window cost grows with rows times frame width, not with bytes: keep the stage at
    # the configured shuffle width instead of letting byte-based coalescing shrink it.
    # This is the one exchange the windows need.
    bars = bars.repartition(window_partitions(bars.sparkSession), "symbol")
    w = Window.partitionBy("symbol").orderBy("date")
    prior_ret = w.rowsBetween(-(RET_LOOKBACK - 1), -1)
    prior_price = w.rowsBetween(-(PRICE_LOOKBACK - 1), -1)
    feats = bars.select(
        "symbol",
        F.col("date").alias("run_date"),
        F.col("close").alias("close_d1"),
        F.col("open").alias("open_d1"),
        F.col("high").alias("high_d1"),
        F.col("low").alias("low_d1"),
        F.col("volume").alias("volume_d1"),
        F.lag("close").over(w).alias("close_d2"),
        F.lag("volume").over(w).alias("volume_d2"),
        F.avg("close").over(w.rowsBetween(-(SMA_SHORT - 1), 0)).alias("sma_50"),
        F.avg("close").over(w.rowsBetween(-(SMA_LONG - 1), 0)).alias("sma_200"),
        F.avg("close").over(prior_ret).alias("close_60d_mean"),
        F.stddev_pop("close").over(prior_ret).alias("close_60d_std"),
        # percentile interpolates an even count; median rejects row frames.
        F.percentile("volume", 0.5).over(prior_ret).alias("vol_60d_median"),
        F.max("high").over(prior_price).alias("high_252d_max"),
        F.min("low").over(prior_price).alias("low_252d_min"),
        # The previous bar's 200-bar average covers the 200 bars before this one; taking it
        # in the same pass keeps one sort and pairs rows consistently even when dates tie.
        F.avg("close").over(w.rowsBetween(-SMA_LONG, -1)).alias("_prev_sma_200"),
    )
    feats = feats.withColumn(
        "above_200_prev", F.col("close_d2") > F.col("_prev_sma_200")
    ).drop("_prev_sma_200")
    return _finish(feats, settings, legacy_cross)


def _between(rn: Column, lo: int, hi: int) -> Column:
    return (rn >= F.lit(lo)) & (rn <= F.lit(hi))


def signals_on_date(
    bars: DataFrame,
    run_date: dt.date,
    settings: Settings = DEFAULT,
    legacy_cross: bool = False,
) -> DataFrame:
    """Signal rows of one date, for symbols with a bar on that date.

    Bars after ``run_date`` are filtered at the scan, so they never change the
    rows. Position 1 is the run date's bar, 2 the bar before it, and so on; the
    row frames of the all-dates plan become position ranges.
    """
    recent_w = Window.partitionBy("symbol").orderBy(F.col("date").desc())
    keep = max(settings.widest_frame, PRICE_LOOKBACK, SMA_LONG + 1)
    recent = (
        bars.filter(F.col("date") <= F.lit(run_date))
        .withColumn("rn", F.row_number().over(recent_w))
        .filter(F.col("rn") <= keep)
    )
    rn = F.col("rn")

    def at(pos: int, col: str) -> Column:
        return F.max(F.when(rn == pos, F.col(col)))

    def over(lo: int, hi: int, col: str) -> Column:
        return F.when(_between(rn, lo, hi), F.col(col))

    feats = recent.groupBy("symbol").agg(
        at(1, "date").alias("run_date"),
        at(1, "close").alias("close_d1"),
        at(1, "open").alias("open_d1"),
        at(1, "high").alias("high_d1"),
        at(1, "low").alias("low_d1"),
        at(1, "volume").alias("volume_d1"),
        at(2, "close").alias("close_d2"),
        at(2, "volume").alias("volume_d2"),
        F.avg(over(1, SMA_SHORT, "close")).alias("sma_50"),
        F.avg(over(1, SMA_LONG, "close")).alias("sma_200"),
        F.avg(over(2, RET_LOOKBACK, "close")).alias("close_60d_mean"),
        F.stddev_pop(over(2, RET_LOOKBACK, "close")).alias("close_60d_std"),
        F.percentile(over(2, RET_LOOKBACK, "volume"), 0.5).alias("vol_60d_median"),
        F.max(over(2, PRICE_LOOKBACK, "high")).alias("high_252d_max"),
        F.min(over(2, PRICE_LOOKBACK, "low")).alias("low_252d_min"),
        # The previous bar's 200-bar average: positions 2 to 201.
        F.avg(over(2, SMA_LONG + 1, "close")).alias("_prev_sma_200"),
    )
    feats = (
        feats.filter(F.col("run_date") == F.lit(run_date))
        .withColumn("above_200_prev", F.col("close_d2") > F.col("_prev_sma_200"))
        .drop("_prev_sma_200")
    )
    return _finish(feats, settings, legacy_cross)


def best_row_per_symbol_date(signals: DataFrame) -> DataFrame:
    """One row per (symbol, run_date): the highest score, ties by the other columns."""
    w = Window.partitionBy("symbol", "run_date").orderBy(
        F.col("interestingness_score").desc(), *[F.col(c).asc() for c in SIGNAL_COLUMNS[2:]]
    )
    return signals.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")
