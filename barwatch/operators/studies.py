"""Studies over all of history: moves against the market, what followed events, and their news.

All of them start from the signal rows or the clean bars of member symbols, one row per symbol
and trading day. Whatever is compared across symbols is first reduced to one row per day (and
sector), so no task ever holds the whole market's history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwatch.operators.news import skew_label
from barwatch.operators.signals import FLAG_COLUMNS, RET_LOOKBACK
from barwatch.settings import DEFAULT, Settings

HORIZONS = [1, 5, 20]
NO_EVENT, EVERY_ROW = "none", "all"


def _history(order: str = "run_date"):
    return Window.partitionBy("symbol").orderBy(order)


def _prior(order: str = "run_date"):
    """The bars before the current one that the 60-day statistics use."""
    return _history(order).rowsBetween(-(RET_LOOKBACK - 1), -1)


def _z(value: Column, frame) -> Column:
    """Distance of a value from the frame's mean, in population deviations; null if these are 0."""
    return F.try_divide(value - F.avg(value).over(frame), F.stddev_pop(value).over(frame))


# ---- moves against the market -------------------------------------------------------


def market_relative_moves(signals: DataFrame, universe: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Each daily return against the mean of all others that day, and of the others in its sector.

    The others' mean is the group's total without the row itself, so the market is one row per
    day and sector. ``excess_z`` compares the excess with the symbol's 59 rows before.
    """
    sectors = universe.select("symbol", "sector")
    moves = (
        signals.filter(F.col("ret_1d").isNotNull()).select("symbol", "run_date", "ret_1d").join(sectors, "symbol", "left")
    )
    by_sector = moves.groupBy("run_date", "sector").agg(
        F.sum("ret_1d").alias("sector_sum"), F.count("ret_1d").alias("sector_n")
    )
    # A day's rows are its sectors.
    day = Window.partitionBy("run_date")
    totals = by_sector.select(
        F.col("run_date").alias("day"),
        F.col("sector").alias("group"),
        "sector_sum",
        "sector_n",
        F.sum("sector_sum").over(day).alias("market_sum"),
        F.sum("sector_n").over(day).alias("market_n"),
    )

    def others(group: str) -> Column:
        return F.try_divide(F.col(f"{group}_sum") - F.col("ret_1d"), F.col(f"{group}_n") - 1)

    joined = moves.join(totals, (F.col("run_date") == F.col("day")) & F.col("sector").eqNullSafe(F.col("group")))
    compared = joined.select(
        "symbol", "run_date", "ret_1d", others("market").alias("market_ret"), others("sector").alias("sector_ret")
    ).withColumn("excess_ret", F.col("ret_1d") - F.col("market_ret"))
    scored = compared.withColumn("excess_z", _z(F.col("excess_ret"), _prior()))
    own = F.abs("excess_z") >= F.lit(settings.min_abs_ret_z)
    return scored.withColumn("own_move", F.coalesce(own, F.lit(False)))


# ---- what followed events -----------------------------------------------------------


def event_study(signals: DataFrame) -> DataFrame:
    """Forward returns after each kind of event, against all symbols on the same days.

    Rows are reduced to one per day and horizon, holding count, sum and rises of every event;
    the market's mean of a day is that of its ``all`` rows.
    """
    w = _history()
    close = F.col("close_d1")
    ahead = F.array(*[
        F.struct(F.lit(h).alias("horizon"), F.try_divide(F.lead(close, h).over(w) - close, close).alias("gain"))
        for h in HORIZONS
    ])
    rows = signals.select("run_date", *FLAG_COLUMNS, "event_flag_count", ahead.alias("ahead"))
    gains = rows.select("*", F.inline("ahead")).filter(F.col("gain").isNotNull())
    counted_as = {name: F.col(name) for name in FLAG_COLUMNS}
    counted_as |= {NO_EVENT: F.col("event_flag_count") == 0, EVERY_ROW: F.lit(True)}

    def totals(event: str, counts: Column) -> Column:
        return F.struct(
            F.lit(event).alias("event"),
            F.count_if(counts).alias("n"),
            F.sum(F.when(counts, F.col("gain"))).alias("gains"),
            F.count_if(counts & (F.col("gain") > 0)).alias("rises"),
        )

    days = gains.groupBy("run_date", "horizon").agg(
        F.array(*[totals(event, counts) for event, counts in counted_as.items()]).alias("events"),
        F.avg("gain").alias("market"),
    )
    found = days.select("horizon", "market", F.inline("events")).groupBy("event", "horizon").agg(
        F.sum("n").alias("n"),
        F.sum("gains").alias("gains"),
        F.sum("rises").alias("rises"),
        F.sum(F.col("market") * F.col("n")).alias("market"),
    )
    every = signals.sparkSession.range(1).select(
        F.explode(F.array(*map(F.lit, counted_as))).alias("event"), F.lit(HORIZONS).alias("horizons")
    ).select("event", F.explode("horizons").alias("horizon"))
    n = F.coalesce("n", F.lit(0))
    return every.join(found, ["event", "horizon"], "left").select(
        "event",
        "horizon",
        n.alias("n_events"),
        F.try_divide("gains", n).alias("mean_return"),
        F.try_divide("rises", n).alias("share_up"),
        F.try_divide("market", n).alias("market_return"),
    )


# ---- moves and their news -----------------------------------------------------------


def spans_of_news_days(news_days: DataFrame, bars: DataFrame) -> DataFrame:
    """(``symbol``, ``pub_date``, ``run_date``): the bars whose one-day return spans a news day.

    A bar's return runs from the bar before it to itself, both days included. A news day thus
    belongs to the first bar on or after it and, if it is a trading day of the symbol, to the
    next bar too. One window over days finds both; a symbol's days are bounded by the calendar.
    """
    next_bar = F.lead("run_date").over(_history())
    known = bars.select("symbol", F.col("run_date").alias("day"), F.struct("run_date", next_bar.alias("next")).alias("bar"))
    asked = news_days.select("symbol", F.col("pub_date").alias("day"), F.lit(None).cast(known.schema["bar"].dataType).alias("bar"))
    # From the last day to the first, a bar ahead of the news of its own day.
    back = Window.partitionBy("symbol").orderBy(F.desc("day"), F.col("bar").isNull())
    met = known.unionByName(asked).select(
        "symbol", "day", F.col("bar").isNull().alias("asked"), F.last("bar", ignorenulls=True).over(back).alias("bar")
    ).filter("asked")
    spans = F.array(F.col("bar.run_date"), F.when(F.col("bar.run_date") == F.col("day"), F.col("bar.next")))
    return met.select("symbol", F.col("day").alias("pub_date"), F.explode(F.array_compact(spans)).alias("run_date"))


def move_catalysts(events: DataFrame, bars: DataFrame, articles: DataFrame) -> DataFrame:
    """Every event day with the news of its return's span; one without news keeps zero counts.

    ``events`` are signal rows with a flag, ``bars`` the (symbol, run_date) of all signal rows and
    ``articles`` dated and scored ones. The counts are partial aggregates, so a symbol with much
    of the news is spread over its publication days.
    """
    spans = spans_of_news_days(articles.select("symbol", "pub_date").distinct(), bars)
    wanted = spans.join(events.select("symbol", "run_date"), ["symbol", "run_date"], "left_semi")
    s = F.col("sentiment")
    has_title = F.col("title") != ""
    # The least of these is the newest article, then the strongest, then the first title.
    lead = F.struct((-F.unix_micros("published_ts")).alias("age"), (-F.abs(s)).alias("weakness"), "title")
    told = articles.join(wanted, ["symbol", "pub_date"]).groupBy("symbol", "run_date").agg(
        F.count(F.lit(1)).alias("n_articles"),
        F.count_if(s > 0).alias("n_positive"),
        F.count_if(s < 0).alias("n_negative"),
        F.min(F.when(has_title, lead)).alias("lead"),
    )
    n, up, down = (F.coalesce(c, F.lit(0)) for c in ("n_articles", "n_positive", "n_negative"))
    return events.join(told, ["symbol", "run_date"], "left").select(
        "symbol", "run_date", "ret_1d", "event_flag_count",
        n.alias("n_articles"), up.alias("n_positive"), down.alias("n_negative"),
        skew_label(up, down, n).alias("skew"), F.col("lead.title").alias("lead_title"),
    )


# ---- further configured signals -----------------------------------------------------


def _news_per_bar(bars: DataFrame, news_days: DataFrame) -> DataFrame:
    """Bars with ``news``: the articles since the bar before, or of its own day for the first bar.

    Bars and the counts of news days are merged in one order per symbol; the running total of
    the counts, taken at two neighbouring bars, gives what came between.
    """
    counts = news_days.select("symbol", F.col("pub_date").alias("date"), F.col("n_articles").alias("n"), F.lit(False).alias("is_bar"))
    both = bars.withColumn("is_bar", F.lit(True)).unionByName(counts, allowMissingColumns=True)
    order = Window.partitionBy("symbol").orderBy("date", "is_bar")
    total = F.coalesce(F.sum("n").over(order.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0))
    same_day = F.coalesce(F.when(F.lag("date").over(order) == F.col("date"), F.lag("n").over(order)), F.lit(0))
    merged = both.select("*", total.alias("total"), same_day.alias("same_day")).filter("is_bar")
    since = F.col("total") - F.lag("total").over(_history("date"))
    return merged.withColumn("news", F.coalesce(since, F.col("same_day"))).drop("n", "is_bar", "total", "same_day")


def configured_signals(bars: DataFrame, news_days: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Opening gaps, volume spikes, relative strength and news intensity of every bar.

    ``bars`` are the clean bars of member symbols and ``news_days`` their article counts by
    publication day. Strength ranks a day's symbols by their change over 60 bars.
    """
    w, frame = _history("date"), _prior("date")
    previous = F.lag("close").over(w)
    complete = F.col("high").isNotNull() & F.col("low").isNotNull() & previous.isNotNull()
    true_range = F.when(complete, F.greatest("high", previous) - F.least("low", previous))
    measured = _news_per_bar(bars, news_days).select(
        "symbol", "date", "open", "volume", "news",
        previous.alias("previous"),
        true_range.alias("true_range"),
        F.try_divide(F.col("close"), F.lag("close", RET_LOOKBACK).over(w)).alias("change"),
    )
    scored = measured.select(
        "symbol",
        F.col("date").alias("run_date"),
        F.try_divide(F.col("open") - F.col("previous"), F.avg("true_range").over(frame)).alias("gap_atr"),
        _z(F.col("volume"), frame).alias("vol_spike_z"),
        _z(F.col("news"), frame).alias("news_z"),
        "change",
    )
    day = Window.partitionBy("run_date")
    below = F.rank().over(day.orderBy(F.col("change").asc_nulls_last())) - 1
    share = F.when(F.col("change").isNotNull(), F.try_divide(below, F.count("change").over(day) - 1))
    out = scored.withColumn("rs_pct", share)
    flags = {
        "flag_gap": F.abs("gap_atr") >= settings.min_gap_atr,
        "flag_vol_spike": F.col("vol_spike_z") >= settings.min_vol_spike_z,
        "flag_rs_top": F.col("rs_pct") >= settings.rs_top,
        "flag_rs_bottom": F.col("rs_pct") <= settings.rs_bottom,
        "flag_news": F.col("news_z") >= settings.min_news_z,
    }
    return out.select(
        "symbol", "run_date", "gap_atr", "vol_spike_z", "rs_pct", "news_z",
        *[F.coalesce(flag, F.lit(False)).alias(name) for name, flag in flags.items()],
    )
