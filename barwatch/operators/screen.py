"""Screens and reports over signal rows: top lists, overviews, breadth and events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwatch.functions.ranking import top_per_group, with_position
from barwatch.errors import EmptyInputError
from barwatch.settings import DEFAULT, Settings
from barwatch.sources.schemas import DISPLAY_COLUMNS, RANKED_SIGNAL_COLUMNS, SIGNAL_COLUMNS

SCORE_COLUMN = "interestingness_score"


def _score():
    return F.col(SCORE_COLUMN)


def _by_score():
    """Highest score first, ties by symbol."""
    return [_score().desc(), F.col("symbol").asc()]


def ranked(signals: DataFrame, require_rows: str | None = None) -> DataFrame:
    """Signal rows of one date with ``rank``: highest score first, ties by symbol.

    With ``require_rows``, an empty result raises that message.
    """
    rows = with_position(signals, _by_score(), "rank")
    if require_rows is not None and rows.isEmpty():
        raise EmptyInputError(require_rows)
    return rows.select(*RANKED_SIGNAL_COLUMNS)


def daily_screen(signals: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """The top-scoring rows of one date that reach the minimum score, in display columns.

    ``orderBy().limit()`` plans as a per-partition top-k merged once; only
    ``top_n`` rows reach the final task, which then numbers them.
    """
    top = (
        signals.filter(_score() >= F.lit(settings.min_score))
        .orderBy(*_by_score())
        .limit(settings.top_n)
    )
    # At most top_n rows, so numbering them in one window is bounded.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*_by_score())).cast("int")).select(
        *DISPLAY_COLUMNS
    )


def daily_screen_by_date(signals: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """The daily screen applied to every run date at once."""
    passing = signals.filter(_score() >= F.lit(settings.min_score))
    return top_per_group(passing, ["run_date"], _by_score(), settings.top_n).select(*DISPLAY_COLUMNS)


def screen_overview(ranked_signals: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Passing-row count, and the best score and mean |z| of the shown rows, in one aggregate.

    Passing rows are a prefix of the rank order, so the shown rows are the
    passing ones with ``rank <= top_n``.
    """
    passing = _score() >= F.lit(settings.min_score)
    shown = passing & (F.col("rank") <= F.lit(settings.top_n))
    return ranked_signals.agg(
        F.count_if(passing).alias("n_passing"),
        F.max(F.when(shown, _score())).alias("max_score"),
        F.avg(F.when(shown, F.abs(F.col("z_ret_1d")))).alias("mean_abs_z"),
    )


def backfill_top(signals: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Each date's most interesting rows, no score threshold."""
    return top_per_group(signals, ["run_date"], _by_score(), settings.backfill_top_n).select(
        "run_date", "rank", "symbol", "interestingness_score", "event_flag_count",
        "z_ret_1d", "rvol_60",
    )


def cross_events(signals: DataFrame) -> DataFrame:
    """Every 200-bar moving-average cross, with its direction."""
    up, down = F.col("flag_200d_cross_up"), F.col("flag_200d_cross_down")
    return signals.filter(up | down).select(
        "symbol",
        "run_date",
        F.when(up, F.lit("up")).otherwise(F.lit("down")).alias("direction"),
        "close_d1",
        "sma_200",
    )


def event_days(signals: DataFrame) -> DataFrame:
    """Symbol-days on which at least one event flag fired."""
    return signals.filter(F.col("event_flag_count") > 0).select(
        "symbol", "run_date", "flag_200d_cross_up", "flag_200d_cross_down", "flag_large_move",
        "flag_high_rvol", "flag_52w_high", "flag_52w_low", "event_flag_count",
        "interestingness_score",
    )


def market_breadth(signals: DataFrame) -> DataFrame:
    """Per run date, how many symbols made new extremes, crossed, moved sharply or traded heavily."""
    return signals.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("n_symbols"),
        F.count_if(F.col("is_52w_high")).alias("n_52w_high"),
        F.count_if(F.col("is_52w_low")).alias("n_52w_low"),
        F.count_if(F.col("flag_200d_cross_up")).alias("n_cross_up"),
        F.count_if(F.col("flag_200d_cross_down")).alias("n_cross_down"),
        F.count_if(F.col("flag_large_move")).alias("n_large_move"),
        F.count_if(F.col("flag_high_rvol")).alias("n_high_rvol"),
        F.avg(_score()).alias("mean_score"),
    )


def sector_summary(signals: DataFrame, universe: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Signals of one date summarised by sector; a null sector is its own group."""
    joined = signals.join(universe.select("symbol", "sector"), "symbol")
    return joined.groupBy("sector").agg(
        F.count(F.lit(1)).alias("n_symbols"),
        F.count_if(F.col("event_flag_count") > 0).alias("n_flagged"),
        F.count_if(_score() >= F.lit(settings.min_score)).alias("n_passing"),
        F.avg(_score()).alias("mean_score"),
        F.max(_score()).alias("max_score"),
    )


def sector_top_movers(signals: DataFrame, universe: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """The highest-scoring symbols of each sector."""
    joined = signals.join(universe.select("symbol", "sector"), "symbol")
    return top_per_group(joined, ["sector"], _by_score(), settings.sector_top_n).select(
        "sector", "rank", "symbol", "interestingness_score", "ret_1d"
    )


def feature_document(signals: DataFrame, symbol: str) -> DataFrame:
    """One symbol's full feature row as a JSON object keyed by column name."""
    cols = RANKED_SIGNAL_COLUMNS if "rank" in signals.columns else SIGNAL_COLUMNS
    return signals.filter(F.col("symbol") == F.lit(symbol)).select(
        "symbol",
        "run_date",
        F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"}).alias(
            "features_json"
        ),
    )
