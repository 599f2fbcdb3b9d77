"""The newest price refresh: which responses count, what lands and what is rejected."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwatch.errors import EmptyInputError
from barwatch.operators.universe import ingestion_day
from barwatch.sources.payloads import REASON_NO_RESPONSE, typed_bars, validated
from barwatch.sources.schemas import BAR_VALUE_COLUMNS


@dataclass(frozen=True)
class RefreshRun:
    """The newest payload day and its latest run start."""

    day: dt.date
    run_started_at: dt.datetime


def latest_run(payloads: DataFrame) -> RefreshRun:
    """Newest ingestion day of the payloads and the latest run started that day."""
    row = payloads.select(
        F.max(F.struct(ingestion_day(payloads).alias("d"), F.col("run_started_at").alias("r"))).alias("m")
    ).first()
    if row is None or row["m"] is None or row["m"]["d"] is None:
        raise EmptyInputError("no price responses were landed")
    return RefreshRun(row["m"]["d"], row["m"]["r"])


def run_responses(payloads: DataFrame, run: RefreshRun) -> DataFrame:
    """Every response of the run, whatever its status."""
    return payloads.filter(
        (ingestion_day(payloads) == F.lit(run.day)) & (F.col("run_started_at") == F.lit(run.run_started_at))
    )


def chosen_responses(payloads: DataFrame, members: DataFrame, run: RefreshRun) -> DataFrame:
    """Per member symbol, its last response (largest requested_at) in the run, validated."""
    responses = run_responses(payloads, run).join(members, "symbol", "left_semi")
    last = responses.groupBy("symbol").agg(F.max("requested_at").alias("requested_at"))
    return validated(responses.join(last, ["symbol", "requested_at"], "left_semi"))


def response_outcomes(chosen: DataFrame) -> DataFrame:
    """The small per-symbol verdict of the chosen responses: no bodies, no bars."""
    return chosen.select(
        "symbol", "requested_at", "accepted", "reason", F.size("bars").alias("n_bars")
    )


def landed_bars(chosen: DataFrame, run: RefreshRun) -> DataFrame:
    """Bronze rows of the accepted responses: one per bar, repeated bars kept."""
    bars = typed_bars(chosen.filter(F.col("accepted")), keep=["symbol"])
    return bars.select("symbol", "date", *BAR_VALUE_COLUMNS, F.lit(run.day).alias("ingestion_date"))


def rejected_symbols(members: DataFrame, outcomes: DataFrame, run: RefreshRun) -> DataFrame:
    """Member symbols the run did not load, with the cause."""
    outcome = members.join(outcomes.select("symbol", "accepted", "reason"), "symbol", "left")
    return outcome.filter(~F.coalesce(F.col("accepted"), F.lit(False))).select(
        "symbol",
        F.lit(run.day).alias("ingestion_date"),
        F.coalesce(F.col("reason"), F.lit(REASON_NO_RESPONSE)).alias("reason"),
    )


def refresh_tally(members: DataFrame, outcomes: DataFrame, run: RefreshRun) -> DataFrame:
    """One row: member symbols, loaded and rejected symbols, and bars landed."""
    outcome = members.join(outcomes.select("symbol", "accepted", "n_bars"), "symbol", "left")
    ok = F.coalesce(F.col("accepted"), F.lit(False))
    return outcome.agg(
        F.count(F.lit(1)).alias("symbols_total"),
        F.count_if(ok).alias("symbols_loaded"),
        F.count_if(~ok).alias("symbols_rejected"),
        F.coalesce(F.sum(F.when(ok, F.col("n_bars").cast("long"))), F.lit(0).cast("long")).alias("bars_loaded"),
    ).select(F.lit(run.day).alias("ingestion_date"), "*")


def request_mismatch(payloads: DataFrame, members: DataFrame, run: RefreshRun) -> DataFrame:
    """Members the run never requested, and requested symbols outside the universe."""
    requested = run_responses(payloads, run).select("symbol").distinct()
    missing = members.join(requested, "symbol", "left_anti").select(
        "symbol", F.lit("no_response").alias("kind")
    )
    extra = requested.join(members, "symbol", "left_anti").select(
        "symbol", F.lit("not_in_universe").alias("kind")
    )
    return missing.unionByName(extra)
