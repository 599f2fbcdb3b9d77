"""Refresh jobs: land the newest universe and prices, reject bad responses, rebuild silver.

Landings are written as day partitions, replaced on a same-day rerun, and the
silver tables are rebuilt from every landing, so running a refresh twice, or
again after it stopped part way, leaves the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwatch.errors import EmptyInputError
from barwatch.operators import ingest, prices, universe
from barwatch.plans.inputs import Inputs
from barwatch.sources.payloads import SHAPE_ENVELOPE, SHAPE_LIST, holds_bars, typed_bars, validated, with_shape
from barwatch.sources.schemas import (
    BRONZE_PRICES as BRONZE_PRICES_SCHEMA,
    BRONZE_UNIVERSE as BRONZE_UNIVERSE_SCHEMA,
    SILVER_PRICE_COLUMNS,
)
from barwatch.storage import ensure_checkpoint_dir, replace_day, replace_partition, replace_table, store_version, table_location

BRONZE_UNIVERSE = "bronze_universe"
BRONZE_PRICES = "bronze_prices"
PRICE_REJECTS = "price_rejects"
SILVER_UNIVERSE = "silver_universe"
SILVER_PRICES = "silver_price_daily"
EXPORTS = "exports"


# ---- payload inspection -------------------------------------------------------------


def payload_shape_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw price response classified by JSON shape, with its bar count."""
    shaped = with_shape(Inputs(spark, data_dir).price_payloads)
    listed = F.col("shape").isin(SHAPE_LIST, SHAPE_ENVELOPE)
    return shaped.select(
        "symbol", "requested_at", "shape", F.when(listed, F.size("bars")).cast("int").alias("n_bars")
    )


def payload_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw price response accepted or rejected as a whole."""
    return validated(Inputs(spark, data_dir).price_payloads).select(
        "symbol", "requested_at", "accepted", "reason"
    )


def adj_close_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per list or envelope response, the key that supplies its adjusted close."""
    v = validated(Inputs(spark, data_dir).price_payloads)
    return v.filter(holds_bars()).select("symbol", "requested_at", "adj_source")


def bar_typing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bar object of every list or envelope response, typed; nothing filtered."""
    v = validated(Inputs(spark, data_dir).price_payloads)
    return typed_bars(v.filter(F.col("shape").isin(SHAPE_LIST, SHAPE_ENVELOPE)))


# ---- universe -----------------------------------------------------------------------


def latest_universe_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the newest constituent snapshot, unchanged, copies kept."""
    return universe.newest_snapshot(Inputs(spark, data_dir).universe_snapshots)


def universe_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct symbols of the newest snapshot in code-point order."""
    return universe.sorted_symbols(Inputs(spark, data_dir).universe_snapshots)


def universe_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index joins and departures between consecutive snapshots."""
    return universe.membership_changes(Inputs(spark, data_dir).universe_snapshots)


def silver_universe_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every snapshot row renamed and marked active."""
    return universe.silver_universe_all_rows(Inputs(spark, data_dir).universe_snapshots)


def universe_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the newest constituent list as that day's partition of the bronze universe."""
    inputs = Inputs(spark, data_dir)
    day = inputs.newest_universe_day
    landed = universe.landed_snapshot(inputs.universe_snapshots, day)
    path = table_location(spark, data_dir, BRONZE_UNIVERSE)
    replace_partition(landed, path, "ingestion_date")
    stored = spark.read.schema(BRONZE_UNIVERSE_SCHEMA).parquet(path)
    return stored.filter(F.col("ingestion_date") == F.lit(day))


def silver_universe_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and store the clean universe, with a Parquet export."""
    rows = Inputs(spark, data_dir).silver_universe
    return _store_silver(spark, data_dir, rows, SILVER_UNIVERSE)


# ---- prices -------------------------------------------------------------------------


def _chosen(inputs: Inputs) -> tuple[ingest.RefreshRun, DataFrame]:
    run = ingest.latest_run(inputs.price_payloads)
    return run, ingest.chosen_responses(inputs.price_payloads, inputs.members, run)


def price_ingest_rows(inputs: Inputs) -> DataFrame:
    """Bars the newest refresh would land, without writing them."""
    run, chosen = _chosen(inputs)
    return ingest.landed_bars(chosen, run)


def price_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the newest refresh's accepted bars as that day's bronze partition, and its rejects.

    The verdicts (one small row per symbol) are checkpointed, so the bodies are
    parsed once for them and once more for the bars that land.
    """
    inputs = Inputs(spark, data_dir)
    run, chosen = _chosen(inputs)
    ensure_checkpoint_dir(spark)
    outcomes = ingest.response_outcomes(chosen).checkpoint(eager=True)
    if outcomes.filter(F.col("accepted")).isEmpty():
        raise EmptyInputError(f"no price response of {run.day} was accepted")
    bars = ingest.landed_bars(chosen, run)
    path = table_location(spark, data_dir, BRONZE_PRICES)
    replace_partition(bars, path, "ingestion_date")
    rejects = ingest.rejected_symbols(inputs.members, outcomes, run)
    replace_day(rejects, table_location(spark, data_dir, PRICE_REJECTS), "ingestion_date", run.day)
    stored = spark.read.schema(BRONZE_PRICES_SCHEMA).parquet(path)
    return stored.filter(F.col("ingestion_date") == F.lit(run.day))


def price_ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest-universe symbols the newest refresh did not load, with the cause."""
    inputs = Inputs(spark, data_dir)
    run, chosen = _chosen(inputs)
    return ingest.rejected_symbols(inputs.members, ingest.response_outcomes(chosen), run)


def ingest_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome counts of the newest refresh."""
    inputs = Inputs(spark, data_dir)
    run, chosen = _chosen(inputs)
    return ingest.refresh_tally(inputs.members, ingest.response_outcomes(chosen), run)


def universe_payload_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members the latest run never requested, and requested symbols outside the universe."""
    inputs = Inputs(spark, data_dir)
    run = ingest.latest_run(inputs.price_payloads)
    return ingest.request_mismatch(inputs.price_payloads, inputs.members, run)


def bronze_prices_all_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bronze price landing, old and new, duplicates kept."""
    inputs = Inputs(spark, data_dir)
    return prices.typed_bronze(inputs.price_bars).unionByName(price_ingest_rows(inputs))


def silver_price_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and store clean daily bars from every bronze landing, with a Parquet export."""
    return _store_silver(spark, data_dir, Inputs(spark, data_dir).silver_prices, SILVER_PRICES)


def _store_silver(spark: SparkSession, data_dir: str, rows: DataFrame, name: str) -> DataFrame:
    stored = store_version(rows, table_location(spark, data_dir, name))
    replace_table(stored, table_location(spark, data_dir, f"{EXPORTS}/{name}"))
    return stored


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the newest universe and prices, then rebuild both silver tables from every landing.

    Returns the stored silver bars.
    """
    inputs = Inputs(spark, data_dir)
    universe_ingest(spark, data_dir)
    landed_path = table_location(spark, data_dir, BRONZE_PRICES)
    price_ingest(spark, data_dir)
    silver_universe_build(spark, data_dir)
    landed = spark.read.schema(BRONZE_PRICES_SCHEMA).parquet(landed_path)
    every_landing = prices.typed_bronze(inputs.price_bars).unionByName(landed)
    return _store_silver(spark, data_dir, prices.silver_prices(every_landing), SILVER_PRICES).select(
        *SILVER_PRICE_COLUMNS
    )
