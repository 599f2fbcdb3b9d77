"""Silver bars kept current while raw price responses arrive as a stream.

Only the newest payload day's latest run counts, and within it each member
symbol's last response. Every micro-batch is landed (validated, body kept) as
its own batch partition, so a replay overwrites rather than duplicates. The
job then recomputes which response wins for each member symbol. Symbols whose
winner changed, including every symbol superseded when a newer run starts,
have their hash buckets rebuilt from the clean bars of the static landings,
reconciled once and stored with their landing day, plus the winning responses' bars. The winner table and the rejects are rewritten after
the buckets, so a batch interrupted at any point replays to the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwatch.operators import prices, universe
from barwatch.operators.universe import ingestion_day
from barwatch.settings import DEFAULT, Settings
from barwatch.sources import schemas, tables
from barwatch.sources.payloads import REASON_NO_RESPONSE, typed_bars, validated
from barwatch.storage import replace_table, table_exists, table_location
from barwatch.streaming.common import (
    file_stream,
    replace_buckets,
    run_available,
    stream_checkpoint,
    symbol_bucket,
)

ROOT = "stream_payloads_v3"
LOG = f"{ROOT}/responses"
STATIC = f"{ROOT}/static_clean"
SILVER = f"{ROOT}/silver"
WINNERS = f"{ROOT}/winners"
REJECTS = f"{ROOT}/rejects"

LOG_SCHEMA = T.StructType(
    schemas.PRICE_PAYLOADS.fields
    + [
        T.StructField("accepted", T.BooleanType(), True),
        T.StructField("reason", T.StringType(), True),
        T.StructField("bucket", T.IntegerType(), True),
        T.StructField("batch", T.LongType(), True),
    ]
)
STATIC_SCHEMA = T.StructType(schemas.BRONZE_PRICES.fields + [T.StructField("bucket", T.IntegerType(), True)])
SILVER_SCHEMA = T.StructType(
    [f for f in schemas.PRICE_BARS.fields if f.name != "ingestion_date"]
    + [T.StructField("bucket", T.IntegerType(), True)]
)
WINNER_SCHEMA = (
    "symbol string, requested_at timestamp, batch bigint, accepted boolean, reason string, bucket int"
)
REJECT_SCHEMA = "symbol string, ingestion_date date, reason string"


class _Store:
    """Locations of the stream's tables for one input folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.log = table_location(spark, data_dir, LOG)
        self.static = table_location(spark, data_dir, STATIC)
        self.silver = table_location(spark, data_dir, SILVER)
        self.winners = table_location(spark, data_dir, WINNERS)
        self.rejects = table_location(spark, data_dir, REJECTS)


def _prepare(spark: SparkSession, data_dir: str, store: _Store, settings: Settings) -> None:
    """Reconcile the static bronze landings once per store: clean bars by bucket, with their landing day."""
    if table_exists(spark, store.winners):
        return
    clean = prices.newest_bars(tables.price_bars(spark, data_dir)).withColumn(
        "bucket", symbol_bucket(F.col("symbol"), settings.symbol_buckets)
    )
    clean.write.mode("overwrite").partitionBy("bucket").parquet(store.static)
    static = spark.read.schema(STATIC_SCHEMA).parquet(store.static)
    static.drop("ingestion_date").write.mode("overwrite").partitionBy("bucket").parquet(store.silver)
    # Written last: its presence marks the preparation as complete.
    replace_table(spark.createDataFrame([], WINNER_SCHEMA), store.winners)


def current_winners(log: DataFrame, members: DataFrame) -> DataFrame:
    """Per member symbol, its last response in the newest day's latest run."""
    latest = log.select(
        F.max(F.struct(ingestion_day(log).alias("d"), F.col("run_started_at").alias("r"))).alias("m")
    )
    # One row: the newest (day, run) pair.
    in_run = log.join(
        F.broadcast(latest),
        (ingestion_day(log) == F.col("m.d")) & (F.col("run_started_at") == F.col("m.r")),
        "left_semi",
    ).join(members, "symbol", "left_semi")
    return in_run.groupBy("symbol").agg(
        F.max(F.struct("requested_at", "batch", "accepted", "reason", "bucket")).alias("w")
    ).select("symbol", "w.requested_at", "w.batch", "w.accepted", "w.reason", "w.bucket")


def _rebuild(
    spark: SparkSession, store: _Store, winners: DataFrame, day_text: str | None,
    buckets: list[int], settings: Settings,
) -> None:
    """Rebuild the silver bars of ``buckets`` from static bronze plus accepted winning responses."""
    log = spark.read.schema(LOG_SCHEMA).parquet(store.log).filter(
        (F.col("ingestion_date") == F.lit(day_text)) & F.col("bucket").isin(buckets)
    )
    chosen = winners.filter(F.col("accepted") & F.col("bucket").isin(buckets)).select(
        "symbol", "requested_at", "batch"
    )
    responses = log.join(chosen, ["symbol", "requested_at", "batch"], "left_semi")
    parsed = validated(responses).withColumn("landing", ingestion_day(responses))
    landed = typed_bars(parsed, keep=["symbol", "landing"]).select(
        *schemas.SILVER_PRICE_COLUMNS, F.col("landing").alias("ingestion_date")
    )
    static = (
        spark.read.schema(STATIC_SCHEMA).parquet(store.static)
        .filter(F.col("bucket").isin(buckets))
        .drop("bucket")
    )
    silver = prices.silver_prices(static.unionByName(landed)).withColumn(
        "bucket", symbol_bucket(F.col("symbol"), settings.symbol_buckets)
    )
    # One marker row (null symbol) per rebuilt bucket, so that a bucket whose bars all
    # came from a superseded response is still replaced, by an empty set of bars.
    markers = spark.createDataFrame([(b,) for b in buckets], "bucket int").select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in SILVER_SCHEMA.fields if f.name != "bucket"],
        "bucket",
    )
    replace_buckets(silver.unionByName(markers), store.silver)


def _rejects(members: DataFrame, winners: DataFrame, day) -> DataFrame:
    """Member symbols without an accepted winning response, with the cause."""
    outcome = members.join(winners.select("symbol", "accepted", "reason"), "symbol", "left")
    return outcome.filter(~F.coalesce(F.col("accepted"), F.lit(False))).select(
        "symbol",
        F.lit(day).cast("date").alias("ingestion_date"),
        F.coalesce(F.col("reason"), F.lit(REASON_NO_RESPONSE)).alias("reason"),
    )


def apply_responses(
    spark: SparkSession, store: _Store, members: DataFrame, batch: DataFrame, batch_id: int,
    settings: Settings,
) -> None:
    """Land one micro-batch of responses and bring the silver buckets it affects up to date."""
    landed = validated(batch).select(
        *[f.name for f in schemas.PRICE_PAYLOADS.fields],
        "accepted",
        "reason",
        symbol_bucket(F.col("symbol"), settings.symbol_buckets).alias("bucket"),
        F.lit(batch_id).cast("long").alias("batch"),
    )
    (
        landed.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("ingestion_date", "bucket", "batch")
        .parquet(store.log)
    )
    # Bodies are not read here: the winner choice needs the small columns only.
    log = spark.read.schema(LOG_SCHEMA).parquet(store.log).drop("body")
    head = log.select(
        F.max(F.struct(ingestion_day(log).alias("d"), F.col("ingestion_date").alias("t"))).alias("m")
    ).first()["m"]
    staged_path = store.winners + "_next"
    replace_table(current_winners(log, members), staged_path)
    new = spark.read.schema(WINNER_SCHEMA).parquet(staged_path)
    old = spark.read.schema(WINNER_SCHEMA).parquet(store.winners)
    n, o = new.alias("n"), old.alias("o")
    changed = n.join(o, F.col("n.symbol") == F.col("o.symbol"), "full_outer").filter(
        ~(F.col("n.requested_at").eqNullSafe(F.col("o.requested_at"))
          & F.col("n.batch").eqNullSafe(F.col("o.batch")))
    )
    # At most the bucket count.
    buckets = sorted(
        r["b"] for r in changed.select(F.coalesce(F.col("n.bucket"), F.col("o.bucket")).alias("b"))
        .distinct().collect()
    )
    if buckets:
        _rebuild(spark, store, new, head["t"], buckets, settings)
    replace_table(new, store.winners)
    replace_table(_rejects(members, new, head["d"]), store.rejects)


def price_refresh_stream(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Read raw price responses as a stream and keep silver bars current; returns the silver bars."""
    store = _Store(spark, data_dir)
    members = universe.member_symbols(tables.universe_snapshots(spark, data_dir))
    _prepare(spark, data_dir, store, settings)
    stream = file_stream(spark, tables.table_path(data_dir, "price_payloads"), schemas.PRICE_PAYLOADS)
    run_available(
        stream.writeStream.foreachBatch(
            lambda batch, batch_id: apply_responses(spark, store, members, batch, batch_id, settings)
        ),
        stream_checkpoint(spark, data_dir, "price_refresh_clean"),
    )
    stored = spark.read.schema(SILVER_SCHEMA).parquet(store.silver)
    return stored.filter(F.col("symbol").isNotNull()).select(*schemas.SILVER_PRICE_COLUMNS)
