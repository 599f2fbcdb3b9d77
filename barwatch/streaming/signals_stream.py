"""All-dates signals kept current while bronze bars arrive as a stream.

Clean bars are stored with their landing day by (symbol bucket, year). A micro-batch is merged
into the partitions that it touches and no others; old landings are not kept or read again. The
merged partitions are staged first and then put in place, so a batch cut short at any point
replays to the same tables.

Signal rows are stored in the same partitions. For every bucket the batch touched, rows are
rebuilt from January 1 of the year of the earliest bar the batch brought: the windows
see that stretch plus each symbol's last 251 clean bars before it (the widest
frame), kept per symbol with a group limit. Earlier years stay as stored, since
later bars never change earlier rows; a late or corrected bar changes its own
row and every later row its frames reach. No watermark is used, so nothing
late is dropped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwatch.operators import prices, signals, universe
from barwatch.settings import DEFAULT, Settings
from barwatch.sources import schemas, tables
from barwatch.storage import is_complete, replace_table, table_exists, table_location
from barwatch.streaming.common import (
    file_stream,
    run_available,
    stream_checkpoint,
    symbol_bucket,
)

CLEAN = "stream_bars/clean_by_year"
STAGED = "stream_bars/staged"
SIGNALS = "stream_bars/signals_by_year"

# Bars before a rebuilt stretch that its frames can reach.
PRIOR_BARS = signals.PRICE_LOOKBACK - 1

PARTITION = [schemas.StructField(name, schemas.IntegerType(), True) for name in ("bucket", "year")]
CLEAN_SCHEMA = schemas.StructType([*schemas.BRONZE_PRICES.fields, *PARTITION])
STAGED_SCHEMA = schemas.StructType([*CLEAN_SCHEMA.fields, schemas.StructField("batch", schemas.LongType(), True)])
STORED_SCHEMA = schemas.StructType([*schemas.SIGNALS.fields, *PARTITION])


def _replace_partitions(rows: DataFrame, path: str) -> None:
    """Replace the (bucket, year) partitions that ``rows`` has; others stay."""
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("bucket", "year")
        .parquet(path)
    )


def merge_bars(
    spark: SparkSession, clean_path: str, staged_path: str, bars: DataFrame, batch_id: int, settings: Settings
) -> DataFrame:
    """Merge new bronze bars into the stored clean bars; returns the merged partitions.

    A complete staged merge of the same batch is put in place again instead of being computed
    again: the clean table may have lost a partition that was just being replaced.
    """

    def placed(rows: DataFrame) -> DataFrame:
        bucket = symbol_bucket(F.col("symbol"), settings.symbol_buckets)
        return rows.withColumns({"bucket": bucket, "year": F.year("date")})

    if not _is_staged(spark, staged_path, batch_id):
        known = prices.typed_bronze(bars)
        if table_exists(spark, clean_path):
            # At most one row per bucket and year.
            touched = F.broadcast(placed(known).select("bucket", "year").distinct())
            stored = spark.read.schema(CLEAN_SCHEMA).parquet(clean_path)
            known = known.unionByName(stored.join(touched, ["bucket", "year"], "left_semi").drop("bucket", "year"))
        merged = placed(prices.newest_bars(known))
        replace_table(merged.withColumn("batch", F.lit(batch_id).cast("long")), staged_path)
    staged = spark.read.schema(STAGED_SCHEMA).parquet(staged_path)
    _replace_partitions(staged.select(*CLEAN_SCHEMA.names), clean_path)
    return staged


def _is_staged(spark: SparkSession, path: str, batch_id: int) -> bool:
    if not is_complete(spark, path):
        return False
    row = spark.read.schema(STAGED_SCHEMA).parquet(path).first()
    return row is not None and row["batch"] == batch_id


def rebuild_from(
    spark: SparkSession, clean_path: str, out_path: str, members: DataFrame,
    starts: dict[int, dt.date], settings: Settings,
) -> None:
    """Recompute the signal rows of each bucket from its start date on, and store them."""
    if not starts:
        return
    # One row per touched bucket: at most the bucket count.
    cuts = spark.createDataFrame(sorted(starts.items()), "bucket int, start date")
    clean = spark.read.schema(CLEAN_SCHEMA).parquet(clean_path).filter(F.col("bucket").isin(list(starts)))
    bars = prices.member_bars(clean, members).join(F.broadcast(cuts), "bucket")
    recent = bars.filter(F.col("date") >= F.col("start"))
    w = Window.partitionBy("symbol").orderBy(F.col("date").desc())
    prior = (
        bars.filter(F.col("date") < F.col("start"))
        .withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") <= PRIOR_BARS)
        .drop("_rn")
    )
    rows = (
        signals.all_dates_signals(recent.unionByName(prior), settings)
        .withColumn("bucket", symbol_bucket(F.col("symbol"), settings.symbol_buckets))
        .join(F.broadcast(cuts), "bucket")
        .filter(F.col("run_date") >= F.col("start"))
        .drop("start")
        .withColumn("year", F.year("run_date"))
    )
    _replace_partitions(rows, out_path)


def batch_starts(rows: DataFrame) -> dict[int, dt.date]:
    """Per touched bucket, January 1 of the earliest year that the batch brought bars of."""
    firsts = rows.groupBy("bucket").agg(F.min("date").alias("first")).collect()
    # At most one row per bucket.
    return {
        r["bucket"]: dt.date(r["first"].year, 1, 1) for r in firsts if r["first"] is not None
    }


def signals_stream(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Read bronze bars as a stream and keep the all-dates signal table current."""
    clean_path, staged_path, out_path = (table_location(spark, data_dir, t) for t in (CLEAN, STAGED, SIGNALS))
    members = universe.member_symbols(tables.universe_snapshots(spark, data_dir))

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        merged = merge_bars(spark, clean_path, staged_path, batch, batch_id, settings)
        rebuild_from(spark, clean_path, out_path, members, batch_starts(merged), settings)

    stream = file_stream(spark, tables.table_path(data_dir, "price_bars"), schemas.PRICE_BARS)
    run_available(
        stream.writeStream.foreachBatch(apply_batch),
        stream_checkpoint(spark, data_dir, "signals_stream_merged"),
    )
    if not table_exists(spark, out_path):
        return spark.createDataFrame([], schemas.SIGNALS)
    return spark.read.schema(STORED_SCHEMA).parquet(out_path).select(*schemas.SIGNAL_COLUMNS)
