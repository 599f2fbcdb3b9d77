"""Shared pieces of the incremental jobs: file streams, symbol buckets and stored tables."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barwatch.storage import checkpoint_root, store_root, table_exists


def file_stream(spark: SparkSession, path: str, schema: StructType, files_per_batch: int = 1000) -> DataFrame:
    """A Parquet file stream over a dataset folder, or over a single file by name filter.

    The path's own file system says which of the two it is.
    """
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    if not _is_folder(spark, path):
        folder, name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _is_folder(spark: SparkSession, path: str) -> bool:
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hadoop_path).isDirectory()


def symbol_bucket(symbol: Column, buckets: int) -> Column:
    """A stable hash bucket of the symbol: the unit an incremental rewrite replaces."""
    return F.pmod(F.xxhash64(symbol), F.lit(buckets)).cast("int")


def stream_checkpoint(spark: SparkSession, data_dir: str, name: str) -> str:
    """Progress folder of one stream, tied to the store that holds its tables.

    The store keeps a generation id for the stream; progress lives under that id
    in the checkpoint folder, so a new or emptied store never resumes progress
    that belongs to tables it no longer has.
    """
    marker = f"{store_root(spark, data_dir)}/_streams/{name}"
    if not table_exists(spark, marker):
        spark.createDataFrame([(uuid.uuid4().hex,)], "generation string").coalesce(1).write.mode(
            "overwrite"
        ).parquet(marker)
    generation = spark.read.parquet(marker).first()["generation"]
    return f"{checkpoint_root(spark)}/barwatch/{name}/{generation}"


def replace_buckets(df: DataFrame, path: str) -> None:
    """Replace only the bucket partitions present in ``df``."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("bucket")
        .parquet(path)
    )


def run_available(query_builder, checkpoint: str) -> None:
    """Process everything available now, then stop; progress is kept in ``checkpoint``."""
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
