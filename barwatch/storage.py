"""Where jobs keep their tables, exports and stream checkpoints.

The store root is the session setting ``barwatch.store.dir`` when present,
else a ``barwatch`` folder under ``spark.sql.warehouse.dir``: both are shared
locations on a cluster. Each input folder gets its own sub-store, so jobs over
different inputs never mix their tables.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from barwatch.errors import EmptyInputError

STORE_CONF = "barwatch.store.dir"


def _input_key(data_dir: str) -> str:
    norm = data_dir.rstrip("/")
    return hashlib.sha1(norm.encode("utf-8")).hexdigest()[:16]


def store_root(spark: SparkSession, data_dir: str) -> str:
    base = spark.conf.get(STORE_CONF, None) or spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/barwatch/{_input_key(data_dir)}"


def table_location(spark: SparkSession, data_dir: str, name: str) -> str:
    return f"{store_root(spark, data_dir)}/{name}"


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's checkpoint folder; one under the store is set only when none is configured."""
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if configured:
        return configured.rstrip("/")
    base = spark.conf.get(STORE_CONF, None) or spark.conf.get("spark.sql.warehouse.dir")
    root = f"{base.rstrip('/')}/barwatch/_checkpoints"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a shared folder to write to."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def _file_system(spark: SparkSession, path: str):
    """Hadoop's file system of a path, and the path as its object."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def table_exists(spark: SparkSession, path: str) -> bool:
    fs, folder = _file_system(spark, path)
    return fs.exists(folder) and len(fs.listStatus(folder)) > 0


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a table's last write ended with Spark's success mark."""
    fs, mark = _file_system(spark, f"{path}/_SUCCESS")
    return fs.exists(mark)


def replace_table(df: DataFrame, path: str) -> None:
    """Replace a whole table with the rows of ``df``."""
    df.write.mode("overwrite").parquet(path)


def versions(spark: SparkSession, path: str) -> list[str]:
    """The complete versions of a table, oldest first; one whose write was cut short is not among them."""
    fs, folder = _file_system(spark, path)
    if not fs.exists(folder):
        return []
    found = sorted(s.getPath().toString() for s in fs.listStatus(folder) if s.isDirectory())
    return [v for v in found if is_complete(spark, v)]


def store_version(df: DataFrame, path: str) -> DataFrame:
    """Write a new version of a table beside the live one, then switch to it; returns the stored rows.

    Readers take the newest complete version, and a version is complete once Spark's committer
    has put its success mark there. Until then, and for good if the write fails, the version
    before stays live, and readers that have begun keep their files. Older versions are left
    to the storage's retention rules; ``versions`` lists them.
    """
    spark = df.sparkSession
    fs, folder = _file_system(spark, path)
    taken = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
    number = max((int(name.split("-")[0]) for name in taken if name[:1].isdigit()), default=0) + 1
    version = f"{path}/{number:010d}-{uuid.uuid4().hex[:8]}"
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(version)
    return spark.read.schema(df.schema).parquet(version)


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The live version of a table that ``store_version`` writes."""
    complete = versions(spark, path)
    if not complete:
        raise EmptyInputError(f"no complete version of the table {path}")
    return spark.read.parquet(complete[-1])


def replace_day(df: DataFrame, path: str, column: str, day: str) -> None:
    """Replace the partition of one ``day``, also by no rows at all."""
    df.drop(column).write.mode("overwrite").parquet(f"{path}/{column}={day}")


def replace_partition(df: DataFrame, path: str, column: str) -> None:
    """Replace only the partitions of ``column`` present in ``df``; others stay as they are."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(path)
    )
