"""From raw documents to packed training sequences, in stages that can each be run again.

``run(spark, data_dir)`` reads ``documents`` (and ``benchmark``) in ``data_dir``. Every stage
is written as a table and read again as the next one's input.
"""

from __future__ import annotations

import functools
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from barwatch.llm import languages, leaks, near_copies, packing, passages
from barwatch.llm.queries import tokenizer_json
from barwatch.storage import checkpoint_root

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
BATCH_BYTES = 4 << 20


def readable_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that are mainly in one known language."""
    return languages.in_one_language(docs, languages.learn(docs))


def one_near_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class of near copies."""
    return near_copies.one_of_each(docs)


def repeats_cut(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document has too."""
    return passages.without_repeats(docs)


def benchmark_free(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return leaks.without_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents' ids into training sequences."""
    return packing.pack(docs, tokenizer_json(), with_ids=True)


def in_small_batches(stage: Stage) -> Stage:
    """The stage with smaller Arrow batches, a setting that the session keeps.

    Every core holds several batches of texts at a time, outside the executor's heap; the
    default size suits tables of numbers.
    """

    @functools.wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
        return stage(spark, docs, data_dir)

    return run_stage


STAGES = [
    ("language", in_small_batches(readable_language)),
    ("near copies", in_small_batches(one_near_copy)),
    ("repeated passages", in_small_batches(repeats_cut)),
    ("benchmark leaks", in_small_batches(benchmark_free)),
    ("packing", in_small_batches(packed)),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the packed pieces with their ids."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = f"{checkpoint_root(spark)}/pipeline-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
