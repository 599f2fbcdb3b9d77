"""Each operator over the tables of one data folder, as ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwatch.llm import (
    collocations,
    languages,
    leaks,
    licenses,
    near_copies,
    packing,
    paragraph_trees,
    passages,
    repeated_lines,
    shards,
    toxicity,
    whitening,
)
from barwatch.llm.url_templates import Rule, has_prose, judge


URL_RULES = [
    Rule.of("allow", "com/"),
    Rule.of("block", "example.com/en/"),
    Rule.of("allow", "www.example.com/en/"),
    Rule.of("block", "net/es/"),
    Rule.of("block", "net/fr/"),
]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    """The fold of a document, from its id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def tokenizer_json() -> str:
    """The byte-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(encoding="utf-8")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces in training sequences of 2048 tokens."""
    return packing.pack(_table(spark, data_dir, "documents"), tokenizer_json())


def near_copies_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the class of near copies it belongs to."""
    return near_copies.near_copy_classes(_table(spark, data_dir, "documents"))


def repeated_passages_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage of 50 words or more that an earlier document has too."""
    return passages.repeated_passages(_table(spark, data_dir, "documents"))


def languages_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, learned from two of three folds."""
    docs = _table(spark, data_dir, "documents")
    model = languages.learn(docs.filter(_fold(3) != 1))
    found = docs.select("doc_id", (_fold(3) == 1).alias("held_out"), languages.predictor(model, docs).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.share").alias("score"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return leaks.leaked_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def equal_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 40 shards of near equal bytes."""
    dealt = shards.deal(_table(spark, data_dir, "documents"), 40)
    return dealt.withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})


def fingerprints_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint, against that of an edited text and of the next document."""
    return paragraph_trees.edited_by_next(_table(spark, data_dir, "documents"))


def toxicity_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, learned from three of four folds of the labels."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    model = toxicity.learn(toxicity.training_rows(docs, labels.filter(_fold(4) != 2)))
    scored = docs.select("doc_id", (_fold(4) == 2).alias("held_out"), toxicity.score(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def licenses_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's licence names and notices."""
    return licenses.scan(_table(spark, data_dir, "documents"))


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's verdict, by ``URL_RULES`` or by what the pages of its path's template hold."""
    return judge(_table(spark, data_dir, "pages"), URL_RULES, has_prose(F.col("html")))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's first 16 whitened components."""
    return whitening.whitened(_table(spark, data_dir, "embeddings"), 16)


def documents_without_common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that ten documents or more share."""
    cut = repeated_lines.without_repeated_lines(_table(spark, data_dir, "documents"), 10, keep_first=False)
    return cut.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def phrases_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every language's 2000 strongest phrases of two to four words."""
    return collocations.collocations(_table(spark, data_dir, "documents"))
