"""Positions over a whole order, with rows spread over many tasks whatever their values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from barwatch.functions.ranking import with_position


@pytest.fixture()
def many_tasks(spark):
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    yield
    spark.conf.set(setting, before)


def test_equal_scores_and_long_common_prefixes_spread(spark, many_tasks):
    name = F.concat(F.lit("the same long prefix "), F.lpad((F.col("id") * 7919 % 5000).cast("string"), 4, "0"))
    rows = spark.range(5000).select(F.lit(1.5).alias("score"), name.alias("name"))
    got = with_position(rows, [F.desc("score"), F.asc("name")], "rank").withColumn("task", F.spark_partition_id()).collect()
    assert [r["rank"] for r in sorted(got, key=lambda r: r["name"])] == list(range(1, 5001))
    sizes = [sum(r["task"] == t for r in got) for t in {r["task"] for r in got}]
    assert len(sizes) == 8 and max(sizes) < 1000


def test_no_rows(spark):
    assert with_position(spark.range(0), [F.asc("id")]).count() == 0
