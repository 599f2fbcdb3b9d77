"""The command-line runner lists jobs, prints results and writes them."""

from __future__ import annotations

import os

from barwatch.__main__ import main
from barwatch.plans.catalog import jobs


def test_list_names_every_job(capsys):
    assert main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    assert names == sorted(jobs()) and "signals_latest" in names


def test_writes_a_job_result(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "top10")
    assert main(["scan_top10", sf001, "--out", out]) == 0
    written = spark.read.parquet(out)
    assert written.count() == min(10, jobs()["signals_latest"](spark, sf001).count())
