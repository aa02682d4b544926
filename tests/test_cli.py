"""The command-line runner stores a job's result where it is told."""

import tempfile


def test_runner_writes_the_result(spark, sf0001):
    from vitrine.__main__ import main

    out = tempfile.mkdtemp(prefix="vitrine-cli-") + "/total_sales"
    assert main(["total_sales", sf0001, "--output", out]) == 0
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 1 and rows[0].n_items > 0
