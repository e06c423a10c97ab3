"""The command line finds every job and runs one end to end."""

from __future__ import annotations

from debitflow.cli import main


def test_run_one_job(spark, sf0001, scratch):
    assert main(["series_distinct_rows", sf0001, f"{scratch}/out"]) == 0
    assert spark.read.parquet(f"{scratch}/out").count() > 0
