"""Session-level settings shared by the jobs: where scratch output goes."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs that must cut lineage, keep stream checkpoints or stage a table write
    their files below it, so every executor sees the same storage. Only a
    local session without the setting gets a folder of its own (its single
    machine is the whole cluster); any other session must name one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="debitflow-checkpoints-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never-used folder below the shared root for one run of a job."""
    return f"{shared_root(spark)}/debitflow/{label}-{uuid.uuid4().hex}"
