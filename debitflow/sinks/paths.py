"""Questions about storage paths, answered by the cluster's file system."""

from __future__ import annotations

from pyspark.sql import SparkSession


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a dataset folder (or file) exists at `path`."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a write to the dataset folder has been committed as a whole."""
    return table_exists(spark, f"{path}/_SUCCESS")


def list_names(spark: SparkSession, pattern: str, parts: int = 1) -> list[str]:
    """The last `parts` parts of every path that matches a glob pattern."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(pattern)
    found = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(hpath)
    return ["/".join(status.getPath().toString().split("/")[-parts:]) for status in found or []]


def move(spark: SparkSession, source: str, target: str) -> bool:
    """Move a folder that this run has written to its final place; False if something is there."""
    jvm = spark.sparkContext._jvm
    paths = [jvm.org.apache.hadoop.fs.Path(path) for path in (source, target)]
    fs = paths[1].getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(paths[1]):
        return False
    fs.mkdirs(paths[1].getParent())
    return bool(fs.rename(*paths))
