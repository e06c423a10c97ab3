"""Deliver a table to an external relational database for serving, and read
it back in parallel.

Writes go through Spark's JDBC writer in batches, from a bounded number of
tasks so the database sees a bounded number of connections; `truncate`
keeps the target table's definition while replacing its rows. The read-back
splits a numeric or date column into ranges read by parallel tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def publish_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    batch_size: int = 10_000,
    max_connections: int = 8,
) -> None:
    """Replace the rows of `table` with `df`, inserting in batches."""
    (
        df.coalesce(max_connections)
        .write.mode("overwrite")
        .option("truncate", True)
        .option("batchsize", batch_size)
        .option("numPartitions", max_connections)
        .jdbc(url, table, properties=properties or {})
    )


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str,
    lower_bound: str | int,
    upper_bound: str | int,
    num_partitions: int = 8,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read `table` with `num_partitions` parallel range queries on
    `partition_column` (bounds only shape the ranges; no row is dropped)."""
    return (
        spark.read.option("partitionColumn", partition_column)
        .option("lowerBound", str(lower_bound))
        .option("upperBound", str(upper_bound))
        .option("numPartitions", num_partitions)
        .jdbc(url, table, properties=properties or {})
    )
