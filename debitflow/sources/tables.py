"""Read the landed Parquet tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from debitflow.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One landed table, typed by its declared schema (no inference)."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The same table as a file stream source.

    A file stream source watches a folder; a single landed file is matched
    through a one-file glob so that the table can also be replayed as a stream.
    """
    path = table_path(data_dir, name)
    return spark.readStream.schema(TABLES[name]).parquet(path[:-1] + "[" + path[-1] + "]")
