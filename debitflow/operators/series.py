"""The hourly series written into the raw table by every daily insert."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The five names every id is written with.
SERIES_NAMES = ("Alice", "Bob", "Charlie", "David", "Eve")


def hourly_series(
    spark: SparkSession, now: dt.datetime, n: int = 1000, names: Sequence[str] = SERIES_NAMES
) -> DataFrame:
    """Ids 0..n-1, each once per name, dated by the hour `id` hours before
    the start of the current hour."""
    # A zoneless literal built from text, so the session time zone plays no part.
    hour = F.lit(now.replace(minute=0, second=0, microsecond=0, tzinfo=None).isoformat(sep=" ")).cast(T.TimestampNTZType())
    ids = spark.range(n)
    return ids.select(
        F.col("id").cast("long").alias("id"),
        F.explode(F.array(*[F.lit(x) for x in names])).alias("name"),
        F.to_date(F.timestamp_add("HOUR", -F.col("id"), hour)).alias("dt"),
    )


def insert_rows(df: DataFrame, path: str, columns: Sequence[str]) -> None:
    """Append a query result to a table, repeats kept (no key, no dedupe)."""
    df.select(*columns).write.mode("append").parquet(path)
