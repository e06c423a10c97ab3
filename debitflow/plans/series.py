"""The raw hourly series table: monthly layout and collapsing repeated inserts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from debitflow.config import new_run_dir
from debitflow.functions.columns import year_month
from debitflow.operators.series import hourly_series
from debitflow.schemas import NAME_SERIES
from debitflow.sinks.paths import is_complete
from debitflow.sinks.warehouse import rebalanced, replace_table
from debitflow.sources.tables import read_table


def series_month_layout(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Rewrite the series into monthly partitions sorted by (id, dt) and
    report each partition: rows, distinct ids and date range.

    The report is computed from the rewritten table.
    """
    run_dir = run_dir or new_run_dir(spark, "series-layout")
    path = f"{run_dir}/raw/my_table"
    rows = read_table(spark, data_dir, "name_series").withColumn("year_month", year_month("dt"))
    replace_table(rows, path, partition_by=["year_month"], sort_by=["id", "dt"])
    stored = T.StructType(list(NAME_SERIES.fields) + [T.StructField("year_month", T.IntegerType())])
    back = spark.read.schema(stored).parquet(path)
    return back.groupBy("year_month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("id").alias("distinct_ids"),
        F.min("dt").alias("min_dt"),
        F.max("dt").alias("max_dt"),
    )


def hourly_series_insert(
    spark: SparkSession, data_dir: str, now: dt.datetime = dt.datetime(2024, 8, 1, 12, 30), run_dir: str | None = None
) -> DataFrame:
    """The daily insert into the raw series table; returns the table afterwards.

    A run folder without the table starts it as a copy of `name_series`. The
    insert adds one row per hour back from `now` for each of five names; rows
    that exist already are added again. The table is partitioned by month and
    sorted by (id, dt).
    """
    path = f"{run_dir or new_run_dir(spark, 'series-insert')}/raw/my_table"
    if not is_complete(spark, path):
        rows = read_table(spark, data_dir, "name_series").withColumn("year_month", year_month("dt"))
        replace_table(rows, path, partition_by=["year_month"], sort_by=["id", "dt"])
    new = hourly_series(spark, now).withColumn("year_month", year_month("dt"))
    rebalanced(new, ["year_month"], ["id", "dt"]).write.mode("append").partitionBy("year_month").parquet(path)
    return spark.read.schema(NAME_SERIES).parquet(path).select(*NAME_SERIES.fieldNames())


def series_distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (id, name, dt) rows of the series with their copy counts."""
    return read_table(spark, data_dir, "name_series").groupBy("id", "name", "dt").agg(
        F.count(F.lit(1)).alias("copies")
    )


# Reference SQL (DuckDB dialect).
SERIES_MONTH_LAYOUT_SQL = """
SELECT CAST(year(dt) * 100 + month(dt) AS INTEGER) AS year_month, count(*) AS rows,
       count(DISTINCT id) AS distinct_ids, min(dt) AS min_dt, max(dt) AS max_dt
FROM name_series GROUP BY 1
"""

SERIES_DISTINCT_ROWS_SQL = "SELECT id, name, dt, count(*) AS copies FROM name_series GROUP BY id, name, dt"

HOURLY_SERIES_INSERT_SQL = """
SELECT id, name, dt FROM name_series
UNION ALL
SELECT i, n, CAST(TIMESTAMP '2024-08-01 12:00:00' - to_hours(i) AS DATE)
FROM range(1000) h(i), (VALUES ('Alice'), ('Bob'), ('Charlie'), ('David'), ('Eve')) v(n)
"""
