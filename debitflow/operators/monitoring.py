"""Run-log monitoring: the summary table, rerun drift and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def monitoring_summary(log: DataFrame) -> DataFrame:
    """Latest created_at per (datamart_name, load_date, total_rows).

    Repeated log rows collapse; reruns that logged another count stay as
    their own rows, so drift between reruns remains visible.
    """
    return log.groupBy("datamart_name", "load_date", "total_rows").agg(
        F.max("created_at").alias("created_at")
    )


def latest_logged_count(log: DataFrame) -> DataFrame:
    """Per (datamart_name, load_date): total_rows of the latest log row,
    the largest count when several rows share that time."""
    return log.groupBy("datamart_name", "load_date").agg(
        F.max(F.struct("created_at", "total_rows"))["total_rows"].alias("latest_rows")
    )


def monitoring_drift(log: DataFrame) -> DataFrame:
    """Mart loads whose reruns logged different row counts for one date."""
    stats = log.groupBy("datamart_name", "load_date").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_distinct("total_rows").alias("distinct_counts"),
        F.min("total_rows").alias("min_rows"),
        F.max("total_rows").alias("max_rows"),
        F.max(F.struct("created_at", "total_rows"))["total_rows"].alias("latest_rows"),
    )
    return stats.where(F.col("distinct_counts") >= 2)


def missing_loads(log: DataFrame) -> DataFrame:
    """Unbroken runs of days on which a mart was not loaded.

    Every mart is due each day from its own first load date to the latest load
    date of the whole log. Gaps lie between one load date of a mart and its
    next, or the day after the latest date, so no calendar is built.
    """
    loaded = log.select("datamart_name", "load_date").distinct()
    latest = log.agg(F.max("load_date").alias("latest"))  # one row
    days = Window.partitionBy("datamart_name").orderBy("load_date")  # a row per day of a mart
    following = loaded.join(F.broadcast(latest)).select(
        "datamart_name",
        F.date_add("load_date", 1).alias("gap_start"),
        F.date_sub(F.coalesce(F.lead("load_date").over(days), F.date_add("latest", 1)), 1).alias("gap_end"),
    )
    return following.where("gap_end >= gap_start").withColumn("missing_days", F.datediff("gap_end", "gap_start") + 1)
