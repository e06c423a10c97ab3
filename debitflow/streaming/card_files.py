"""Build the daily mart as each day's three extract files land.

The stream watches the extracts for new (extract, file_date) pairs, either
as landed tables or as CSV files in a landing folder (landing_mart_stream). A file
date is ready once all three extracts have it; every micro-batch builds the
mart of the ready dates that it brought something for (each exactly as a daily
run: rows whose file_date and load_date are that date), writes them as lake
partitions and records them as done. If a later drop adds to an extract, its date is
built anew and its partition replaced, so no row is lost and none repeats. Records
are kept per batch id, and a replayed batch rewrites its own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from debitflow.operators.mart import build_mart
from debitflow.sinks import lake
from debitflow.sinks.paths import table_exists
from debitflow.sources.extracts import EXTRACT_STEMS, file_date_of, read_extract_csv_stream, scan_daily_csv
from debitflow.streaming.common import run_to_end, start_batches

BATCH = "batch_id"
SEEN = T.StructType(
    [
        T.StructField("extract", T.StringType()),
        T.StructField("file_date", T.DateType()),
        T.StructField(BATCH, T.LongType()),
    ]
)
DONE = T.StructType([T.StructField("load_date", T.DateType()), T.StructField(BATCH, T.LongType())])


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    if not table_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _write_batch(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(path)


def mart_batch(
    spark: SparkSession,
    arrivals: DataFrame,
    batch_id: int,
    root: str,
    extracts: Callable[[list], tuple[DataFrame, DataFrame, DataFrame]],
) -> None:
    """Record arrived files, then build and record the dates now complete."""
    tag = F.lit(batch_id).cast("long").alias(BATCH)
    _write_batch(arrivals.select("extract", "file_date", tag).distinct(), f"{root}/state/seen")
    seen = _read(spark, f"{root}/state/seen", SEEN).where(F.col(BATCH) <= F.lit(batch_id))
    complete = (
        seen.groupBy("file_date")
        .agg(F.count_distinct("extract").alias("n"))
        .where(F.col("n") == 3)
        .select(F.col("file_date").alias("load_date"))
    )
    brought = seen.where(F.col(BATCH) == F.lit(batch_id)).select(F.col("file_date").alias("load_date"))
    # Complete dates that this batch added to: at most a few per batch.
    ready = sorted(r["load_date"] for r in complete.join(brought, "load_date", "left_semi").collect())
    if ready:
        orders, statuses, trx = extracts(ready)
        same_day = [
            df.where(F.col("file_date").isin(ready) & (F.col("load_date") == F.col("file_date")))
            for df in (orders, statuses, trx)
        ]
        lake.write_lake(build_mart(*same_day), f"{root}/lake/debit_cards", ready)
    _write_batch(
        spark.createDataFrame([(d,) for d in ready], "load_date date").select("load_date", tag),
        f"{root}/state/done",
    )


def mart_file_stream(
    spark: SparkSession,
    arrivals: DataFrame,
    root: str,
    extracts: Callable[[list], tuple[DataFrame, DataFrame, DataFrame]],
    trigger: str = "available_now",
) -> StreamingQuery:
    """Run the daily mart over a stream of (extract, file_date) arrivals.

    `extracts(dates)` returns the three extract DataFrames holding (at least)
    those file dates; the job keeps file_date = load_date = date per date.
    """
    q = start_batches(
        arrivals,
        lambda df, batch_id: mart_batch(spark, df, batch_id, root, extracts),
        f"{root}/checkpoints/mart",
        trigger,
    )
    if trigger in ("available_now", "once"):
        run_to_end(q)
    return q


def built_dates(spark: SparkSession, root: str) -> DataFrame:
    return _read(spark, f"{root}/state/done", DONE).select("load_date").distinct()


def landing_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """(extract, file_date) of the daily CSV extracts as they land in
    `folder` (files or Spark output folders named <stem>_<YYYY-MM-DD>.csv).

    Only the file path is read from each new file's rows, so the stream
    tracks arrivals without parsing the extracts.
    """
    parts = []
    for table, stem in EXTRACT_STEMS.items():
        rows = read_extract_csv_stream(spark, f"{folder.rstrip('/')}/{stem}_[0-9]*.csv", table)
        parts.append(
            rows.select(
                F.lit(table).alias("extract"), file_date_of(F.col("_metadata.file_path"), stem).alias("file_date")
            ).where("file_date is not null")
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def landing_mart_stream(
    spark: SparkSession, folder: str, root: str, trigger: str = "available_now"
) -> StreamingQuery:
    """The daily mart of every file date whose three CSV extracts have
    landed in `folder`, built once per date as the files arrive."""
    def extracts(dates):
        out = []
        for table in EXTRACT_STEMS:
            df = None
            for d in dates:
                one = scan_daily_csv(spark, folder, table, d)
                df = one if df is None else df.unionByName(one)
            out.append(df)
        return tuple(out)

    return mart_file_stream(spark, landing_arrivals(spark, folder), root, extracts, trigger)
