"""Streaming payment ingestion and one-minute payment totals.

Each micro-batch is loaded into the keyed payments table: the first valid
row per new key is accepted, every other row rejected with a reason; both
outputs are written as partition load_batch=<batch id> and replaced if the
batch is replayed.

Two ways to know which keys are already stored:
  * key_check='table' (default): each batch's keys are looked up in the
    table. A small batch reads only the files that may hold one of its keys,
    a larger one reads the stored key column, and only a very large one shuffles
    it. This also honours rows loaded into the table by other means.
  * key_check='state': accepted keys are remembered in the stream's
    checkpointed state store (see key_state), so a batch costs work in
    proportion to its own rows however large the table grows, at the price
    of a Python call per key of the batch.
The minute job
also writes, per batch, the payments it accepted summed per one-minute
window of their own timestamp: late events land in their own window,
never dropped. The current totals are the sum of those per-batch deltas;
the windows a batch touched are written out as its update.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from debitflow.functions.columns import TOTAL_TYPE
from debitflow.sinks import keyed
from debitflow.sinks.paths import table_exists
from debitflow.schemas import PAYMENT_COLUMNS
from debitflow.streaming.common import run_to_end, start_batches
from debitflow.streaming.key_state import decide_keys

BATCH = keyed.BATCH_COLUMN
WINDOW_DELTAS = T.StructType(
    [
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("payments", T.LongType()),
        T.StructField("amount_total", TOTAL_TYPE),
        T.StructField("pay_date", T.DateType()),
        T.StructField(BATCH, T.LongType()),
    ]
)


def ingest_batch(spark: SparkSession, batch: DataFrame, batch_id: int, root: str) -> None:
    """Load one batch of raw feed rows, checking keys against the table."""
    keyed.insert_unique(spark, batch, f"{root}/stage/transactions", f"{root}/stage/rejects", batch_id)


def write_decided(decided: DataFrame, batch_id: int, root: str) -> None:
    """Write a batch of decided rows: rejects first, then accepted rows."""
    tag = F.lit(batch_id).cast("long").alias(BATCH)
    (
        decided.where(F.col("reason").isNotNull())
        .select(*keyed.REJECTS.fieldNames(), tag)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(f"{root}/stage/rejects")
    )
    (
        decided.where(F.col("reason").isNull())
        .select(*PAYMENT_COLUMNS, tag)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(f"{root}/stage/transactions")
    )


def _state_batch(spark: SparkSession, decided: DataFrame, batch_id: int, root: str, minutes: bool) -> None:
    keyed.ensure_keyed_table(spark, f"{root}/stage/transactions")
    decided.persist()
    write_decided(decided, batch_id, root)
    if minutes:
        update_minutes(spark, decided.where(F.col("reason").isNull()), batch_id, root)
    decided.unpersist()


def ingest_payments(
    spark: SparkSession,
    source: DataFrame,
    root: str,
    trigger: str = "available_now",
    key_check: str = "table",
) -> StreamingQuery:
    """Load a stream of feed rows into the keyed table below `root`.

    With the default trigger the query drains the input and returns; its
    checkpoint sits in <root>/checkpoints/ingest, so running it again
    continues where it stopped.
    """
    if key_check == "state":
        stream = decide_keys(source)

        def handle(df: DataFrame, batch_id: int) -> None:
            _state_batch(spark, df, batch_id, root, minutes=False)

    elif key_check == "table":
        stream = source

        def handle(df: DataFrame, batch_id: int) -> None:
            ingest_batch(spark, df, batch_id, root)

    else:
        raise ValueError(f"unknown key_check {key_check!r}")
    q = start_batches(stream, handle, f"{root}/checkpoints/ingest-{key_check}", trigger)
    if trigger in ("available_now", "once"):
        run_to_end(q)
    return q


def update_minutes(spark: SparkSession, accepted: DataFrame, batch_id: int, root: str) -> None:
    """Add one batch's accepted payments to the per-minute totals."""
    deltas = (
        accepted.where(F.col("timestamp").isNotNull())
        .withColumn("minute", F.window("timestamp", "1 minute"))  # keeps zoneless times zoneless
        .groupBy(F.col("minute.start").alias("window_start"))
        .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").cast(TOTAL_TYPE).alias("amount_total"))
        .withColumn("pay_date", F.to_date("window_start"))
        .withColumn(BATCH, F.lit(batch_id).cast("long"))
    )
    # Deltas are stored by payment day, then batch: a replay replaces its own
    # (day, batch) folders, and refreshing the touched windows reads only the
    # days this batch touched.
    (
        deltas.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("pay_date", BATCH)
        .parquet(f"{root}/minute_deltas")
    )
    stored = read_deltas(spark, root)
    touched = stored.where(F.col(BATCH) == F.lit(batch_id)).select("pay_date", "window_start")
    # The payment days this batch touched: a handful of dates, used to prune
    # the deltas read to those day folders.
    days = [r["pay_date"] for r in touched.select("pay_date").distinct().collect()]
    updated = window_totals(
        stored.where(F.col("pay_date").isin(days)).join(touched, ["pay_date", "window_start"], "left_semi")
    )
    (
        updated.withColumn(BATCH, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(f"{root}/minute_updates")
    )


def read_deltas(spark: SparkSession, root: str) -> DataFrame:
    path = f"{root}/minute_deltas"
    if not table_exists(spark, path):
        return spark.createDataFrame([], WINDOW_DELTAS)
    return spark.read.schema(WINDOW_DELTAS).parquet(path)


def window_totals(deltas: DataFrame) -> DataFrame:
    """Current totals per window from the per-batch deltas."""
    return deltas.groupBy("window_start").agg(
        F.sum("payments").cast("bigint").alias("payments"),
        F.sum("amount_total").cast(TOTAL_TYPE).alias("amount_total"),
    )


def minute_totals_stream(
    spark: SparkSession,
    source: DataFrame,
    root: str,
    trigger: str = "available_now",
    key_check: str = "table",
) -> StreamingQuery:
    """Ingest a feed stream and keep one-minute totals of accepted payments."""
    if key_check == "state":
        stream = decide_keys(source)

        def handle(df: DataFrame, batch_id: int) -> None:
            _state_batch(spark, df, batch_id, root, minutes=True)

    elif key_check == "table":
        stream = source

        def handle(df: DataFrame, batch_id: int) -> None:
            ingest_batch(spark, df, batch_id, root)
            accepted = keyed.read_keyed(spark, f"{root}/stage/transactions", with_batch=True).where(
                F.col(BATCH) == F.lit(batch_id)
            )
            update_minutes(spark, accepted, batch_id, root)

    else:
        raise ValueError(f"unknown key_check {key_check!r}")
    q = start_batches(stream, handle, f"{root}/checkpoints/minutes-{key_check}", trigger)
    if trigger in ("available_now", "once"):
        run_to_end(q)
    return q
