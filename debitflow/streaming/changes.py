"""Maintain the payments replica from a stream of change messages.

Per micro-batch, undecodable messages go to the quarantine (tombstones are
skipped) and decoded events are appended to an event log. Every `snapshot_every`
batches the log since the previous snapshot is merged into it and written as a
new snapshot (log positions and delete markers kept, so an older event arriving
late cannot revive or overwrite a newer state). The current replica is the
newest snapshot with the later log applied, so a batch costs work in
proportion to its own events, and a full rewrite of the replica happens only at
snapshot time.

Snapshots and the log are kept in rings: two places for snapshots, and places for
the batches of two snapshot intervals. A batch writes over the oldest entry, which
a newer snapshot has made superfluous, so storage stays near twice the replica however
long the stream runs. A replayed batch writes over its own entry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from debitflow.operators import changes as C
from debitflow.sinks.paths import table_exists
from debitflow.streaming.common import run_to_end, start_batches

BATCH = "batch_id"
STATE = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("lsn", T.LongType()),
        T.StructField("deleted", T.BooleanType()),
        T.StructField("row", C.ROW_TYPED),
    ]
)
EVENTS = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("lsn", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("row", C.ROW_TYPED),
    ]
)


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    stored = T.StructType(list(schema.fields) + [T.StructField(BATCH, T.LongType())])
    if not table_exists(spark, path):
        return spark.createDataFrame([], stored)
    return spark.read.schema(stored).parquet(path)


def _write(df: DataFrame, path: str, places: dict[str, int]) -> None:
    """Replace the entry of a dataset that these partition values name."""
    (
        df.withColumns({name: F.lit(value).cast("long") for name, value in places.items()})
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*places)
        .parquet(path)
    )


def write_ring(df: DataFrame, path: str, batch_id: int, size: int, place: int) -> None:
    """Write a batch's rows to one of `size` places, over the batch that was there before.

    A row with nothing but the batch number is added.
    """
    # Rings of other sizes are kept apart, so a changed interval writes over nothing still needed.
    marker = df.sparkSession.createDataFrame([(batch_id,)], f"{BATCH} long")  # an entry without rows replaces too
    _write(df.withColumn(BATCH, F.lit(batch_id).cast("long")).unionByName(marker, allowMissingColumns=True), path, {"ring": size, "place": place % size})


def state_at(spark: SparkSession, root: str, upto: int | None = None) -> DataFrame:
    """Replica state after batch `upto` (the last one when None): the newest
    snapshot before it with the later logged events applied."""
    snaps = _read(spark, f"{root}/snapshots", STATE)
    events = _read(spark, f"{root}/events", EVENTS)
    if upto is not None:
        snaps = snaps.where(F.col(BATCH) < F.lit(upto))
        events = events.where(F.col(BATCH) <= F.lit(upto))
    last = snaps.agg(F.max(BATCH)).first()[0]
    later = events.where(F.col(BATCH) > F.lit(-1 if last is None else last))
    base = snaps.where(F.col(BATCH) == F.lit(last)).where("transaction_id is not null")
    return C.apply_changes(base.select(*STATE.fieldNames()), later.where("transaction_id is not null").select(*EVENTS.fieldNames()))


def replica_batch(
    spark: SparkSession, messages: DataFrame, batch_id: int, root: str, snapshot_every: int = 10
) -> None:
    # The batch feeds two writes; keep its decoded form for both.
    classified = C.classify_messages(messages).persist()
    _write(
        classified.where(F.col("kind").isin("malformed_json", "not_change_event")).select(
            "part_no", "msg_offset", "msg_key", F.col("kind").alias("reason")
        ),
        f"{root}/quarantine",
        {BATCH: batch_id},
    )
    events = classified.where(F.col("kind") == "event").select(*EVENTS.fieldNames())
    write_ring(events, f"{root}/events", batch_id, 2 * snapshot_every, batch_id)
    classified.unpersist()
    if batch_id % snapshot_every == 0:
        write_ring(state_at(spark, root, batch_id), f"{root}/snapshots", batch_id, 2, batch_id // snapshot_every)


def replica_stream(
    spark: SparkSession,
    source: DataFrame,
    root: str,
    trigger: str = "available_now",
    snapshot_every: int = 10,
) -> StreamingQuery:
    """Apply a stream of change messages to the replica kept below `root`."""

    def handle(df: DataFrame, batch_id: int) -> None:
        replica_batch(spark, df, batch_id, root, snapshot_every)

    q = start_batches(source, handle, f"{root}/checkpoints/replica", trigger)
    if trigger in ("available_now", "once"):
        run_to_end(q)
    return q


def current_replica(spark: SparkSession, root: str) -> DataFrame:
    """Visible rows of the replica after every batch so far."""
    return C.live_rows(state_at(spark, root))
