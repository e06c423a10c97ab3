"""Jobs over the payments change stream: decode, quarantine, replica (now
and as of a moment), stream health, histories, replica deltas, and the check and
repair of a replica against the payments table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from debitflow.config import new_run_dir
from debitflow.operators import changes as C
from debitflow.operators.reconcile import reconcile, repaired_rows, restore_missing
from debitflow.plans.payments import payment_ingest_batch
from debitflow.schemas import PAYMENT_COLUMNS
from debitflow.sources.tables import read_table

# 2024-07-15 00:00:00 as epoch milliseconds: the moment of the as-of replica.
AS_OF_MS = 1721001600000


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "payment_changes")


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.decode_events(messages(spark, data_dir))


def change_event_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every decodable change message as a typed event: its position in the
    topic, the key, op, log position, commit time and the row after the
    change (NULL fields for deletes)."""
    ev = events(spark, data_dir)
    return ev.select(
        "part_no",
        "msg_offset",
        "transaction_id",
        "op",
        "lsn",
        "ts_ms",
        *[F.col(f"row.{c}").alias(c) for c in PAYMENT_COLUMNS if c != "transaction_id"],
    )


def change_event_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages with a value that cannot be decoded, with the reason."""
    return C.quarantine(messages(spark, data_dir))


def write_snapshot(state: DataFrame, run_dir: str) -> DataFrame:
    """Write a replica state (positions and delete markers kept) to a new
    location and return its visible rows as read back."""
    spark = state.sparkSession
    path = f"{run_dir}/replica/snapshot"
    state.write.mode("errorifexists").parquet(path)
    return C.live_rows(spark.read.schema(state.schema).parquet(path))


def change_replica_apply(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """The current payments replica from all change events."""
    run_dir = run_dir or new_run_dir(spark, "payments-replica")
    return write_snapshot(C.latest_states(events(spark, data_dir)), run_dir)


def replica_as_of(spark: SparkSession, data_dir: str, cut_ms: int = AS_OF_MS) -> DataFrame:
    ev = events(spark, data_dir).where(F.col("ts_ms") <= F.lit(cut_ms))
    return C.live_rows(C.latest_states(ev))


def change_replica_as_of(spark: SparkSession, data_dir: str, cut_ms: int = AS_OF_MS) -> DataFrame:
    """The replica as it stood at a moment, from events committed by then."""
    return replica_as_of(spark, data_dir, cut_ms)


def change_stream_health(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Per topic partition: tombstones, undecodable messages, redeliveries
    and out-of-order events. Messages are decoded once and stored for the checks."""
    path = f"{run_dir or new_run_dir(spark, 'stream-health')}/events"
    decoded = C.classify_messages(messages(spark, data_dir)).select("part_no", "msg_offset", "kind", "transaction_id", "lsn")
    decoded.write.parquet(path)
    return C.stream_health(spark.read.schema(decoded.schema).parquet(path))


def change_key_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per payment key: creates, updates, deletes and whether it is live."""
    return C.key_lifecycle(events(spark, data_dir))


def replica_delta(spark: SparkSession, data_dir: str, cut_ms: int = AS_OF_MS) -> DataFrame:
    """Keys added, removed or changed since the as-of moment."""
    now = C.live_rows(C.latest_states(events(spark, data_dir)))
    return C.replica_delta(replica_as_of(spark, data_dir, cut_ms), now)


def payment_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every payment with the time span in which it was valid."""
    return C.version_history(C.row_events(messages(spark, data_dir)))


def _loaded_and_captured(spark: SparkSession, data_dir: str, run_dir: str) -> tuple[DataFrame, DataFrame]:
    """The payments table as loaded from the feed, and the states captured from its changes."""
    table = payment_ingest_batch(spark, data_dir, run_dir)
    states = C.latest_states(C.row_events(read_table(spark, data_dir, "payment_feed_changes")))
    states.write.parquet(f"{run_dir}/replica/captured")
    return table, spark.read.schema(states.schema).parquet(f"{run_dir}/replica/captured")


def payment_replica_reconciliation(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Payments that differ between the table loaded from the feed and its
    replica built from change events: missing on either side, or in which fields."""
    table, states = _loaded_and_captured(spark, data_dir, run_dir or new_run_dir(spark, "reconciliation"))
    return reconcile(table, C.live_rows(states))


def payment_replica_repair(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """The replica after a capture outage, completed from the feed: payments
    without any change event are restored, later changes and deletes stay.

    The completed replica is written with its log positions, so that later events apply to it.
    """
    run_dir = run_dir or new_run_dir(spark, "replica-repair")
    table, states = _loaded_and_captured(spark, data_dir, run_dir)
    restore_missing(states, table).write.parquet(f"{run_dir}/replica/repaired")
    return repaired_rows(spark.read.schema(states.schema).parquet(f"{run_dir}/replica/repaired"))
