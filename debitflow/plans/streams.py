"""Streaming jobs over the landed tables, replayed as file streams.

Each job drains its input with an available-now trigger, then starts again
from its checkpoint (which finds nothing new) to show that a restart neither
loses nor repeats work, and returns the result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from debitflow.config import new_run_dir
from debitflow.plans.card_mart import EXACT_LEVEL_SQL, MART_SQL
from debitflow.plans.payments import ACCEPTED_SQL
from debitflow.sinks import keyed, lake
from debitflow.sources.tables import read_table, stream_table
from debitflow.streaming import archive, card_files, changes, live_totals, payments

EXTRACTS = ("card_orders", "card_statuses", "card_transactions")


def payment_stream_ingest(spark: SparkSession, data_dir: str, run_dir: str | None = None, restarts: int = 1) -> DataFrame:
    """Ingest the payment feed as a stream into the keyed table."""
    root = run_dir or new_run_dir(spark, "payment-stream")
    for _ in range(1 + restarts):
        payments.ingest_payments(spark, stream_table(spark, data_dir, "payment_feed"), root)
    return keyed.read_keyed(spark, f"{root}/stage/transactions")


def payment_minute_stream(spark: SparkSession, data_dir: str, run_dir: str | None = None, restarts: int = 1) -> DataFrame:
    """One-minute payment counts and amounts of accepted payments, kept up
    to date as the feed streams in."""
    root = run_dir or new_run_dir(spark, "payment-minutes")
    for _ in range(1 + restarts):
        payments.minute_totals_stream(spark, stream_table(spark, data_dir, "payment_feed"), root)
    return payments.window_totals(payments.read_deltas(spark, root))


def change_replica_stream(spark: SparkSession, data_dir: str, run_dir: str | None = None, restarts: int = 1) -> DataFrame:
    """Maintain the payments replica from the change stream."""
    root = run_dir or new_run_dir(spark, "replica-stream")
    for _ in range(1 + restarts):
        changes.replica_stream(spark, stream_table(spark, data_dir, "payment_changes"), root)
    return changes.current_replica(spark, root)


def extract_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """(extract, file_date) of every extract row as it streams in."""
    parts = [
        stream_table(spark, data_dir, name).select(F.lit(name).alias("extract"), "file_date") for name in EXTRACTS
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def card_mart_file_stream(spark: SparkSession, data_dir: str, run_dir: str | None = None, restarts: int = 1) -> DataFrame:
    """Build each file date's mart once all three of its extracts landed."""
    root = run_dir or new_run_dir(spark, "card-file-stream")

    def extracts(dates):
        return tuple(read_table(spark, data_dir, name).where(F.col("file_date").isin(dates)) for name in EXTRACTS)

    for _ in range(1 + restarts):
        card_files.mart_file_stream(spark, extract_arrivals(spark, data_dir), root, extracts)
    return lake.read_lake(spark, f"{root}/lake/debit_cards")


def change_log_archive(spark: SparkSession, data_dir: str, run_dir: str | None = None, restarts: int = 1) -> DataFrame:
    """Archive every raw change message in the lake, and report what the archive
    holds per topic partition and arrival date."""
    root = run_dir or new_run_dir(spark, "change-archive")
    for _ in range(1 + restarts):
        logs = (stream_table(spark, data_dir, name) for name in ("payment_changes", "payment_feed_changes"))
        archive.archive_messages(next(logs).unionByName(next(logs)), root)
    return archive.archive_report(archive.read_archive(spark, root))


def payment_totals_live(spark: SparkSession, data_dir: str, run_dir: str | None = None, restarts: int = 1) -> DataFrame:
    """Daily payment totals for dashboards, right while payments are changed or deleted."""
    root = run_dir or new_run_dir(spark, "live-totals")
    session = live_totals.with_rocksdb(spark)
    for _ in range(1 + restarts):
        live_totals.follow_payments(stream_table(session, data_dir, "payment_changes"), root)
    return live_totals.read_totals(spark, root)


# Reference SQL (DuckDB dialect) for the final state of the streams.
CHANGE_LOG_ARCHIVE_SQL = """
SELECT topic, part_no, CAST(arrived_at AS DATE) AS arrival_date, count(*) AS messages,
       count(*) FILTER (WHERE value IS NULL) AS tombstones, min(msg_offset) AS first_offset,
       max(msg_offset) AS last_offset, CAST(coalesce(sum(strlen(value)), 0) AS BIGINT) AS value_bytes
FROM (SELECT * FROM payment_changes UNION ALL BY NAME SELECT * FROM payment_feed_changes) m GROUP BY ALL
"""

PAYMENT_MINUTE_STREAM_SQL = f"""
SELECT date_trunc('minute', timestamp) AS window_start, count(*) AS payments,
       CAST(sum(amount) AS DECIMAL(28,2)) AS amount_total
FROM ({ACCEPTED_SQL}) a WHERE timestamp IS NOT NULL GROUP BY 1
"""

CARD_MART_FILE_STREAM_SQL = MART_SQL.format(
    where=(
        "file_date = load_date AND file_date IN (SELECT file_date FROM card_orders "
        "INTERSECT SELECT file_date FROM card_statuses INTERSECT SELECT file_date FROM card_transactions)"
    ),
    level=EXACT_LEVEL_SQL,
)
