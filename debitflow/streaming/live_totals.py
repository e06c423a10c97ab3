"""Daily payment totals that follow changes and deletes of payments.

Two states are kept in the checkpointed state store. The first holds what each
payment counts for at present; when an event changes that, the old part is taken back
and the new one added. The second holds how many payments each payer has
on a day, which tells when one becomes or stops being a payer of that day. So a batch costs
work in proportion to its own events, however many payments there are.

What reaches the totals is one row of sums per day and currency. They are written after
every batch over those of the batch before the last, so readers always find a
complete set, and a replayed batch starts from the same totals as at first.

Needs the RocksDB state store: see `with_rocksdb`.
"""

from __future__ import annotations

import sys
from decimal import Decimal

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from debitflow.functions.columns import TOTAL_TYPE
from debitflow.operators.changes import row_events
from debitflow.sinks.paths import table_exists
from debitflow.streaming.changes import BATCH, write_ring
from debitflow.streaming.common import run_to_end, start_batches

# The processors run in Python workers, which need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PART = "pay_date date, currency string, user_id string, amount decimal(18,2)"
SUMS = "payments long, amounts long, amount_total decimal(28,2)"
TOTALS = f"pay_date date, currency string, payers long, {SUMS}"


def with_rocksdb(spark: SparkSession) -> SparkSession:
    """A session like this one that keeps stream state in RocksDB; this one stays as it is."""
    session = spark.newSession()
    for name in ("spark.sql.shuffle.partitions", "spark.sql.session.timeZone"):
        session.conf.set(name, spark.conf.get(name))
    session.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    return session


class PresentPart(StatefulProcessor):
    """What a payment counts for, by its event with the greatest log position."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._state = handle.getValueState("part", f"lsn long, present boolean, {PART}")

    def handleInputRows(self, key, rows, timerValues):
        stored = self._state.get() if self._state.exists() else None
        newest = max(rows, key=lambda row: row["lsn"])
        if stored is not None and stored[0] >= newest["lsn"]:
            return
        part = tuple(newest[name] for name in ("pay_date", "currency", "user_id", "amount"))
        present = newest["op"] != "d"
        self._state.update((newest["lsn"], present, *part))
        before = [tuple(stored[2:])] if stored is not None and stored[1] else []
        after = [part] if present else []
        if before != after:
            for sign, counted in ((-1, before), (1, after)):
                for pay_date, currency, user_id, amount in counted:
                    yield Row(pay_date=pay_date, currency=currency, user_id=user_id, amount=amount, sign=sign)

    def close(self) -> None:
        pass


class PayerOfDay(StatefulProcessor):
    """How many payments a payer has on a day in a currency."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._state = handle.getValueState("payments", "payments long")

    def handleInputRows(self, key, rows, timerValues):
        before = self._state.get()[0] if self._state.exists() else 0
        payments, amounts, total = 0, 0, Decimal(0)
        for row in rows:
            payments += row["sign"]
            if row["amount"] is not None:
                amounts += row["sign"]
                total += row["sign"] * row["amount"]
        after = before + payments
        if after:
            self._state.update((after,))
        else:
            self._state.clear()
        pay_date, currency, user_id = key
        payers = 0 if user_id is None else (after > 0) - (before > 0)
        yield Row(pay_date=pay_date, currency=currency, payers=payers, payments=payments, amounts=amounts, amount_total=total)

    def close(self) -> None:
        pass


def _summed(totals: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("payers", "payments", "amounts")]
    return totals.groupBy("pay_date", "currency").agg(*sums, F.sum("amount_total").cast(TOTAL_TYPE).alias("amount_total"))


def _stored(spark: SparkSession, root: str, before: int | None = None) -> DataFrame:
    """The totals after the last batch, or after the last one before batch `before`."""
    path = f"{root}/totals"
    if not table_exists(spark, path):
        return spark.createDataFrame([], TOTALS)
    stored = spark.read.schema(f"{TOTALS}, {BATCH} long").parquet(path)
    stored = stored if before is None else stored.where(F.col(BATCH) < before)
    last = stored.agg(F.max(BATCH)).first()[0]
    return stored.where((F.col(BATCH) == last) & F.col("payments").isNotNull()).select("pay_date", "currency", "payers", "payments", "amounts", "amount_total")


def add_batch(changed: DataFrame, batch_id: int, root: str) -> None:
    """Add a batch's sums to the totals below `root`."""
    totals = _summed(_stored(changed.sparkSession, root, batch_id).unionByName(changed))
    write_ring(totals, f"{root}/totals", batch_id, 2, batch_id)


def follow_payments(messages: DataFrame, root: str, trigger: str = "available_now") -> StreamingQuery:
    """Keep the totals below `root` right while change messages stream in."""
    events = row_events(messages).select(
        "transaction_id", "lsn", "op", F.to_date("row.timestamp").alias("pay_date"), "row.currency", "row.user_id", "row.amount"
    )
    parts = events.groupBy("transaction_id").transformWithState(PresentPart(), f"{PART}, sign int", "Append", "None")
    changed = parts.groupBy("pay_date", "currency", "user_id").transformWithState(PayerOfDay(), TOTALS, "Append", "None")
    query = start_batches(changed, lambda batch, batch_id: add_batch(batch, batch_id, root), f"{root}/checkpoints/totals", trigger)
    if trigger in ("available_now", "once"):
        run_to_end(query)
    return query


def read_totals(spark: SparkSession, root: str) -> DataFrame:
    """Payments, payers and amount of each day and currency that has payments now."""
    amount = F.when(F.col("amounts") > 0, F.col("amount_total")).alias("amount_total")
    return _stored(spark, root).where("payments > 0").select("pay_date", "currency", "payments", "payers", amount)
