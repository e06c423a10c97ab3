"""Compare two copies of the payments table that should be equal.

Both copies are read once to add up a checksum per range of keys, which moves one
row per range and task. Only rows of ranges whose checksums differ are then brought
together and compared field by field; equal ranges move no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from debitflow.operators.changes import live_rows
from debitflow.schemas import PAYMENT_COLUMNS

#: Ranges of hashed keys. At most this many numbers are broadcast.
RANGES = 1 << 16
FIELDS = [c for c in PAYMENT_COLUMNS if c != "transaction_id"]
#: The log position of rows that no change event is known for: any event comes later.
BEFORE_ALL_EVENTS = -(1 << 63)


def _range(ranges: int) -> Column:
    return F.pmod(F.xxhash64("transaction_id"), F.lit(ranges))


def _checksums(rows: DataFrame, ranges: int, side: str) -> DataFrame:
    # Hashes skip NULLs, so what is NULL is hashed too: values may not trade places unseen.
    values = [*PAYMENT_COLUMNS, *(F.col(c).isNull() for c in FIELDS)]
    sums = [F.bit_xor(F.xxhash64(F.lit(seed), *values)).alias(f"sum{seed}") for seed in (1, 2)]
    return rows.groupBy(_range(ranges).alias("range")).agg(F.struct(F.count("*"), *sums).alias(side))


def differing_ranges(table: DataFrame, replica: DataFrame, ranges: int = RANGES) -> DataFrame:
    """The ranges in which the two copies hold different rows."""
    both = _checksums(table, ranges, "table").join(_checksums(replica, ranges, "replica"), "range", "full_outer")
    return both.where(~F.col("table").eqNullSafe(F.col("replica"))).select("range")


def reconcile(table: DataFrame, replica: DataFrame, ranges: int = RANGES) -> DataFrame:
    """One row per transaction_id that is not the same in both copies.

    `finding` is 'missing_in_replica', 'missing_in_table' or 'different'; `fields` names
    the differing columns. Keys are unique in each copy. NULL equals only NULL.
    """
    differing = F.broadcast(differing_ranges(table, replica, ranges).withColumnRenamed("range", "differing"))

    def suspects(rows: DataFrame, side: str) -> DataFrame:
        kept = rows.join(differing, _range(ranges) == F.col("differing"), "left_semi")
        return kept.select("transaction_id", F.struct(*FIELDS).alias(side))

    both = suspects(table, "t").join(suspects(replica, "r"), "transaction_id", "full_outer")
    unlike = [F.when(~F.col(f"t.{c}").eqNullSafe(F.col(f"r.{c}")), F.lit(c)) for c in FIELDS]
    missing = F.when(F.col("r").isNull(), "missing_in_replica").when(F.col("t").isNull(), "missing_in_table")
    fields = F.when(missing.isNull(), F.array_compact(F.array(*unlike))).otherwise(F.array().cast("array<string>"))
    found = both.select("transaction_id", missing.alias("missing"), fields.alias("fields")).where("missing is not null or size(fields) > 0")
    return found.select("transaction_id", F.coalesce("missing", F.lit("different")).alias("finding"), "fields")


def restore_missing(states: DataFrame, table: DataFrame) -> DataFrame:
    """Replica states (see latest_states) completed with payments that no event is known for.

    A restored payment gets a position before all events, so whatever is captured later
    still applies to it. Payments with events keep their state, deletes included.
    """
    unknown = table.join(states.select("transaction_id"), "transaction_id", "left_anti")
    restored = unknown.select(
        "transaction_id", F.lit(BEFORE_ALL_EVENTS).alias("lsn"), F.lit(False).alias("deleted"), F.struct(*PAYMENT_COLUMNS).alias("row")
    )
    return states.unionByName(restored)


def repaired_rows(states: DataFrame) -> DataFrame:
    """The visible rows of a completed replica and whether each was restored."""
    restored = live_rows(states.where(F.col("lsn") == BEFORE_ALL_EVENTS)).withColumn("restored", F.lit(True))
    return restored.unionByName(live_rows(states.where(F.col("lsn") != BEFORE_ALL_EVENTS)).withColumn("restored", F.lit(False)))
