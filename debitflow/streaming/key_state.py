"""First valid row per key across a stream, kept in Spark's state store.

Uniqueness of the payments key never expires, so checking a micro-batch
against every key ever stored would read the whole table each time. Here
the stream keeps one small state per key (whether the key was accepted)
in the checkpointed state store instead: each batch costs lookups for its
own keys only, and a replayed batch sees the same state version as its
first attempt, so it makes the same decisions.

Within a batch the rows of one key arrive as a stream (of rows, or of
pandas chunks); they are decided as they come, holding only the best
candidate (smallest arrival_seq among valid rows) back until the key's rows
are exhausted, so a key delivered very many times never has to fit in
memory at once.

With the RocksDB state store configured, the row-based stateful processor
is used (about 3-4 times cheaper per key than the pandas one); otherwise the
pandas per-group state function, which works with any state store.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from debitflow.operators.payments import reject_reason
from debitflow.schemas import PAYMENT_FEED

# The per-key function runs in Python workers; ship this module's code with
# it so the workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DECIDED = T.StructType(list(PAYMENT_FEED.fields) + [T.StructField("reason", T.StringType())])
_STATE = T.StructType([T.StructField("accepted", T.BooleanType())])
_COLUMNS = PAYMENT_FEED.fieldNames()


def _decide(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    stored = state.exists
    best = None
    for chunk in chunks:
        reason = chunk["check"].astype(object).where(chunk["check"].notna(), None)
        valid = reason.isna()
        out = chunk[_COLUMNS].copy()
        out["reason"] = reason
        if valid.any():
            candidates = out[valid] if best is None else pd.concat([best, out[valid]], ignore_index=True)
            candidates = candidates.reset_index(drop=True)
            pos = int(candidates["arrival_seq"].to_numpy().argmin())
            best = candidates.iloc[[pos]]
            losers = candidates.drop(index=pos).assign(reason="duplicate_key")
            out = pd.concat([out[~valid], losers], ignore_index=True)
        if len(out):
            yield out
    if best is not None:
        if stored:
            yield best.assign(reason="duplicate_key")
        else:
            state.update((True,))
            yield best.assign(reason=None)


def _decided(row: Row, reason: str | None) -> Row:
    return Row(**{c: row[c] for c in _COLUMNS}, reason=reason)


class FirstValidRow(StatefulProcessor):
    """Row-based form of _decide, keeping whether the key was accepted."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._accepted = handle.getValueState("accepted", _STATE)

    def handleInputRows(self, key, rows, timerValues):
        stored = self._accepted.exists()
        best = None
        for r in rows:
            if r["check"] is not None:
                yield _decided(r, r["check"])
            elif best is None or r["arrival_seq"] < best["arrival_seq"]:
                if best is not None:
                    yield _decided(best, "duplicate_key")
                best = r
            else:
                yield _decided(r, "duplicate_key")
        if best is not None:
            if stored:
                yield _decided(best, "duplicate_key")
            else:
                self._accepted.update((True,))
                yield _decided(best, None)

    def close(self) -> None:
        pass


def uses_rocksdb(feed: DataFrame) -> bool:
    provider = feed.sparkSession.conf.get("spark.sql.streaming.stateStore.providerClass", "") or ""
    return "RocksDB" in provider


def decide_keys(feed: DataFrame) -> DataFrame:
    """Every feed row with `reason`: NULL when it is the first valid row of a
    key never accepted before, else 'null_key', 'too_long' or
    'duplicate_key'."""
    checked = feed.withColumn("check", reject_reason()).withColumn(
        # Rows without a key get a key of their own: they are all rejected,
        # and must not gather in one group.
        "key",
        F.coalesce(F.col("transaction_id"), F.concat(F.lit("\\u0000"), F.col("arrival_seq").cast("string"))),
    )
    grouped = checked.groupBy("key")
    if uses_rocksdb(feed):
        return grouped.transformWithState(FirstValidRow(), DECIDED, "Append", "None")
    return grouped.applyInPandasWithState(_decide, DECIDED, _STATE, "append", GroupStateTimeout.NoTimeout)
