"""Streaming jobs: fed in several micro-batches with stops, restarts and a
replayed batch, they end equal to the batch results."""

from __future__ import annotations

import datetime as dt
import hashlib
import json

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from debitflow.operators import changes as C
from debitflow.plans import payments as PP
from debitflow.schemas import TABLES
from debitflow.sinks import keyed
from debitflow.sources.tables import read_table
from debitflow.streaming import changes, payments
from oracle import assert_same_rows


def _split(src: str, dest, sort_key: str, parts: int) -> None:
    """Write a table as `parts` files in `sort_key` order, as if it had
    arrived in that many drops."""
    t = pq.read_table(src)
    t = t.take(pc.sort_indices(t, sort_keys=[(sort_key, "ascending")]))
    step = -(-t.num_rows // parts)
    dest.mkdir(parents=True, exist_ok=True)
    for i in range(parts):
        pq.write_table(t.slice(i * step, step), dest / f"part-{i:03d}.parquet")


def _stream(spark, name, folder):
    return spark.readStream.schema(TABLES[name]).option("maxFilesPerTrigger", 1).parquet(str(folder))


@pytest.fixture()
def feed_drops(data_root, tmp_path):
    data_dir = str(data_root / "odd")
    _split(f"{data_dir}/payment_feed.parquet", tmp_path / "feed", "arrival_seq", 4)
    return data_dir, tmp_path


@pytest.mark.parametrize("key_check", ["table", "state"])
def test_payment_stream_with_restarts(spark, feed_drops, key_check):
    data_dir, tmp = feed_drops
    root = str(tmp / "out")
    for trigger in ("once", "once", "available_now"):
        payments.ingest_payments(
            spark, _stream(spark, "payment_feed", tmp / "feed"), root, trigger=trigger, key_check=key_check
        )
    table = keyed.read_keyed(spark, f"{root}/stage/transactions")
    assert_same_rows(table, PP.ACCEPTED_SQL, data_dir)
    assert_same_rows(keyed.read_rejects(spark, f"{root}/stage/rejects"), PP.PAYMENT_REJECTS_SQL, data_dir)


def test_replayed_batch_changes_nothing(spark, feed_drops):
    data_dir, tmp = feed_drops
    root = str(tmp / "replay")
    drops = [spark.read.parquet(str(tmp / "feed" / f"part-{i:03d}.parquet")) for i in range(4)]
    payments.ingest_batch(spark, drops[0], 0, root)
    payments.ingest_batch(spark, drops[1], 1, root)
    # Batch 1 again, as after a crash before its commit was recorded.
    payments.ingest_batch(spark, drops[1], 1, root)
    payments.ingest_batch(spark, drops[2].unionByName(drops[3]), 2, root)
    assert_same_rows(keyed.read_keyed(spark, f"{root}/stage/transactions"), PP.ACCEPTED_SQL, data_dir)
    assert_same_rows(keyed.read_rejects(spark, f"{root}/stage/rejects"), PP.PAYMENT_REJECTS_SQL, data_dir)


@pytest.mark.parametrize("key_check", ["table", "state"])
def test_minute_stream_with_restart(spark, feed_drops, key_check):
    data_dir, tmp = feed_drops
    root = str(tmp / "minutes")
    for trigger in ("once", "available_now"):
        payments.minute_totals_stream(
            spark, _stream(spark, "payment_feed", tmp / "feed"), root, trigger=trigger, key_check=key_check
        )
    sql = (
        "SELECT date_trunc('minute', timestamp) AS window_start, count(*) AS payments, "
        f"CAST(sum(amount) AS DECIMAL(28,2)) AS amount_total FROM ({PP.ACCEPTED_SQL}) a "
        "WHERE timestamp IS NOT NULL GROUP BY 1"
    )
    assert_same_rows(payments.window_totals(payments.read_deltas(spark, root)), sql, data_dir)


def test_replica_stream_out_of_order(spark, data_root, tmp_path):
    data_dir = str(data_root / "odd")
    _split(f"{data_dir}/payment_changes.parquet", tmp_path / "changes", "arrived_at", 5)
    root = str(tmp_path / "replica")

    def src():
        return _stream(spark, "payment_changes", tmp_path / "changes")

    changes.replica_stream(spark, src(), root, trigger="once", snapshot_every=2)
    changes.replica_stream(spark, src(), root, trigger="once", snapshot_every=2)
    changes.replica_stream(spark, src(), root, snapshot_every=2)
    got = changes.current_replica(spark, root)
    expected = C.live_rows(C.latest_states(C.decode_events(read_table(spark, data_dir, "payment_changes"))))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_replica_storage_stays_bounded(spark, tmp_path):
    # Made-up messages: every batch updates the same keys.
    root, every = str(tmp_path / "replica"), 2
    for batch in range(9):
        rows = [
            (0, batch, "k", json.dumps({"op": "u", "source": {"lsn": 10 * batch + i}, "ts_ms": 0, "after": {"transaction_id": f"k{i}", "city": str(batch)}}))
            for i in range(5)
        ]
        messages = spark.createDataFrame(rows, "part_no int, msg_offset long, msg_key string, value string")
        for _ in range(1 + (batch == 6)):  # one batch is replayed
            changes.replica_batch(spark, messages, batch, root, snapshot_every=every)
        assert {row.city for row in changes.current_replica(spark, root).collect()} == {str(batch)}
    assert len(list((tmp_path / "replica/snapshots").glob("ring=*/place=*"))) == 2
    assert len(list((tmp_path / "replica/events").glob("ring=*/place=*"))) == 2 * every
    changes.replica_batch(spark, messages.limit(0), 9, root, snapshot_every=1)  # another interval from now on
    assert changes.current_replica(spark, root).count() == 5


class _State:
    """A stand-in for the stream's per-key state."""

    def __init__(self, exists: bool):
        self.exists = exists
        self.updated = None

    def update(self, value):
        self.updated = value


def _chunk(seqs, checks):
    import pandas as pd

    from debitflow.schemas import PAYMENT_FEED

    rows = {c: [None] * len(seqs) for c in PAYMENT_FEED.fieldNames()}
    rows["transaction_id"] = ["k"] * len(seqs)
    rows["arrival_seq"] = seqs
    df = pd.DataFrame(rows)
    df["check"] = checks
    df["key"] = "k"
    return df


def test_first_valid_row_over_many_chunks():
    import pandas as pd

    from debitflow.streaming.key_state import _decide

    chunks = [
        _chunk([50, 40], [None, "too_long"]),
        _chunk([30, 60], [None, None]),
        _chunk([10, 20], ["too_long", None]),
    ]
    state = _State(exists=False)
    out = pd.concat(list(_decide(("k",), iter(chunks), state)))
    reasons = dict(zip(out["arrival_seq"], out["reason"]))
    assert reasons == {
        10: "too_long", 20: None, 30: "duplicate_key", 40: "too_long", 50: "duplicate_key", 60: "duplicate_key",
    }
    assert state.updated == (True,)
    state = _State(exists=True)
    out = pd.concat(list(_decide(("k",), iter(chunks), state)))
    assert out["reason"].isna().sum() == 0 and state.updated is None


def test_payment_stream_row_state(spark, feed_drops):
    data_dir, tmp = feed_drops
    root = str(tmp / "rows")
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key)
    spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        for trigger in ("once", "available_now"):
            payments.ingest_payments(
                spark, _stream(spark, "payment_feed", tmp / "feed"), root, trigger=trigger, key_check="state"
            )
    finally:
        spark.conf.set(key, before)
    assert_same_rows(keyed.read_keyed(spark, f"{root}/stage/transactions"), PP.ACCEPTED_SQL, data_dir)
    assert_same_rows(keyed.read_rejects(spark, f"{root}/stage/rejects"), PP.PAYMENT_REJECTS_SQL, data_dir)
