"""The message archive and the live totals: stops, restarts, replays and odd messages."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from debitflow.operators import changes as C
from debitflow.plans import streams
from debitflow.schemas import TABLES
from debitflow.sources.tables import read_table
from debitflow.streaming import archive, live_totals
from oracle import assert_same_rows

MESSAGES = TABLES["payment_changes"]
ARRIVED = dt.datetime(2024, 7, 1, 12)


def _message(offset, value, topic="payments"):
    row = {"topic": topic, "part_no": 0, "msg_offset": offset, "msg_key": "{}", "value": value, "arrived_at": ARRIVED + dt.timedelta(hours=offset)}
    return tuple(row[name] for name in MESSAGES.fieldNames())


def _drop(spark, rows, folder):
    spark.createDataFrame(rows, MESSAGES).coalesce(1).write.mode("append").parquet(str(folder))


def _source(spark, folder):
    return spark.readStream.schema(MESSAGES).option("maxFilesPerTrigger", 1).parquet(str(folder))


def test_archive_of_whole_tables(spark, data_root):
    data_dir = str(data_root / "odd")
    assert_same_rows(streams.change_log_archive(spark, data_dir), streams.CHANGE_LOG_ARCHIVE_SQL, data_dir)


def test_archive_keeps_every_message_once(spark, tmp_path):
    # Made-up messages: a tombstone, text cut off, a redelivery, and topics that make odd folder names.
    rows = [_message(0, '{"op": "c"'), _message(1, None), _message(2, "é"), _message(2, "é"), _message(20, "", "a/b=c "), _message(21, "x", "")]
    for part in (rows[:2], rows[2:4], rows[4:]):
        _drop(spark, part, tmp_path / "in")
        archive.archive_messages(_source(spark, tmp_path / "in"), str(tmp_path / "out"))
    archive.archive_messages(_source(spark, tmp_path / "in"), str(tmp_path / "out"))
    stored = archive.read_archive(spark, str(tmp_path / "out"))
    assert sorted(map(repr, stored.select(*MESSAGES.fieldNames()).collect())) == sorted(map(repr, spark.createDataFrame(rows, MESSAGES).collect()))
    report = {(row.topic, row.arrival_date.day): tuple(row)[3:] for row in archive.archive_report(stored).collect()}
    assert report == {("payments", 1): (4, 1, 0, 2, 14), ("a/b=c ", 2): (1, 0, 20, 20, 0), ("", 2): (1, 0, 21, 21, 1)}


def _event(offset, key, lsn, op="u", day=1, user="u1", amount="1.00", currency="USD"):
    time = int(dt.datetime(2024, 7, day, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    row = {"transaction_id": key, "timestamp": time, "user_id": user, "amount": amount, "currency": currency}
    event = {"op": op, "source": {"lsn": lsn}, "ts_ms": 0, "before": row if op == "d" else None, "after": None if op == "d" else row}
    return _message(offset, json.dumps(event))


def test_totals_follow_changes_and_deletes(spark, tmp_path):
    # Made-up events; after each drop the totals must already be right.
    session, root = live_totals.with_rocksdb(spark), str(tmp_path / "out")
    first, second = dt.date(2024, 7, 1), dt.date(2024, 7, 2)
    steps = [
        ([_event(0, "a", 10), _event(1, "b", 11), _event(2, "c", 12, user=None, amount=None)], {(first, "USD", 3, 1, Decimal("2.00"))}),
        # a moves to another day; b gets an older event, late, and its last one again.
        (
            [_event(3, "a", 20, day=2, amount="5.00"), _event(4, "b", 5, amount="9.00"), _event(5, "b", 11)],
            {(first, "USD", 2, 1, Decimal("1.00")), (second, "USD", 1, 1, Decimal("5.00"))},
        ),
        ([_event(6, "b", 30, "d"), _event(7, "z", 1, "d")], {(first, "USD", 1, 0, None), (second, "USD", 1, 1, Decimal("5.00"))}),
        # b is created again, and a is deleted and changed in one batch.
        ([_event(8, "b", 40, "c", user="u2"), _event(9, "a", 50, "d"), _event(10, "a", 45, amount="7.00")], {(first, "USD", 2, 1, Decimal("1.00"))}),
    ]
    for events, expected in steps:
        _drop(spark, events, tmp_path / "in")
        live_totals.follow_payments(_source(session, tmp_path / "in"), root)
        assert set(map(tuple, live_totals.read_totals(spark, root).collect())) == expected
    assert len(list((tmp_path / "out/totals").glob("ring=*/place=*"))) == 2


def test_a_replayed_batch_counts_once(spark, tmp_path):
    root = str(tmp_path)
    batch = spark.createDataFrame([(dt.date(2024, 7, 1), "USD", 1, 2, 1, Decimal("3.00"))], live_totals.TOTALS)
    for batch_id in (0, 1, 1, 2):
        live_totals.add_batch(batch, batch_id, root)
    assert [tuple(row)[2:] for row in live_totals.read_totals(spark, root).collect()] == [(6, 3, Decimal("9.00"))]


@pytest.mark.parametrize("folder", ["odd"])
def test_totals_of_the_whole_log(spark, data_root, folder):
    data_dir = str(data_root / folder)
    present = C.live_rows(C.latest_states(C.row_events(read_table(spark, data_dir, "payment_changes"))))
    expected = present.groupBy(F.to_date("timestamp").alias("pay_date"), "currency").agg(
        F.count("*"), F.count_distinct("user_id"), F.sum("amount").cast("decimal(28,2)")
    )
    assert set(map(tuple, streams.payment_totals_live(spark, data_dir).collect())) == set(map(tuple, expected.collect()))
