"""Sessions of payments: pauses, midnight, times before 1970 and missing values."""

from __future__ import annotations

import datetime as dt

from debitflow.operators.sessions import payer_sessions
from debitflow.plans import payments
from oracle import assert_same_rows

SCHEMA = "user_id string, timestamp timestamp_ntz, country string, ip_address string"


def test_matches_reference_sql(spark, data_root):
    for folder in ("sf0.01", "odd"):
        data_dir = str(data_root / folder)
        assert_same_rows(payments.payer_sessions(spark, data_dir), payments.PAYER_SESSIONS_SQL, data_dir)


def test_pauses(spark):
    half, tick = dt.timedelta(minutes=30), dt.timedelta(microseconds=1)
    for start in (dt.datetime(2024, 7, 1, 23, 45), dt.datetime(1969, 12, 31, 23, 50), dt.datetime(9990, 1, 1, 0, 0, 0, 1)):
        times = [start, start + half, start + 2 * half, start + 3 * half + tick, start + 3 * half + tick]
        rows = [("a", time, country, ip) for time, country, ip in zip(times, ["X", None, "Y", "Z", "Z"], ["1", "1", "1", None, None], strict=True)]
        rows += [("A", times[0], "X", "1"), (None, times[0], "X", "1"), ("a", None, "X", "1")]
        found = payer_sessions(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
        assert sorted(map(tuple, found)) == [
            ("A", times[0], times[0], 1, 1, 1),
            ("a", times[0], times[2], 3, 2, 1),
            ("a", times[3], times[3], 2, 1, 0),
        ]


def test_no_payments(spark):
    assert payer_sessions(spark.createDataFrame([], SCHEMA)).count() == 0
