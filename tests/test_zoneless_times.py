"""Times without a zone mean the same in every session time zone, also those
that a zone's clocks skip in spring (02:00 to 03:00 in Berlin on 2024-03-31)."""

from __future__ import annotations

import datetime as dt

import pytest

from debitflow.operators.mart import first_amounts
from debitflow.streaming import payments

SKIPPED, LATER = dt.datetime(2024, 3, 31, 2, 30, 20), dt.datetime(2024, 3, 31, 3, 10)


@pytest.fixture(params=["UTC", "Europe/Berlin"])
def zoned(request, spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_first_amount_text_in_a_skipped_hour(zoned):
    rows = [(SKIPPED.date(), "c", SKIPPED, "1"), (SKIPPED.date(), "c", LATER, "9")]
    trx = zoned.createDataFrame(rows, "load_date date, card_num string, transaction_datetime timestamp_ntz, amount string")
    found = first_amounts(trx, with_text=True).collect()
    assert [(r.first_datetime, r.first_amount_text) for r in found] == [(SKIPPED, "1")]


def test_minute_totals_in_a_skipped_hour(zoned, scratch):
    accepted = zoned.createDataFrame([(SKIPPED, 5), (LATER, 7)], "timestamp timestamp_ntz, amount int")
    accepted = accepted.withColumn("amount", accepted.amount.cast("decimal(18,2)"))
    payments.update_minutes(zoned, accepted, 0, scratch)
    found = payments.window_totals(payments.read_deltas(zoned, scratch)).collect()
    assert {r.window_start: int(r.amount_total) for r in found} == {SKIPPED.replace(second=0): 5, LATER: 7}
