"""The card register, on whole tables and on a few made-up cards."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest

from debitflow.operators.register import card_register
from debitflow.plans import register
from debitflow.schemas import TABLES
from oracle import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder):
    data_dir = str(data_root / folder)
    assert_same_rows(register.card_register(spark, data_dir), register.CARD_REGISTER_SQL, data_dir)


def test_extracts_of_different_days_meet(spark):
    def table(name, rows):
        names = TABLES[name].fieldNames()
        return spark.createDataFrame([tuple(row.get(n) for n in names) for row in rows], TABLES[name])

    number = "4000000000000001"  # made up, as are all cards here
    code = hashlib.md5(number.encode()).hexdigest()
    day = [dt.datetime(2024, 7, d) for d in range(1, 9)]
    orders = table("card_orders", [{"card_num_md5": code.upper(), "card_order_dt": day[1]}, {"card_num_md5": "no hash", "card_order_dt": day[1]}])
    statuses = table(
        "card_statuses",
        [
            {"card_num_md5": code, "status": "не выдана", "datetime": day[2]},
            {"card_num": number, "card_num_md5": "0" * 32, "status": "выдана", "datetime": day[3]},
            {"card_num": number, "status": "выдана ", "datetime": day[7]},
        ],
    )
    transactions = table("card_transactions", [{"card_num": number, "transaction_datetime": day[d]} for d in (5, 4, 6, 5)] + [{"transaction_datetime": day[0]}])
    assert [tuple(row) for row in card_register(orders, statuses, transactions).collect()] == [(code, number, day[1], day[3], day[2], day[4], day[6])]
    none = [frame.limit(0) for frame in (orders, statuses, transactions)]
    assert card_register(*none).count() == 0


def test_times_are_combined_without_a_sort(spark, data_root):
    plan = register.card_register(spark, str(data_root / "sf0.01"))._jdf.queryExecution().executedPlan().toString()
    # Only the second grouping, with one row per number or hash, sorts.
    assert "HashAggregate(keys=[card_num" in plan
