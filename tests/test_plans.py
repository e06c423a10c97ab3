"""Physical plans: the mart reads each extract once with filters pushed to
the scan and no Python code; a lake read prunes to the asked dates."""

from __future__ import annotations

import datetime as dt

from debitflow.plans import card_mart as CM


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_mart_scans_each_extract_once(spark, sf001):
    plan = _plan(CM.daily_rows(spark, sf001))
    for table in ("card_orders", "card_statuses", "card_transactions"):
        assert plan.count(f"{table}.parquet") == 1, table
    assert "PushedFilters: [IsNotNull(file_date), EqualTo(file_date,2024-07-15)" in plan
    for python in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert python not in plan
    assert "Window" not in plan


def test_backfill_shuffles_transactions_once_per_card(spark, sf001):
    import re

    plan = _plan(CM.backfill_rows(spark, sf001))
    assert "Window" not in plan
    assert plan.count("card_transactions.parquet") == 1
    # Transactions are shuffled by (load_date, card_num) only: never by time.
    shuffles = re.findall(r"hashpartitioning\(([^)]*)\)", plan)
    assert not any("transaction_datetime" in keys for keys in shuffles)


def test_top_merchants_limits_before_the_shuffle(spark, sf001):
    from debitflow.plans import payments as PP

    plan = _plan(PP.top_merchants(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_keyed_load_matches_on_arrival_order(spark, sf001):
    import re

    from debitflow.operators import payments as P
    from debitflow.plans import payments as PP

    plan = _plan(P.split_feed(PP.feed(spark, sf001))[0])
    joins = re.findall(r"(?:BroadcastHashJoin|SortMergeJoin|ShuffledHashJoin) \[([^\]]*)\]", plan)
    assert joins and all("arrival_seq" in keys for keys in joins)


def test_reports_read_the_feed_once(spark, sf001):
    from debitflow.plans import payments as PP

    for report in (PP.payment_daily_totals, PP.voucher_usage, PP.top_merchants, PP.payer_daily_totals):
        plan = _plan(report(spark, sf001))
        assert plan.count("FileScan") == 1 and "Join" not in plan


def test_heavy_payers_need_no_python_workers(spark, sf001):
    from debitflow.plans import payments as PP

    plan = _plan(PP.approx_heavy_payers(spark, sf001))
    assert "Python" not in plan and "InPandas" not in plan


def test_small_batch_leaves_stored_keys_in_place(spark):
    from debitflow.sinks import keyed

    stored = spark.range(1000).selectExpr("string(id) AS transaction_id")
    batch = spark.createDataFrame([("7",), ("x",)], "transaction_id string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = keyed.stored_keys_of(batch, stored)
        assert "hashpartitioning" not in _plan(found)
        assert [r.transaction_id for r in found.collect()] == ["7"]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_first_times_are_stored_before_the_join(spark, sf001):
    from debitflow.plans import card_quality as CQ

    plan = _plan(CQ.attach_first_time(spark, sf001))
    # An aggregate between the shuffle and the join would keep a busy card in one task.
    assert "Aggregate" not in plan


def test_first_transactions_are_not_sorted_before_the_shuffle(spark, sf001):
    from debitflow.operators.mart import first_amounts

    plan = _plan(first_amounts(spark.read.parquet(f"{sf001}/card_transactions.parquet")))
    assert plan.count("HashAggregate") == 2 and "Sort" not in plan
