"""Warehouse and monitoring jobs against reference SQL, plus reruns."""

from __future__ import annotations

import datetime as dt

import pytest

from debitflow.plans import card_mart as CM
from debitflow.schemas import MART
from oracle import assert_same_rows, duckdb_rows


def _daily_load_sql(day: str) -> str:
    mart = CM.MART_SQL.format(
        where=f"file_date = DATE '{day}' AND load_date = DATE '{day}'", level=CM.EXACT_LEVEL_SQL
    )
    cols = "card_order_dt, card_num, cookie, url, transaction_level, status_flag, load_date"
    return (
        f"SELECT {cols} FROM debit_cards_published UNION ALL SELECT {cols} FROM ({mart}) m "
        f"WHERE NOT EXISTS (SELECT 1 FROM debit_cards_published WHERE load_date = DATE '{day}')"
    )


def test_daily_load_keeps_published_day(spark, sf001, scratch):
    _, days = duckdb_rows(
        "SELECT max(load_date) FROM debit_cards_published WHERE load_date IN (SELECT file_date FROM card_orders)",
        sf001,
    )
    day = days[0][0]
    out = CM.card_mart_daily_load(spark, sf001, day=day, run_dir=scratch)
    assert_same_rows(out, _daily_load_sql(day.isoformat()), sf001)


def _mart(spark, card: str, *days: int):
    return spark.createDataFrame([(None, card, "", "", True, True, dt.date(2024, 7, day)) for day in days], MART)
