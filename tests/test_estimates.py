"""Estimated answers within their stated bounds of the exact ones."""

from __future__ import annotations

import bisect

import pytest

from debitflow.plans import card_quality as CQ
from debitflow.plans.card_mart import AMOUNT_SQL
from oracle import duckdb_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_cards_within_five_percent(spark, data_root, folder):
    data_dir = str(data_root / folder)
    _, exact = duckdb_rows(
        "SELECT load_date, count(DISTINCT card_num) FROM card_transactions "
        "WHERE card_num IS NOT NULL AND load_date IS NOT NULL GROUP BY 1",
        data_dir,
    )
    est = {r.load_date: r.cards for r in CQ.approx_distinct_cards_daily(spark, data_dir).collect()}
    assert set(est) == {d for d, _ in exact}
    for d, n in exact:
        assert abs(est[d] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_within_rank_bound(spark, data_root, folder):
    data_dir = str(data_root / folder)
    _, rows = duckdb_rows(
        f"SELECT load_date, CAST({AMOUNT_SQL.format(c='amount')} AS DOUBLE) AS a FROM card_transactions "
        "WHERE load_date IS NOT NULL",
        data_dir,
    )
    per_day = {}
    for d, a in rows:
        if a is not None:
            per_day.setdefault(d, []).append(a)
    got = {r.load_date: (r.p50, r.p90, r.p99) for r in CQ.approx_amount_quantiles(spark, data_dir).collect()}
    assert set(got) == set(per_day)
    for d, values in per_day.items():
        values.sort()
        n = len(values)
        for q, v in zip((0.5, 0.9, 0.99), got[d]):
            lo, hi = bisect.bisect_left(values, v), bisect.bisect_right(values, v)
            # Some rank held by this value lies within 0.01 * n of q * n.
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n, (d, q, v)
