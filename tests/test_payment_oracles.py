"""Payment jobs against reference SQL, and the estimates against exact counts."""

from __future__ import annotations

import pytest

from debitflow.plans import payments as PP
from oracle import assert_same_rows, duckdb_rows

CASES = {
    "payment_ingest_batch": (PP.payment_ingest_batch, PP.PAYMENT_INGEST_BATCH_SQL),
    "payment_rejects": (PP.payment_rejects, PP.PAYMENT_REJECTS_SQL),
    "payment_daily_totals": (PP.payment_daily_totals, PP.PAYMENT_DAILY_TOTALS_SQL),
    "voucher_usage": (PP.voucher_usage, PP.VOUCHER_USAGE_SQL),
    "top_merchants": (PP.top_merchants, PP.TOP_MERCHANTS_SQL),
    "payment_key_conflicts": (PP.payment_key_conflicts, PP.PAYMENT_KEY_CONFLICTS_SQL),
    "payment_arrival_lag": (PP.payment_arrival_lag, PP.PAYMENT_ARRIVAL_LAG_SQL),
    "payer_daily_totals": (PP.payer_daily_totals, PP.PAYER_DAILY_TOTALS_SQL),
    "approx_heavy_payers": (PP.approx_heavy_payers, PP.APPROX_HEAVY_PAYERS_EXACT_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, name, folder):
    job, sql = CASES[name]
    data_dir = str(data_root / folder)
    assert_same_rows(job(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_payers_within_five_percent(spark, data_root, folder):
    data_dir = str(data_root / folder)
    _, exact = duckdb_rows(
        f"SELECT CAST(timestamp AS DATE), count(DISTINCT user_id) FROM ({PP.ACCEPTED_SQL}) a "
        "WHERE timestamp IS NOT NULL GROUP BY 1",
        data_dir,
    )
    est = {r["pay_date"]: r["payers"] for r in PP.approx_distinct_payers(spark, data_dir).collect()}
    assert set(est) == {d for d, _ in exact}
    for d, n in exact:
        assert abs(est[d] - n) <= 0.05 * n, (d, est[d], n)
