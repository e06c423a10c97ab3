"""Issuance latency: exact columns against SQL, percentiles within their
rank bound."""

from __future__ import annotations

import bisect

import pytest

from debitflow.plans import card_quality as CQ
from oracle import duckdb_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_issuance_latency(spark, data_root, folder):
    data_dir = str(data_root / folder)
    _, rows = duckdb_rows(CQ.ISSUANCE_LATENCIES_SQL, data_dir)
    per_day = {}
    for d, h in rows:
        per_day.setdefault(d, []).append(float(h))
    got = {r.load_date: r for r in CQ.issuance_latency_daily(spark, data_dir).collect()}
    assert set(got) == set(per_day)
    for d, values in per_day.items():
        values.sort()
        r = got[d]
        n = len(values)
        assert r.applications == n
        assert abs(r.avg_hours - sum(values) / n) < 1e-6
        assert r.min_hours == pytest.approx(values[0]) and r.max_hours == pytest.approx(values[-1])
        for q, v in ((0.5, r.p50_hours), (0.9, r.p90_hours)):
            lo, hi = bisect.bisect_left(values, v - 1e-9), bisect.bisect_right(values, v + 1e-9)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n
