"""The keyed load against a plain-Python reading of random small feeds
with missing keys, over-long text and repeated keys; and loads split into
batches in any way end where one whole load ends."""

from __future__ import annotations

import datetime as dt
import decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from debitflow.operators.payments import split_feed
from debitflow.schemas import PAYMENT_FEED
from debitflow.sinks import keyed

T0 = dt.datetime(2024, 7, 1, 12, 0, 0)


def _row(seq, key, long_text, voucher):
    # Made-up payment events.
    city = "x" * 256 if long_text else "Brevik"
    return (
        key, f"user_{seq % 3}", T0 + dt.timedelta(seconds=seq), decimal.Decimal("10.00"), "USD", city, "Arvenia",
        "Shop", "debit_card", "10.0.0.1", voucher, "aff", T0 + dt.timedelta(seconds=seq + 5), seq,
    )


feeds = st.lists(
    st.tuples(st.sampled_from([None, "a", "b", "c", "ключ"]), st.booleans(), st.sampled_from(["", None, "DISCOUNT10"])),
    min_size=1,
    max_size=25,
)


def _expected(rows):
    accepted, rejected, seen = {}, {}, set()
    for r in sorted(rows, key=lambda r: r[-1]):
        key, seq = r[0], r[-1]
        if key is None:
            rejected[seq] = "null_key"
        elif any(isinstance(v, str) and len(v) > 255 for v in r[:12]):
            rejected[seq] = "too_long"
        elif key in seen:
            rejected[seq] = "duplicate_key"
        else:
            seen.add(key)
            accepted[key] = seq
    return accepted, rejected


@settings(max_examples=10, deadline=None)
@given(feeds, st.integers(min_value=1, max_value=4))
def test_split_matches_plain_reading(spark, tmp_path_factory, spec, parts):
    # Arrival order is shuffled relative to the list order.
    seqs = list(range(len(spec)))[::-1]
    rows = [_row(seq, k, long, v) for seq, (k, long, v) in zip(seqs, spec)]
    df = spark.createDataFrame(rows, PAYMENT_FEED)
    acc, rej = split_feed(df)
    exp_acc, exp_rej = _expected(rows)
    by_key = {r.transaction_id: r for r in acc.collect()}
    assert {k: r.timestamp for k, r in by_key.items()} == {k: T0 + dt.timedelta(seconds=s) for k, s in exp_acc.items()}
    assert {r.arrival_seq: r.reason for r in rej.collect()} == exp_rej
    # The same rows in `parts` consecutive batches by arrival order.
    root = str(tmp_path_factory.mktemp("keyed"))
    ordered = sorted(rows, key=lambda r: r[-1])
    size = -(-len(ordered) // parts)
    for b in range(parts):
        chunk = ordered[b * size:(b + 1) * size]
        if chunk:
            keyed.insert_unique(spark, spark.createDataFrame(chunk, PAYMENT_FEED), f"{root}/t", f"{root}/r", b)
    stored = keyed.read_keyed(spark, f"{root}/t").collect()
    assert sorted(r.transaction_id for r in stored) == sorted(exp_acc)
    assert {r.arrival_seq: r.reason for r in keyed.read_rejects(spark, f"{root}/r").collect()} == exp_rej
