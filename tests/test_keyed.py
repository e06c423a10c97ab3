"""Looking up the keys of a batch in the keyed payments table."""

from __future__ import annotations

import pytest

from debitflow.schemas import PAYMENT_FEED
from debitflow.sinks import keyed


def feed(spark, keys: list[str], first_seq: int):
    rows = [(key, *[None] * 12, first_seq + i) for i, key in enumerate(keys)]
    return spark.createDataFrame(rows, PAYMENT_FEED)


def rows_read(df) -> int:
    """Rows that the scans of a query return, before any other filter."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    while plan.children().size():
        plan = plan.children().apply(0)
    return plan.metrics().apply("numOutputRows").value()


def test_small_batch_reads_only_loads_with_its_keys(spark, scratch):
    table, rejects = f"{scratch}/t", f"{scratch}/r"
    loads = [[f"{i:04}-{n}" for i in range(2000)] for n in range(4)]
    for n, keys in enumerate(loads):
        keyed.insert_unique(spark, feed(spark, keys, n * 2000).coalesce(1), table, rejects, batch_id=n)
    asked = [f"{i:04}-{n}" for i, n in zip(range(500, 560), [2, 9] * 30, strict=True)]  # half are in load 2, half are new
    batch = spark.createDataFrame([(key,) for key in asked], "transaction_id string")
    found = keyed.stored_keys_of(batch, keyed.read_keyed(spark, table))
    assert sorted(row[0] for row in found.collect()) == asked[::2]
    assert 0 < rows_read(found) <= 2000
    keyed.insert_unique(spark, feed(spark, asked, 9000), table, rejects, batch_id=4)
    assert keyed.read_keyed(spark, table).count() == 8030
    assert keyed.read_rejects(spark, rejects).count() == 30


@pytest.mark.parametrize("limits", [(1000, 200_000), (0, 200_000), (0, 0)])
def test_all_ways_find_the_same_keys(spark, monkeypatch, limits):
    monkeypatch.setattr(keyed, "LOOKUP_KEYS", limits[0])
    monkeypatch.setattr(keyed, "BROADCAST_KEYS", limits[1])
    stored = spark.createDataFrame([(f"k{i}",) for i in range(50)], "transaction_id string")
    for asked in ([], ["k3", "x", "k40", *(f"y{i}" for i in range(25))]):
        batch = spark.createDataFrame([(key,) for key in asked], "transaction_id string")
        assert {row[0] for row in keyed.stored_keys_of(batch, stored).collect()} == {"k3", "k40"} & set(asked)
