"""Connected components against a plain union-find, on the applications
table and on a made-up long chain."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from debitflow.operators.graph import bipartite_components
from debitflow.plans.card_quality import applicant_links


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(("L", a)), find(("R", b))
        if ra != rb:
            parent[ra] = rb
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    out = {}
    for members in groups.values():
        lefts = sorted(v for side, v in members if side == "L")
        rights = {v for side, v in members if side == "R"}
        for v in lefts:
            out[v] = (lefts[0], len(lefts), len(rights))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_applicant_links(spark, data_root, folder):
    data_dir = str(data_root / folder)
    t = pq.read_table(f"{data_dir}/card_orders.parquet", columns=["card_num_md5", "cookie"]).to_pylist()
    expected = union_find({(r["card_num_md5"], r["cookie"]) for r in t if r["card_num_md5"] is not None and r["cookie"] is not None})
    got = {r.card_num_md5: (r.component_id, r.component_cards, r.component_cookies) for r in applicant_links(spark, data_dir).collect()}
    assert got == expected


def test_long_chain(spark):
    # A made-up chain h0 - c0 - h1 - c1 - ... of 200 hashes.
    n = 200
    edges = [(f"h{i:04d}", f"c{i:04d}") for i in range(n)] + [(f"h{i + 1:04d}", f"c{i:04d}") for i in range(n - 1)]
    df = spark.createDataFrame(edges, "l string, r string")
    left, right = bipartite_components(df, "l", "r")
    assert {r.component for r in left.collect()} == {"h0000"}
    assert {r.component for r in right.collect()} == {"h0000"}
