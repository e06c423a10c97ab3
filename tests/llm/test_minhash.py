"""Min-hash near-duplicates against a comparison of all pairs."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from plain import prose
from test_deduplication import edited_copies, run_set, similar

from debitflow.llm import minhash


def expected(rows: list[tuple]) -> Counter:
    sets, part = [run_set(row[1], 4) for row in rows], list(range(len(rows)))
    for i, one in enumerate(sets):
        for j, other in enumerate(sets[:i]):
            if part[i] != part[j] and similar(one, other, 80):
                part = [part[j] if p == part[i] else p for p in part]
    least: dict = {}
    for p, row in zip(part, rows, strict=True):
        if row[0] is not None:
            least[p] = min(row[0], least.get(p, row[0]))
    return Counter((row[0], len(s), least.get(p), row[0] == least.get(p)) for row, s, p in zip(rows, sets, part, strict=True))


def corpus() -> list[tuple]:
    passage = prose(77, 60)
    texts = edited_copies(30, 150, 3) + edited_copies(12, 20, 4) + edited_copies(12, 7, 5)
    texts += [f"{prose(100 + i, 70)} {passage}" for i in range(40)]  # share a passage, nothing else
    texts += [text.upper() for text in texts[:3]] + [f"{texts[0]} {i}" for i in range(30)]
    random.Random(9).shuffle(texts)
    return [(i, text, "en", "a") for i, text in enumerate(texts)]


@pytest.mark.parametrize(("group_runs", "bucket_block"), [(4_000_000, 2048), (700, 8)])
def test_groups_equal_comparison_of_all_pairs(make_docs, odd_rows, monkeypatch, group_runs, bucket_block):
    monkeypatch.setattr(minhash, "GROUP_RUNS", group_runs)
    monkeypatch.setattr(minhash, "BUCKET_BLOCK", bucket_block)
    for rows in (corpus(), odd_rows):
        found = minhash.minhash_duplicates(make_docs(rows)).collect()
        assert Counter(map(tuple, found)) == expected(rows)


def test_bins_agree_as_often_as_sets_overlap():
    draw = np.random.default_rng(3)
    for size in (5, 50, 2000):
        agree, near = [], []
        for _ in range(100):
            members = np.unique(draw.integers(0, 2**64, size, dtype=np.uint64))
            part = np.sort(draw.permutation(members)[: 4 * size // 5])
            one, other = minhash.signature(members), minhash.signature(part)
            agree.append((one == other).mean())
            near.append(np.bitwise_count((minhash._sketch(one) ^ minhash._sketch(other)).view(np.uint64)).sum())
        assert 0.77 < np.mean(agree) < 0.83
        assert max(near) < minhash._near_bits(80)


def test_near_sets_of_a_large_bucket_meet_wherever_they_sort(spark, monkeypatch):
    monkeypatch.setattr(minhash, "BUCKET_BLOCK", 8)
    sketches = np.random.default_rng(5).integers(-(2**63), 2**63, (60, 4))
    # Two bits apart, but at opposite ends of the order by sketch, and only in this bucket together.
    twins = np.concatenate((sketches, sketches ^ np.array([-(2**63), 0, 0, 1])))
    rows = [(key, [int(word) for word in sketch], [77]) for key, sketch in enumerate(twins)]
    sets = spark.createDataFrame(rows, "set_key long, sketch array<long>, buckets array<long>")
    found = {r.node: r.component for r in minhash.near_groups(sets, 40).collect()}
    assert found == {key: key % 60 for key in range(120)}


def test_empty_table(make_docs):
    assert minhash.minhash_duplicates(make_docs([])).count() == 0
