"""Hard negatives against a search through all pairs."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from debitflow.llm import negatives

ROWS = "vec_id long, embedding array<float>, label int"


def expected(rows: list[tuple], anchor_step: int) -> list[tuple]:
    usable = []
    for vec_id, vector, label in rows:
        if vec_id is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            usable.append((vec_id, [math.floor(256 * x) for x in vector], label))
    result = []
    for anchor, vector, label in usable:
        if anchor % anchor_step:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, other, strict=False)), i, its) for i, other, its in usable if i != anchor)
        for minus_p, positive, _ in [s for s in scored if s[2] == label][:5]:
            window = [(-s, i) for s, i, its in scored if its != label and 30 * -minus_p <= 100 * -s <= 90 * -minus_p]
            result += [(anchor, positive, rank, i, -minus_p, s) for rank, (s, i) in enumerate(window[:10], 1)]
    return sorted(result)


def vectors(count: int, size: int, seed: int) -> list[tuple]:
    """Made-up vectors in eighths, so that many scores tie and some are 0 or negative."""
    draw = random.Random(seed)
    return [(i, [draw.randrange(-3, 6) / 8 for _ in range(size)], draw.randrange(4)) for i in range(count)]


@pytest.mark.parametrize("anchor_values", [1 << 21, 300])
def test_negatives_equal_search_through_all_pairs(make_docs, monkeypatch, anchor_values):
    monkeypatch.setattr(negatives, "ANCHOR_VALUES", anchor_values)
    odd = [(1000, None, 1), (1010, [0.5] * 4, None), (1020, [0.5, None, 0.5, 0.5], 1), (1030, [float("nan")] * 4, 1)]
    odd += [(1040, [float("inf"), 0.0, 0.0, 0.0], 1), (None, [0.5] * 4, 1), (-70, [0.5, 0.5], 2), (1050, [], 3), (1060, [300.0, 2.5, -1.0, 900.0], 2)]
    rows = vectors(400, 4, 1) + odd
    found = negatives.hard_negatives(make_docs(rows, ROWS), F.col("vec_id") % 10 == 0).collect()
    assert sorted(map(tuple, found)) == expected(rows, 10)
    assert len({r.anchor_id for r in found}) > 30


def test_one_vector_in_most_rows(make_docs):
    rows = [(i, [0.5, 0.25], i % 3) for i in range(600)] + [(600 + i, [0.25, i / 100], i % 3) for i in range(60)]
    found = negatives.hard_negatives(make_docs(rows, ROWS), F.col("vec_id") % 100 == 0).collect()
    assert sorted(map(tuple, found)) == expected(rows, 100)


def test_tables_without_anchors(make_docs):
    is_anchor = F.col("vec_id") % 100 == 0
    assert negatives.hard_negatives(make_docs([], ROWS), is_anchor).count() == 0
    assert negatives.hard_negatives(make_docs([(1, [0.5], 1), (2, [0.5], 2)], ROWS), is_anchor).count() == 0
