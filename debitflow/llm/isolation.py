"""Isolation forest: random splits isolate unusual rows after few steps.

Each tree splits a small random sample on a random column at a random value
until its rows are apart. A row's path length, averaged over the trees, is
short where few ordinary rows are like it. Known unusual rows take part in
the splitting, so that columns which never vary among ordinary rows are split
too, but only ordinary rows count as company in a leaf: a whole cluster of
unusual rows would otherwise look as ordinary as any other.

The given rows, the sample size and the number of trees bound the model,
whatever the size of the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def expected_path(n: np.ndarray) -> np.ndarray:
    """Mean depth at which a random tree isolates one of n rows."""
    n = np.asarray(n, float)
    harmonic = np.log(np.maximum(n - 1, 1)) + np.euler_gamma
    return np.where(n > 2, 2 * harmonic - 2 * (n - 1) / np.maximum(n, 1), np.where(n == 2, 1.0, 0.0))


@dataclass
class IsolationForest:
    """Trees as complete binary heaps: node i has the children 2i+1 and 2i+2.

    `column` is -1 at a leaf. `value` is the cut of an inner node, or the path
    length of the rows that end in a leaf.
    """

    column: np.ndarray
    value: np.ndarray
    scale: float

    @classmethod
    def fit(
        cls, rows: np.ndarray, ordinary: np.ndarray, trees: int, sample_size: int, seed: int
    ) -> IsolationForest:
        """Grow the trees; `ordinary` is False for rows known to be unusual."""
        rng = np.random.default_rng(seed)
        sample_size = min(sample_size, len(rows))
        depth = max(1, int(np.ceil(np.log2(max(sample_size, 2)))))
        nodes = 2 ** (depth + 1) - 1
        forest = cls(
            np.full((trees, nodes), -1, np.int64),
            np.zeros((trees, nodes)),
            max(float(expected_path(ordinary.sum())), 1.0),
        )
        levels = np.floor(np.log2(np.arange(1, nodes + 1)))
        for column, value in zip(forest.column, forest.value, strict=True):
            pending = [(0, rng.choice(len(rows), sample_size, replace=False))]
            while pending:
                node, sampled = pending.pop()
                part = rows[sampled]
                varied = np.flatnonzero(np.ptp(part, axis=0)) if ordinary[sampled].any() else ()
                if levels[node] == depth or not len(varied):
                    continue
                chosen = rng.choice(varied)
                cut = rng.uniform(part[:, chosen].min(), part[:, chosen].max())
                column[node], value[node] = chosen, cut
                left = part[:, chosen] <= cut
                pending += [(2 * node + 1, sampled[left]), (2 * node + 2, sampled[~left])]
            company = np.bincount(_leaves(column, value, rows[ordinary]), minlength=nodes)
            value[column < 0] = (levels + expected_path(company))[column < 0]
        return forest

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly of each row: near 1 when isolated at once, below 0.5 when ordinary."""
        total = np.zeros(len(rows))
        for column, value in zip(self.column, self.value, strict=True):
            total += value[_leaves(column, value, rows)]
        return 2.0 ** (-total / len(self.column) / self.scale)


def _leaves(column: np.ndarray, value: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The leaf of one tree in which each row ends."""
    node = np.zeros(len(rows), np.int64)
    while (inner := np.flatnonzero(column[node] >= 0)).size:
        at = node[inner]
        node[inner] = 2 * at + 1 + (rows[inner, column[at]] > value[at])
    return node
