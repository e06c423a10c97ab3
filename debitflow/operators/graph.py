"""Connected components of a bipartite graph, as iterated DataFrame joins.

Nodes on the left (such as card hashes) and right (such as cookies) are
linked by edges. Every left node starts labelled by itself; each round
gives every right node the smallest label of its left neighbours, then every
left node the smallest label of its right neighbours (or its own). The labels
stop changing after a number of rounds bounded by the component diameter;
the final label of a node is the smallest left node of its component.

Each round is two equi-joins and two grouped minimums, all partially
aggregated before the shuffle, so a right node linked to a large share of
all left nodes only costs its pre-aggregated minimum. A pointer-jumping
step then replaces each label by the label of that label (both lie in the
same component, and the second is never larger), so long chains collapse
in a logarithmic number of rounds instead of one link per round. Labels are
checkpointed every round to keep the plan short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debitflow.config import shared_root


def bipartite_components(
    edges: DataFrame, left: str, right: str, max_rounds: int = 10_000
) -> tuple[DataFrame, DataFrame]:
    """Label both sides of the graph with the smallest left node of their component.

    `edges` holds non-null (left, right) pairs. Returns (left_labels,
    right_labels) with columns (left, component) and (right, component).
    `max_rounds` only guards against a non-terminating loop; reaching it
    raises instead of returning a partial answer.
    """
    shared_root(edges.sparkSession)  # checkpoints go to the shared folder
    e = edges.select(left, right).distinct().checkpoint()
    labels = e.select(left).distinct().withColumn("component", F.col(left)).checkpoint()
    for _ in range(max_rounds):
        right_labels = (
            e.join(labels, left).groupBy(right).agg(F.min("component").alias("component"))
        )
        proposed = e.join(right_labels, right).groupBy(left).agg(
            F.min("component").alias("proposed")
        )
        propagated = labels.join(proposed, left, "left").select(
            left,
            F.least("component", "proposed").alias("component"),
            F.col("component").alias("previous"),
        )
        jump = propagated.select(F.col(left).alias("component"), F.col("component").alias("jumped"))
        new_labels = (
            propagated.join(jump, "component", "left")
            .select(left, F.least("component", "jumped").alias("component"), "previous")
            .checkpoint()
        )
        changed = new_labels.where(F.col("component") != F.col("previous")).limit(1).count()
        labels = new_labels.select(left, "component")
        if changed == 0:
            right_final = (
                e.join(labels, left).groupBy(right).agg(F.min("component").alias("component"))
            )
            return labels, right_final
    raise RuntimeError(f"components did not converge in {max_rounds} rounds")
