"""Connected components of a graph whose nodes are well-mixed 64-bit keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debitflow.config import shared_root


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of `edges` (columns a and b).

    Each round every node joins its smallest neighbour and the graph shrinks
    to the joined nodes. As keys are hashes, a node is the smallest of its
    neighbourhood by chance alone, so chains shorten by a constant factor and
    stars vanish at once. Smallest neighbours are aggregated before the
    shuffle, so a node with very many neighbours costs one row per task, and
    the joins are plain inner or left joins that adaptive execution can split.
    """
    shared_root(edges.sparkSession)  # checkpoints go to the shared folder
    edges = edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    edges = edges.distinct().checkpoint()
    labels = None
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        joined = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
        joined = joined.select("node", F.least("node", "least").alias("parent")).checkpoint()
        if labels is None:
            labels = joined.withColumnRenamed("parent", "component")
        else:
            labels = labels.join(joined, F.col("component") == joined.node, "left").select(
                labels.node, F.coalesce("parent", "component").alias("component")
            )
        labels = labels.checkpoint()
        ends = {end: joined.select(F.col("node").alias(end), F.col("parent").alias(f"new_{end}")) for end in "ab"}
        edges = (
            edges.join(ends["a"], "a")
            .join(ends["b"], "b")
            .where("new_a <> new_b")
            .select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b"))
            .distinct()
            .checkpoint()
        )
    if labels is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return labels
