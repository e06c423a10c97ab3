"""Mix the sources of a corpus to target weights.

The mix has a given size in words. Sources share it by weight; one that would
be read more often than the epoch limit is held there, and what it leaves is
shared again by weight until no source is above its limit. A source's epochs
become whole repetitions of every document and a seeded choice of documents
for the fractional rest. The choice is made separately among documents of
like length, so the mix keeps each source's lengths and comes within a short
document of the target.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from debitflow.config import shared_root
from debitflow.llm.rows import broadcast_if_small, free_name, read_corpus_table, text_key
from debitflow.llm.words import WORD

#: Documents of a source and length are drawn in this many steps.
DRAWS = 4096
#: Plans up to this many rows (about 32 per source) are broadcast.
BROADCAST_ROWS = 100_000


def word_count() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")


def water_fill(sources: DataFrame, total: Column, max_epochs: float) -> DataFrame:
    """Add `target` to (source, weight, source_size): shares of `total` with a limit.

    Every target is min(limit, level * weight) for one common level. Held
    sources are those with the smallest limit per weight, so the level follows
    from running sums in that order. The window holds one row per source.
    """
    limit = F.col("source_size") * F.lit(float(max_epochs))
    order = Window.orderBy(limit / F.col("weight"), "weight", F.col("source"))
    level = (total - F.sum(limit).over(order.rowsBetween(Window.unboundedPreceding, -1))) / F.sum("weight").over(
        order.rowsBetween(0, Window.unboundedFollowing)
    )
    first = total / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    levels = sources.withColumn("level", F.coalesce(level, first))
    common = F.max(F.when(limit / F.col("weight") > F.col("level"), F.col("level"))).over(Window.partitionBy())
    share = F.coalesce(common * F.col("weight"), limit)  # without a common level all are held
    return levels.withColumn("target", F.least(limit, share)).drop("level")


def _measured(docs: DataFrame, names: dict[str, str], seed: int) -> DataFrame:
    """Add each document's size, length class and draw under the given names."""
    drawn = F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id"), text_key()), F.lit(DRAWS)).cast("int")
    return (
        docs.withColumn(names["size"], word_count())
        .withColumn(names["length"], F.length(F.bin(names["size"])))
        .withColumn(names["draw"], drawn)
    )


def _choose(part: pd.DataFrame) -> pd.DataFrame:
    """For each length, longest first, the draws to take so that the sum stays at its target."""
    part = part.sort_values(["length", "draw"], ascending=[False, True])
    epochs = part["target"].iloc[0] / max(part["source_size"].iloc[0], 1)
    whole = int(epochs)
    wanted, taken, rows = 0.0, 0.0, []
    for length, draws in part.groupby("length", sort=False):
        sums = np.concatenate(([0], np.cumsum(draws["words"].to_numpy())))
        wanted += (epochs - whole) * sums[-1]
        best = int(np.argmin(np.abs(taken + sums - wanted)))
        taken += sums[best]
        rows.append((length, int(draws["draw"].iloc[best - 1]) + 1 if best else 0))
    plan = pd.DataFrame(rows, columns=["length", "below"])
    return plan.assign(**part[["source", "source_size", "target"]].iloc[0], whole=whole)


def mix(docs: DataFrame, weights: tuple[float, ...], share: float, max_epochs: float = 2.0, seed: int = 11) -> DataFrame:
    """Add size, source_size, target and copies (how often the mix takes the row).

    Sources in code point order, NULL last, take the weights in turn. `share`
    is the size of the mix as a part of all words. A text without words is
    taken like a short one and adds nothing. Rows equal in id and text are
    drawn together. If the frame has a column of one of the added names, the
    added one gets a leading underscore.
    """
    shared_root(docs.sparkSession)  # checkpoints go to the shared folder
    own = {name: name for name in ("size", "length", "draw")}
    counted = _measured(docs.select("doc_id", "text", "source"), own, seed)
    drawn = counted.groupBy("source", "length", "draw").agg(F.sum("size").alias("words")).checkpoint()
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    turn = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (place % len(weights) + 1).cast("int"))
    sources = drawn.groupBy("source").agg(F.sum("words").alias("source_size")).withColumn("weight", turn)
    total = F.sum("source_size").over(Window.partitionBy()) * F.lit(float(share))
    targets = water_fill(sources.withColumn("total", total), F.col("total"), max_epochs)
    targets = targets.select(F.col("source").alias("of"), "source_size", "target")
    plan = (
        drawn.join(targets, F.col("source").eqNullSafe(F.col("of")))
        .drop("of")
        .groupBy("source")
        .applyInPandas(_choose, "source string, source_size long, target double, length int, whole int, below int")
        .checkpoint()
    )
    names = {name: free_name(docs, name) for name in ("size", "length", "draw", "source_size", "target", "copies")}
    plan = plan.select(
        F.col("source").alias("plan_source"),
        F.col("length").alias("plan_length"),
        F.col("source_size").alias("plan_size"),
        F.col("target").alias("plan_target"),
        "whole",
        "below",
    )
    plan = broadcast_if_small(plan, BROADCAST_ROWS)
    measured = _measured(docs, names, seed)
    same = measured["source"].eqNullSafe(plan["plan_source"]) & (measured[names["length"]] == plan["plan_length"])
    copies = plan["whole"] + (measured[names["draw"]] < plan["below"]).cast("int")
    return measured.join(plan, same).select(
        *(measured[name] for name in docs.columns),
        measured[names["size"]],
        plan["plan_size"].alias(names["source_size"]),
        plan["plan_target"].alias(names["target"]),
        copies.alias(names["copies"]),
    )


def take_mix(docs: DataFrame, weights: tuple[float, ...], share: float, max_epochs: float = 2.0) -> DataFrame:
    """The rows of the mix, repeated as often as it takes them."""
    copies = free_name(docs, "copies")
    mixed = mix(docs, weights, share, max_epochs)
    repeated = mixed.where(F.col(copies) > 0).withColumn(copies, F.explode(F.sequence(F.lit(1), F.col(copies))))
    return repeated.select(*docs.columns)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents: sources weigh 3, 1, 2 in turn and share 150% of all words."""
    docs = read_corpus_table(spark, data_dir, "documents").select(F.col("doc_id").cast("long").alias("doc_id"), "text", "source")
    return mix(docs, weights=(3, 1, 2), share=1.5).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )
