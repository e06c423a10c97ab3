"""Reading the corpus tables and removing rows from them.

A row is identified by its doc_id and its text together: ids may be NULL or
repeat, and two rows that agree in both are interchangeable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def text_key() -> Column:
    """A 64-bit key of the text; NULL and empty texts have the same."""
    return F.xxhash64(F.coalesce("text", F.lit("")))


def free_name(frame: DataFrame, wanted: str) -> str:
    """A column name that the frame does not use yet (names compare without case)."""
    taken = {c.lower() for c in frame.columns}
    while wanted.lower() in taken:
        wanted = f"_{wanted}"
    return wanted


def broadcast_if_small(frame: DataFrame, rows: int = 500_000) -> DataFrame:
    """Mark a checkpointed frame of a few numbers per row for broadcasting if it has few rows."""
    return F.broadcast(frame) if frame.count() <= rows else frame


def remove_rows(docs: DataFrame, dropped: DataFrame, repeated: DataFrame) -> DataFrame:
    """The rows of `docs` without the dropped ones, columns unchanged.

    `dropped` and `repeated` hold distinct (doc_id, text_key). Of rows that
    agree in a repeated pair one stays. Where the pairs are few they are
    broadcast, and no text is shuffled.
    """
    key = free_name(docs, "text_key")
    keyed = docs.withColumn(key, text_key())

    def matches(pairs: DataFrame) -> tuple[DataFrame, Column]:
        pairs = pairs.select(F.col("doc_id").alias("pair_id"), F.col("text_key").alias("pair_key"))
        return pairs, keyed[key].eqNullSafe(pairs.pair_key) & keyed["doc_id"].eqNullSafe(pairs.pair_id)

    kept = keyed.join(*matches(broadcast_if_small(dropped)), "left_anti")
    if not repeated.isEmpty():
        single = kept.join(*matches(repeated), "left_semi").dropDuplicates(["doc_id", key])
        kept = kept.join(*matches(repeated), "left_anti").unionByName(single)
    return kept.select(*docs.columns)
