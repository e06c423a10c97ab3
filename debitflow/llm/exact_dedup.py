"""Exact duplicates found by comparing short recipes instead of long texts.

Each text is cut into chunks at places that its content decides, so an edit
changes only the chunks around it. Chunks get 64-bit identifiers, which are
verified: if two different chunks anywhere in the corpus share one, all are
renewed with another seed. From then on, documents are compared as ordered
lists of identifiers. Chunk texts are shuffled once, each distinct one once
per task; whole documents never are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from debitflow.config import shared_root
from debitflow.llm.rows import read_corpus_table, remove_rows, text_key

#: A chunk has 512 to 4096 characters and ends where a word that ends in one
#: of a few letters meets a word that starts with one of a few others; the
#: rest of a text without such a place is cut by length.
CHUNK = r"(?s).{512,4096}?(?<=[aehlnrt] )(?=[acdeostu])|.{1,4096}"


def normalised_text() -> Column:
    """The text with every run of white space as one space; NULL counts as empty."""
    return F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _chunks(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_key().alias("text_key"), normalised_text().alias("text")
    ).withColumn("chunks", F.regexp_extract_all("text", F.lit(CHUNK), 0))


def _identifier(chunk: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), chunk)


def _verified_seed(chunked: DataFrame) -> int:
    """A seed under which no two different chunks of the corpus share an identifier."""
    seed = 0
    while True:
        contents = (
            chunked.select(F.explode("chunks").alias("chunk"))
            .groupBy(_identifier(F.col("chunk"), seed).alias("id"), "chunk")
            .count()
        )
        if contents.groupBy("id").agg(F.count("*").alias("n")).where("n > 1").isEmpty():
            return seed
        seed += 1


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """For every row: doc_id, text_key, keep_id, group_size, kept and text_sha256.

    Texts are equal when they are after replacing each run of white space by
    one space. The row with the smallest doc_id stays, NULL ids last; of rows
    that share it, exactly one.
    """
    shared_root(docs.sparkSession)  # checkpoints go to the shared folder
    chunked = _chunks(docs)
    seed = _verified_seed(chunked)
    recipes = chunked.select(
        "doc_id",
        "text_key",
        F.sha2("text", 256).alias("text_sha256"),
        F.transform("chunks", lambda chunk: _identifier(chunk, seed)).alias("recipe"),
        F.monotonically_increasing_id().alias("row"),
    ).checkpoint()
    first = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    groups = recipes.groupBy("recipe").agg(F.min(first).alias("first"), F.count("*").alias("group_size"))
    several = groups.where("group_size > 1").withColumnRenamed("recipe", "shared_recipe")
    return recipes.join(several, F.col("recipe") == F.col("shared_recipe"), "left").select(
        "doc_id",
        "text_key",
        F.when(F.col("first").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        (F.col("first").isNull() | (F.col("first.row") == F.col("row"))).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each group of equal texts, with all its columns."""
    pairs = (
        duplicate_groups(docs)
        .where("group_size > 1")
        .groupBy("doc_id", "text_key")
        .agg(F.bool_or("kept").alias("kept"), F.count("*").alias("copies"))
        .checkpoint()
    )
    return remove_rows(docs, pairs.where("not kept"), pairs.where("kept and copies > 1"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: the row that stays of its equal texts, and its text's digest."""
    return duplicate_groups(read_corpus_table(spark, data_dir, "documents")).drop("text_key")
