"""Prepare a training corpus from the documents table, stage by stage.

    run(spark, data_dir)

applies the stages in order. Each writes its result as Parquet below the
session's shared checkpoint folder; the next reads it from there.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from debitflow.config import new_run_dir
from debitflow.llm.byte_bpe import RANK_FILE, read_ranks, tokenise
from debitflow.llm.exact_dedup import drop_exact_duplicates
from debitflow.llm.mixing import take_mix
from debitflow.llm.ngram_join import drop_near_duplicates
from debitflow.llm.quality_rules import fit_quality_model, keep_good_documents
from debitflow.llm.rows import read_corpus_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules, learned from the labelled ones."""
    return keep_good_documents(docs, fit_quality_model(docs, read_corpus_table(spark, data_dir, "labels")))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources reach their weights."""
    return take_mix(docs, weights=(3, 1, 2), share=1.5)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with their token ids (packed as unsigned 32-bit integers)."""
    return tokenise(docs, read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)))


STAGES = [
    ("quality_rules", keep_good),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("source_mix", mix_sources),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's result."""
    folder = new_run_dir(spark, "corpus")
    docs = read_corpus_table(spark, data_dir, "documents")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
