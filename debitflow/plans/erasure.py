"""Erase one card from every dataset that holds its number or its hash."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from debitflow.config import new_run_dir
from debitflow.schemas import TABLES
from debitflow.sinks.rewrite import files_of, read_files, without_rows

ERASED_CARD = "9997120042000176"
DATASETS = ("card_orders", "card_statuses", "card_transactions", "debit_cards_published")


def belongs_to(card_num: str, columns: list[str]) -> Column:
    """Whether a row carries the card's number (exact text) or its MD5 (upper or lower case)."""
    digest = hashlib.md5(card_num.encode(), usedforsecurity=False).hexdigest()
    found = F.lit(False)
    if "card_num" in columns:
        found = found | F.coalesce(F.col("card_num") == card_num, F.lit(False))
    if "card_num_md5" in columns:
        found = found | F.coalesce(F.lower("card_num_md5") == digest, F.lit(False))
    return found


def card_data_erasure(spark: SparkSession, data_dir: str, card_num: str = ERASED_CARD, run_dir: str | None = None) -> DataFrame:
    """Write each dataset without the card's rows; returns what was removed.

    Only files that hold the card are rewritten, below <run_dir>/<dataset>; the cleaned
    dataset shares all others with the landed table. The replaced files still hold the
    card and are listed there too, for their owner to delete.
    """
    run_dir = run_dir or new_run_dir(spark, "card-erasure")
    report = None
    for name in DATASETS:
        schema, path = TABLES[name], f"{data_dir.rstrip('/')}/{name}.parquet"
        files = files_of(spark, path, schema)
        cleaned = without_rows(spark, files, schema, belongs_to(card_num, schema.fieldNames()), f"{run_dir}/{name}")
        before = read_files(spark, files, schema).agg(F.count("*").alias("rows_before"))
        after = read_files(spark, cleaned, schema).agg(F.count("*").alias("rows_after"))
        counts = before.withColumn("dataset", F.lit(name)).join(after.withColumn("dataset", F.lit(name)), "dataset")
        counts = counts.select("dataset", "rows_before", (F.col("rows_before") - F.col("rows_after")).alias("rows_erased"), "rows_after")
        report = counts if report is None else report.union(counts)
    return report


# Reference SQL (DuckDB dialect).
_GONE = {
    "card_orders": "lower(card_num_md5) = md5('{x}')",
    "card_statuses": "coalesce(card_num = '{x}', false) OR lower(card_num_md5) = md5('{x}')",
    "card_transactions": "card_num = '{x}'",
    "debit_cards_published": "card_num = '{x}'",
}
CARD_DATA_ERASURE_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS dataset, count(*) AS rows_before, count(*) FILTER (WHERE {gone}) AS rows_erased, "
    f"count(*) - count(*) FILTER (WHERE {gone}) AS rows_after FROM {name}"
    for name, gone in _GONE.items()
).replace("{x}", ERASED_CARD)
