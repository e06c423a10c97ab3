"""Test-data generation jobs sized by the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from debitflow.config import new_run_dir
from debitflow.operators import generate as G
from debitflow.schemas import CARD_ORDERS, CARD_STATUSES, CARD_TRANSACTIONS
from debitflow.sources.tables import read_table

SEED = 42


def generate_extracts(spark: SparkSession, days: DataFrame, seed: int, out_dir: str) -> None:
    """Write related card_orders, card_statuses and card_transactions tables
    for the (load_date, rows) of `days` below `out_dir`."""
    cards = G.generate_cards(days, seed)
    statuses = G.generate_statuses(cards, days, seed)
    trx = G.generate_transactions(statuses, seed)
    for name, df, schema in (
        ("card_orders", cards, CARD_ORDERS),
        ("card_statuses", statuses, CARD_STATUSES),
        ("card_transactions", trx, CARD_TRANSACTIONS),
    ):
        df.select(*schema.fieldNames()).write.mode("overwrite").parquet(f"{out_dir}/{name}.parquet")


def generate_card_extracts(
    spark: SparkSession, data_dir: str, seed: int = SEED, run_dir: str | None = None
) -> DataFrame:
    """Generate extracts with as many applications per load date as the
    landed application extract has, write them as tables and report the rows
    per extract and date as read back. The generated folder has the same
    layout as a data folder, so every mart job can run on it."""
    run_dir = run_dir or new_run_dir(spark, "generated")
    days = (
        read_table(spark, data_dir, "card_orders")
        .where(F.col("load_date").isNotNull())
        .groupBy("load_date")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    out_dir = f"{run_dir}/data"
    generate_extracts(spark, days, seed, out_dir)
    parts = [
        read_table(spark, out_dir, name).groupBy("load_date").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("extract"), "load_date", "rows"
        )
        for name in ("card_orders", "card_statuses", "card_transactions")
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def generate_payment_events(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """One generated payment event per landed feed event (same arrival_seq),
    in the feed's shape, for load tests of ingestion."""
    ids = read_table(spark, data_dir, "payment_feed").where(F.col("arrival_seq").isNotNull()).select(
        F.col("arrival_seq").alias("id")
    )
    return G.generate_payments(ids, seed)
