"""One record per card, gathered from applications, statuses and transactions of all dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from debitflow.functions.columns import ISSUED, NOT_ISSUED

TIMES = {
    "applied_at": F.min,
    "last_issued_at": F.max,
    "last_not_issued_at": F.max,
    "first_transaction_at": F.min,
    "last_transaction_at": F.max,
}


def card_register(orders: DataFrame, statuses: DataFrame, transactions: DataFrame) -> DataFrame:
    """card_num_md5, card_num and the first and last times of every card.

    A row belongs to the card whose number it gives, else to the one whose hash it gives;
    rows with neither are left out. Upper and lower case are alike in hashes.

    Rows are first combined per number or hash as written: times alone fit a hash
    aggregate, so a card with very many transactions is one row per task before the
    shuffle, and numbers are hashed once each instead of once per row.
    """

    def seen(extract: DataFrame, number: Column, given_hash: Column, **times: Column) -> DataFrame:
        unknown = F.lit(None).cast("timestamp_ntz")
        return extract.select(number.alias("card_num"), given_hash.alias("given_hash"), *(times.get(name, unknown).alias(name) for name in TIMES))

    status_time = F.col("datetime")
    rows = (
        seen(orders, F.lit(None).cast("string"), F.lower("card_num_md5"), applied_at=F.col("card_order_dt"))
        .union(
            seen(
                statuses,
                F.col("card_num"),
                F.when(F.col("card_num").isNull(), F.lower("card_num_md5")),
                last_issued_at=F.when(F.col("status") == ISSUED, status_time),
                last_not_issued_at=F.when(F.col("status") == NOT_ISSUED, status_time),
            )
        )
        .union(
            seen(
                transactions.where("card_num is not null"),
                F.col("card_num"),
                F.lit(None).cast("string"),
                first_transaction_at=F.col("transaction_datetime"),
                last_transaction_at=F.col("transaction_datetime"),
            )
        )
    )
    combined = [combine(name).alias(name) for name, combine in TIMES.items()]
    as_written = rows.groupBy("card_num", "given_hash").agg(*combined)
    card = F.when(F.col("card_num").isNotNull(), F.md5("card_num")).when(F.col("given_hash").rlike(r"^[0-9a-f]{32}\z"), F.col("given_hash"))
    return (
        as_written.withColumn("card_num_md5", card)
        .where("card_num_md5 is not null")
        .groupBy("card_num_md5")
        .agg(F.min("card_num").alias("card_num"), *combined)
    )
