"""The keyed payments load and aggregates over accepted payments.

A feed row is valid when it has a transaction id and every text column fits
the table's 255-character limit. For each transaction id the valid row that
arrived first is accepted; every other row is rejected with a reason
('null_key', 'too_long' or 'duplicate_key').

The split is computed without a window over keys: the first valid
arrival_seq per key comes from a grouped minimum (combined map-side), and
rows are then matched on arrival_seq, which is unique, so even a key
delivered millions of times never gathers in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from debitflow.functions.columns import TOTAL_TYPE
from debitflow.schemas import PAYMENT, PAYMENT_COLUMNS

# Longest text the payments table accepts in any text column, in characters.
TEXT_LIMIT = 255
TEXT_COLUMNS = [f.name for f in PAYMENT.fields if isinstance(f.dataType, T.StringType)]
VOUCHER = "DISCOUNT10"


def reject_reason() -> F.Column:
    """'null_key', 'too_long' or NULL for a valid row."""
    too_long = F.coalesce(
        F.greatest(*[F.length(c) for c in TEXT_COLUMNS]) > F.lit(TEXT_LIMIT), F.lit(False)
    )
    return F.when(F.col("transaction_id").isNull(), "null_key").when(too_long, "too_long")


def split_feed(
    feed: DataFrame, stored_keys: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) for a batch of feed rows.

    accepted: the twelve payment columns of the first valid row per
    transaction id whose key is not already in `stored_keys`.
    rejected: arrival_seq, transaction_id and reason of every other row.
    """
    checked = feed.withColumn("reason", reject_reason())
    firsts = (
        checked.where(F.col("reason").isNull())
        .groupBy("transaction_id")
        .agg(F.min("arrival_seq").alias("arrival_seq"))
    )
    if stored_keys is not None:
        firsts = firsts.join(stored_keys.select("transaction_id"), "transaction_id", "left_anti")
    first_seqs = firsts.select("arrival_seq")
    accepted = checked.join(first_seqs, "arrival_seq", "left_semi").select(*PAYMENT_COLUMNS)
    rejected = checked.join(first_seqs, "arrival_seq", "left_anti").select(
        "arrival_seq",
        "transaction_id",
        F.coalesce(F.col("reason"), F.lit("duplicate_key")).alias("reason"),
    )
    return accepted, rejected


def accepted_payments(feed: DataFrame, columns: Sequence[str] = PAYMENT_COLUMNS) -> DataFrame:
    """Accepted rows of a load into an empty table, with the given columns.

    One scan and one shuffle of these columns: each task keeps the first valid row
    that it has of a key.
    """
    valid = feed.where(reject_reason().isNull())
    first = F.min_by(F.struct(*columns), "arrival_seq").alias("first")
    return valid.groupBy("transaction_id").agg(first).select("first.*")


def pay_date() -> F.Column:
    return F.to_date("timestamp")


def daily_totals(accepted: DataFrame) -> DataFrame:
    """Per (pay_date, currency): payments, amount total, voucher payments."""
    return accepted.groupBy(pay_date().alias("pay_date"), "currency").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("amount").cast(TOTAL_TYPE).alias("amount_total"),
        F.count_if(F.col("voucher_code") == F.lit(VOUCHER)).alias("voucher_payments"),
    )


def voucher_usage(accepted: DataFrame) -> DataFrame:
    """Per payment method: payments, those with a voucher and the share."""
    per = accepted.groupBy("payment_method").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_if(F.col("voucher_code") == F.lit(VOUCHER)).alias("voucher_payments"),
    )
    return per.withColumn("voucher_share", (F.col("voucher_payments") / F.col("payments")).cast("double"))


def top_merchants(accepted: DataFrame, k: int = 10) -> DataFrame:
    """The k merchants with the largest amount per currency.

    The rank filter lets Spark keep only each task's k best rows per currency
    before the shuffle (a partial window group limit), so a currency with very
    many merchants is never gathered whole.
    """
    per = (
        accepted.where(F.col("currency").isNotNull() & F.col("merchant_name").isNotNull())
        .groupBy("currency", "merchant_name")
        .agg(
            F.coalesce(F.sum("amount"), F.lit(0)).cast(TOTAL_TYPE).alias("amount_total"),
            F.count(F.lit(1)).alias("payments"),
        )
    )
    w = Window.partitionBy("currency").orderBy(F.col("amount_total").desc(), F.col("merchant_name").asc())
    ranked = per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("currency", F.col("rank").cast("int"), "merchant_name", "amount_total", "payments")


def key_conflicts(feed: DataFrame) -> DataFrame:
    """Transaction ids delivered more than once: copies, distinct versions
    of the twelve payment columns, first arrival and whether they conflict."""
    versions = (
        feed.where(F.col("transaction_id").isNotNull())
        .groupBy(*PAYMENT_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n"), F.min("arrival_seq").alias("first_seq"))
    )
    per_key = versions.groupBy("transaction_id").agg(
        F.sum("n").cast("bigint").alias("copies"),
        F.count(F.lit(1)).alias("versions"),
        F.min("first_seq").alias("first_seq"),
    )
    return per_key.where(F.col("copies") > 1).withColumn("conflicting", F.col("versions") > 1)


def arrival_lag(feed: DataFrame, late_after_seconds: int = 300) -> DataFrame:
    """Per pay date: events, events later than the limit and the largest lag."""
    lag = (F.timestamp_diff("MICROSECOND", F.col("timestamp"), F.col("received_at")) / F.lit(1_000_000)).cast(
        "double"
    )
    return (
        feed.where(F.col("timestamp").isNotNull())
        .withColumn("lag", lag)
        .groupBy(pay_date().alias("pay_date"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(F.col("lag") > F.lit(late_after_seconds)).alias("late_events"),
            F.max("lag").alias("max_lag_seconds"),
        )
    )


def approx_distinct_payers(accepted: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct paying users per day (HyperLogLog++)."""
    return (
        accepted.where(F.col("timestamp").isNotNull())
        .groupBy(pay_date().alias("pay_date"))
        .agg(F.approx_count_distinct("user_id", rsd).cast("bigint").alias("payers"))
    )


def heavy_payers(accepted: DataFrame, share: float = 0.01) -> DataFrame:
    """Users making at least `share` of a day's accepted payments (with a
    non-null timestamp and user), with their exact payment counts."""
    known = accepted.where(F.col("timestamp").isNotNull() & F.col("user_id").isNotNull())
    payers = known.groupBy(pay_date().alias("pay_date"), "user_id").agg(F.count(F.lit(1)).alias("payments"))
    days = payers.groupBy("pay_date").agg(F.sum("payments").alias("of_day"))  # one row per date
    return payers.join(F.broadcast(days), "pay_date").where(F.col("payments") >= share * F.col("of_day")).drop("of_day")


def payer_daily_totals(accepted: DataFrame) -> DataFrame:
    """Per (user, pay date, currency): payments and amount total."""
    return accepted.groupBy("user_id", pay_date().alias("pay_date"), "currency").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("amount").cast(TOTAL_TYPE).alias("amount_total"),
    )
