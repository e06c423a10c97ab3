"""The debit-card mart.

For every application that has a status row and a transaction on the same
load date: was the card's first transaction above 300, and was the card
issued?

Plan shape (one pass over each extract, every key carries load_date so a
one-day run and a thirty-day backfill are the same plan):

1. First transactions come from an aggregate per (load_date, card_num),
   not from a window or a self-join: the minimum of (time, amount missing,
   negated amount) is the earliest time and, among rows tied at it, the
   largest amount. It combines map-side, so a card holding a large share
   of all transactions never lands whole in one task and only per-task
   partials are shuffled. The legacy text mode takes the greatest text at
   the earliest time in the same aggregation (see first_amounts); only the
   tie counts use a two-level form (per card and time, then per card).
2. Distinct statuses join on (load_date, card_num); the first transactions
   are already partitioned by that key, so this join shuffles statuses only.
3. Distinct applications join on (load_date, card_num_md5).
4. One row per distinct (card_num, status, card_order_dt, url, cookie) per
   date; status is then dropped, so rows differing only in status may repeat.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debitflow.functions.columns import (
    high_value_text,
    issued_flag,
    legacy_high_value,
    is_amount,
    parse_amount,
)
from debitflow.schemas import MART_COLUMNS

MART_GRAIN = ["load_date", "card_num", "status", "card_order_dt", "url", "cookie"]


def for_file_day(df: DataFrame, day: dt.date) -> DataFrame:
    """Rows of one daily extract file: file_date and load_date are both `day`."""
    return df.where((F.col("file_date") == F.lit(day)) & (F.col("load_date") == F.lit(day)))


def for_load_dates(df: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Rows whose load_date falls in [start, end], whatever file brought them."""
    return df.where(F.col("load_date").between(F.lit(start), F.lit(end)))


def first_transactions(trx: DataFrame, with_text: bool = False) -> DataFrame:
    """Per (load_date, card_num): earliest time, rows at it and their amounts.

    Returns load_date, card_num, first_datetime, first_rows (rows sharing the
    earliest time, repeats counted) and first_amount (largest parsed amount
    among them, NULL if none parses); with `with_text`, also
    first_amount_text (largest raw text by code point, NULL texts ignored).

    The second level picks the values at the earliest time with one
    `min_by` per fixed-width value, so both levels run as hash aggregates;
    only the raw-text value needs a sort-based aggregate, and only when asked.
    """
    aggs = [
        F.count(F.lit(1)).alias("rows"),
        F.max(parse_amount("amount")).alias("amount_value"),
    ]
    if with_text:
        aggs.append(F.max("amount").alias("amount_text"))
    per_time = (
        trx.where(
            F.col("card_num").isNotNull()
            & F.col("transaction_datetime").isNotNull()
            & F.col("load_date").isNotNull()
        )
        .groupBy("load_date", "card_num", "transaction_datetime")
        .agg(*aggs)
    )
    ts = F.col("transaction_datetime")
    firsts = [
        F.min(ts).alias("first_datetime"),
        F.min_by("rows", ts).alias("first_rows"),
        F.min_by("amount_value", ts).alias("first_amount"),
    ]
    if with_text:
        firsts.append(F.min_by("amount_text", ts).alias("first_amount_text"))
    return per_time.groupBy("load_date", "card_num").agg(*firsts)


def _epoch() -> F.Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def first_amounts(trx: DataFrame, with_text: bool = False) -> DataFrame:
    """Per (load_date, card_num): the earliest time and whether the largest
    amount at it is of high value, in a single aggregation; with
    `with_text`, also the greatest raw amount text at it (NULL texts
    ignored).

    Time and flag are packed into one span: twice the time since the epoch, and a
    microsecond more if the amount is not of high value. Its minimum is the earliest
    time with, among rows tied at it, a high value preferred, and as it has a fixed
    width Spark keeps it in a hash table: nothing is sorted before the shuffle. For the
    text the largest (time before the epoch, text present, text) triple is taken, which
    orders by time ascending and text descending and needs a sort. Only per-task
    partial extremes per card are shuffled, never one row per transaction time.
    """
    ts = F.col("transaction_datetime")
    since_epoch = ts - _epoch()  # the same in every session time zone
    microsecond = F.lit(dt.timedelta(microseconds=1))
    mark = F.when(high_value_text("amount"), F.lit(dt.timedelta(0))).otherwise(microsecond)
    aggs = [F.min(since_epoch * 2 + mark).alias("packed")]
    if with_text:
        before_epoch = _epoch() - ts
        aggs.append(
            F.max(
                F.struct(
                    before_epoch.alias("b"), F.col("amount").isNotNull().alias("present"), F.col("amount").alias("text")
                )
            ).alias("x")
        )
    first = (
        trx.where(F.col("card_num").isNotNull() & ts.isNotNull() & F.col("load_date").isNotNull())
        .groupBy("load_date", "card_num")
        .agg(*aggs)
    )
    half = F.col("packed") / 2  # an odd microsecond is rounded away from zero
    cols = [
        "load_date",
        "card_num",
        (_epoch() + F.when(half * 2 > F.col("packed"), half - microsecond).otherwise(half)).alias("first_datetime"),
        (half * 2 == F.col("packed")).alias("first_high_value"),
    ]
    if with_text:
        cols.append(F.when(F.col("x.present"), F.col("x.text")).alias("first_amount_text"))
    return first.select(*cols)


def status_bridge(statuses: DataFrame) -> DataFrame:
    """Distinct (load_date, card_num, card_num_md5, status) usable for joins."""
    return (
        statuses.where(
            F.col("card_num").isNotNull()
            & F.col("card_num_md5").isNotNull()
            & F.col("load_date").isNotNull()
        )
        .select("load_date", "card_num", "card_num_md5", "status")
        .distinct()
    )


def distinct_applications(orders: DataFrame) -> DataFrame:
    """Distinct applications (repeated extract rows collapse; NULLs equal)."""
    return (
        orders.where(F.col("card_num_md5").isNotNull() & F.col("load_date").isNotNull())
        .select("load_date", "card_num_md5", "card_order_dt", "url", "cookie")
        .distinct()
    )


def mart_with_levels(
    orders: DataFrame, statuses: DataFrame, trx: DataFrame, with_legacy: bool = True
) -> DataFrame:
    """Mart rows carrying the exact and (with_legacy) the legacy high-value flag.

    Columns: the seven mart columns minus transaction_level, plus
    exact_level and legacy_level.
    """
    first = first_amounts(trx, with_text=with_legacy)
    joined = first.join(status_bridge(statuses), ["load_date", "card_num"]).join(
        distinct_applications(orders), ["load_date", "card_num_md5"]
    )
    rows = joined.dropDuplicates(MART_GRAIN)
    return rows.select(
        "card_order_dt",
        "card_num",
        "cookie",
        "url",
        F.col("first_high_value").alias("exact_level"),
        (legacy_high_value("first_amount_text") if with_legacy else F.lit(None).cast("boolean")).alias(
            "legacy_level"
        ),
        issued_flag("status").alias("status_flag"),
        "load_date",
    )


def build_mart(
    orders: DataFrame, statuses: DataFrame, trx: DataFrame, legacy_amounts: bool = False
) -> DataFrame:
    """The seven mart columns for every load date present in the inputs.

    `legacy_amounts=True` reproduces the original text-amount behaviour: the
    greatest amount text wins and only its truncated integer part is compared.
    """
    level = "legacy_level" if legacy_amounts else "exact_level"
    m = mart_with_levels(orders, statuses, trx, with_legacy=legacy_amounts)
    return m.withColumnRenamed(level, "transaction_level").select(*MART_COLUMNS)


def enriched_join(orders: DataFrame, statuses: DataFrame, trx: DataFrame) -> DataFrame:
    """The mart's join before any grouping, in weighted form, for audits.

    Logically: every first-transaction row (ties and repeats kept) joined to
    every status row of its card, then every application row kept, joined to
    each of those rows with its hash or once with NULLs. Identical transaction
    rows are carried as one row with a `weight` (how many join rows it
    stands for), so a card with a huge number of tied rows never has to be
    expanded or shuffled row by row. Columns: load_date, card_num,
    card_num_md5, status, has_amount, card_order_dt, url, cookie, weight.
    """
    per_amount = (
        trx.where(
            F.col("card_num").isNotNull()
            & F.col("transaction_datetime").isNotNull()
            & F.col("load_date").isNotNull()
        )
        .groupBy(
            "load_date",
            "card_num",
            "transaction_datetime",
            is_amount("amount").alias("has_amount"),
        )
        .agg(F.count(F.lit(1)).alias("trx_rows"))
    )
    earliest = per_amount.groupBy("load_date", "card_num").agg(
        F.min("transaction_datetime").alias("transaction_datetime")
    )
    first_rows = per_amount.join(earliest, ["load_date", "card_num", "transaction_datetime"])
    st = (
        statuses.where(
            F.col("card_num").isNotNull()
            & F.col("card_num_md5").isNotNull()
            & F.col("load_date").isNotNull()
        )
        .groupBy("load_date", "card_num", "card_num_md5", "status")
        .agg(F.count(F.lit(1)).alias("status_rows"))
    )
    activity = first_rows.join(st, ["load_date", "card_num"]).select(
        "load_date",
        "card_num",
        "card_num_md5",
        "status",
        "has_amount",
        (F.col("trx_rows") * F.col("status_rows")).alias("activity_rows"),
    )
    apps = (
        orders.where(F.col("load_date").isNotNull())
        .groupBy("load_date", "card_num_md5", "card_order_dt", "url", "cookie")
        .agg(F.count(F.lit(1)).alias("app_rows"))
    )
    joined = activity.join(apps, ["load_date", "card_num_md5"], "right")
    return joined.select(
        "load_date",
        "card_num",
        "card_num_md5",
        "status",
        "has_amount",
        "card_order_dt",
        "url",
        "cookie",
        (F.coalesce(F.col("activity_rows"), F.lit(1)) * F.col("app_rows")).alias("weight"),
    )


def audit_join(enriched: DataFrame) -> DataFrame:
    """One row: total rows, distinct cards (NULL counts as one value), matched
    rows and rows with no amount, from the weighted enriched join."""
    w = F.col("weight")
    return enriched.agg(
        F.coalesce(F.sum(w), F.lit(0)).cast("bigint").alias("total_rows"),
        (
            F.count_distinct("card_num")
            + F.coalesce(F.max(F.col("card_num").isNull().cast("int")), F.lit(0))
        )
        .cast("bigint")
        .alias("distinct_cards"),
        F.coalesce(F.sum(F.when(F.col("card_num").isNotNull(), w)), F.lit(0))
        .cast("bigint")
        .alias("matched_rows"),
        F.coalesce(F.sum(F.when(~F.coalesce("has_amount", F.lit(False)), w)), F.lit(0))
        .cast("bigint")
        .alias("no_amount_rows"),
    )
