"""Reproducible, related test extracts and payment events of any size.

Cards, statuses and transactions keep the shape and relations of the daily
extracts: statuses bridge card hashes to numbers, about half of them issue
one of the day's cards (drawn with replacement), the rest carry fresh numbers
that match no application; each issued status gets one to five
transactions a few minutes apart sharing one amount. All times lie before
the load date's midnight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from debitflow.functions.columns import ISSUED, NOT_ISSUED, midnight
from debitflow.functions.draws import choice, digits, draw, uniform_amount, uniform_int, uuid_text

SECONDS_PER_DAY = 86_400
# Rows that one task generates at a time.
BLOCK_ROWS = 10_000


def _at(day: F.Column, days_back: F.Column, second: F.Column) -> F.Column:
    """Midnight of `day` minus `days_back` days, plus `second` seconds."""
    return F.timestamp_add("SECOND", second - days_back * F.lit(SECONDS_PER_DAY), midnight(day))


def _numbered_rows(days: DataFrame, name: str) -> DataFrame:
    """A row for each of a day's `rows`, numbered from 1 and spread over all tasks.

    Days are cut into blocks first, so one very large day is neither built in
    one task nor held as one array.
    """
    last_block = F.expr(f"(rows - 1) div {BLOCK_ROWS}")
    blocks = days.where("rows > 0").withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), last_block)))
    first = F.col("block") * BLOCK_ROWS + 1
    numbers = F.sequence(first, F.least(F.col("rows").cast("long"), first + BLOCK_ROWS - 1))
    # A stated number of partitions: adaptive execution would join these few, still small rows.
    tasks = int(days.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return blocks.repartition(tasks, "load_date", "block").select("load_date", "rows", F.explode(numbers).alias(name))


def generate_cards(days: DataFrame, seed: int) -> DataFrame:
    """Applications for each (load_date, rows) of `days`.

    Columns: card_num (kept for the status step), card_num_md5,
    card_order_dt (1-30 days before the load date), url (page 1-10),
    cookie (session_100000-999999), load_date, file_date, and the row's
    index `i` within its day.
    """
    rows = _numbered_rows(days, "i")
    ids = [F.col("load_date"), F.col("i")]
    card_num = digits(seed, "card_num", ids)
    return rows.select(
        "i",
        card_num.alias("card_num"),
        F.md5(card_num).alias("card_num_md5"),
        _at(
            F.col("load_date"),
            uniform_int(seed, "order_days", ids, 1, 30),
            uniform_int(seed, "order_second", ids, 0, SECONDS_PER_DAY - 1),
        ).alias("card_order_dt"),
        F.concat(F.lit("http://example.com/page"), uniform_int(seed, "page", ids, 1, 10).cast("string")).alias("url"),
        F.concat(F.lit("session_"), uniform_int(seed, "cookie", ids, 100000, 999999).cast("string")).alias("cookie"),
        "load_date",
        F.col("load_date").alias("file_date"),
    )


def generate_statuses(cards: DataFrame, days: DataFrame, seed: int) -> DataFrame:
    """One status per row index of each day: issued ones take a card of the
    day drawn with replacement; the others get a fresh number."""
    rows = _numbered_rows(days, "j")
    ids = [F.col("load_date"), F.col("j")]
    picks = rows.select(
        "load_date",
        "j",
        (uniform_int(seed, "issued", ids, 0, 1) == 0).alias("issued"),
        # A card of the same day, drawn with replacement.
        (F.lit(1) + F.pmod(draw(seed, "parent", ids), F.col("rows"))).alias("parent"),
    )
    parents = cards.select("load_date", F.col("i").alias("parent"), F.col("card_num").alias("parent_num"))
    # The cards grow from a few counts per day, so Spark takes them for small; they must not be broadcast.
    joined = picks.join(parents.hint("merge"), ["load_date", "parent"], "left")
    fresh = digits(seed, "fresh_num", ids)
    card_num = F.when(F.col("issued"), F.col("parent_num")).otherwise(fresh)
    return joined.select(
        F.when(F.col("issued"), F.lit(ISSUED)).otherwise(F.lit(NOT_ISSUED)).alias("status"),
        _at(
            F.col("load_date"),
            uniform_int(seed, "status_days", ids, 1, 10),
            uniform_int(seed, "status_second", ids, 0, SECONDS_PER_DAY - 1),
        ).alias("datetime"),
        card_num.alias("card_num"),
        F.md5(card_num).alias("card_num_md5"),
        "load_date",
        F.col("load_date").alias("file_date"),
        "j",
    )


def generate_transactions(statuses: DataFrame, seed: int) -> DataFrame:
    """One to five transactions per issued status, 1-30 minutes after it,
    sharing one amount of 1.00-500.00; none after the load date's midnight."""
    issued = statuses.where(F.col("status") == F.lit(ISSUED))
    sid = [F.col("load_date"), F.col("j")]
    per = issued.select(
        "card_num",
        "datetime",
        "load_date",
        "j",
        uniform_amount(seed, "amount", sid, 1.0, 500.0).alias("amount"),
        F.explode(F.sequence(F.lit(1), uniform_int(seed, "count", sid, 1, 5).cast("int"))).alias("k"),
    )
    ids = [F.col("load_date"), F.col("j"), F.col("k")]
    trx = per.select(
        "card_num",
        F.col("amount").cast("string").alias("amount"),
        F.timestamp_add("MINUTE", uniform_int(seed, "minutes", ids, 1, 30), F.col("datetime")).alias(
            "transaction_datetime"
        ),
        "load_date",
        F.col("load_date").alias("file_date"),
    )
    return trx.where(F.col("transaction_datetime") <= midnight("load_date"))


# Small word lists of our own for generated payment events.
CITIES = ["Ardwin", "Brevik", "Dovrik", "Lunegard", "Ostvale", "Pellacor", "Sarnek", "Valmora"]
COUNTRIES = ["Arvenia", "Belmark", "Estral", "Halvany"]
MERCHANTS = ["Blue Market", "Harbor Books", "Iron Electronics", "North Pharmacy", "Quick Logistics", "Silver Cafe"]
METHODS = ["credit_card", "debit_card", "online_transfer"]
CURRENCIES = ["USD", "GBP"]


def generate_payments(ids: DataFrame, seed: int, start: str = "2024-07-01 00:00:00", days: int = 30) -> DataFrame:
    """One payment event per `id` of `ids`, in the feed's shape.

    Amounts 10.00-1000.00, two currencies, three methods, a voucher on one
    event in three (else empty text), arrival a few seconds to two minutes
    after the payment time; arrival_seq is the id.
    """
    i = [F.col("id")]
    ts = F.timestamp_add(
        "SECOND", uniform_int(seed, "second", i, 0, days * SECONDS_PER_DAY - 1), F.lit(start).cast(T.TimestampNTZType())
    ).alias("timestamp")
    return ids.select(
        uuid_text(seed, "transaction_id", i).alias("transaction_id"),
        F.concat(F.lit("user_"), F.lpad(uniform_int(seed, "user", i, 0, 9999).cast("string"), 4, "0")).alias("user_id"),
        ts,
        uniform_amount(seed, "amount", i, 10.0, 1000.0).alias("amount"),
        choice(seed, "currency", i, CURRENCIES).alias("currency"),
        choice(seed, "city", i, CITIES).alias("city"),
        choice(seed, "country", i, COUNTRIES).alias("country"),
        choice(seed, "merchant", i, MERCHANTS).alias("merchant_name"),
        choice(seed, "method", i, METHODS).alias("payment_method"),
        F.concat_ws(
            ".",
            F.lit("10"),
            uniform_int(seed, "ip2", i, 0, 255).cast("string"),
            uniform_int(seed, "ip3", i, 0, 255).cast("string"),
            uniform_int(seed, "ip4", i, 1, 254).cast("string"),
        ).alias("ip_address"),
        F.when(uniform_int(seed, "voucher", i, 0, 2) == 0, F.lit("DISCOUNT10")).otherwise(F.lit("")).alias("voucher_code"),
        uuid_text(seed, "affiliate", i).alias("affiliateid"),
        F.timestamp_add("SECOND", uniform_int(seed, "lag", i, 1, 120), F.col("timestamp")).alias("received_at"),
        F.col("id").cast("long").alias("arrival_seq"),
    )
