"""Declared schemas of every table the jobs read or write.

Inputs are always read with these schemas, never inferred, so a card number
keeps its leading zeros and a missing column fails the read instead of
silently turning into NULL.
"""

from __future__ import annotations

from pyspark.sql import types as T

NTZ = T.TimestampNTZType()

CARD_ORDERS = T.StructType(
    [
        T.StructField("card_num_md5", T.StringType()),
        T.StructField("card_order_dt", NTZ),
        T.StructField("url", T.StringType()),
        T.StructField("cookie", T.StringType()),
        T.StructField("load_date", T.DateType()),
        T.StructField("file_date", T.DateType()),
    ]
)

CARD_STATUSES = T.StructType(
    [
        T.StructField("status", T.StringType()),
        T.StructField("datetime", NTZ),
        T.StructField("card_num", T.StringType()),
        T.StructField("card_num_md5", T.StringType()),
        T.StructField("load_date", T.DateType()),
        T.StructField("file_date", T.DateType()),
    ]
)

CARD_TRANSACTIONS = T.StructType(
    [
        T.StructField("card_num", T.StringType()),
        T.StructField("amount", T.StringType()),
        T.StructField("transaction_datetime", NTZ),
        T.StructField("load_date", T.DateType()),
        T.StructField("file_date", T.DateType()),
    ]
)

PAYMENT_COLUMNS = [
    "transaction_id",
    "user_id",
    "timestamp",
    "amount",
    "currency",
    "city",
    "country",
    "merchant_name",
    "payment_method",
    "ip_address",
    "voucher_code",
    "affiliateid",
]

PAYMENT = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("timestamp", NTZ),
        T.StructField("amount", T.DecimalType(18, 2)),
        T.StructField("currency", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("merchant_name", T.StringType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("ip_address", T.StringType()),
        T.StructField("voucher_code", T.StringType()),
        T.StructField("affiliateid", T.StringType()),
    ]
)

PAYMENT_FEED = T.StructType(
    PAYMENT.fields
    + [
        T.StructField("received_at", NTZ),
        T.StructField("arrival_seq", T.LongType()),
    ]
)

PAYMENT_CHANGES = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("part_no", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("arrived_at", NTZ),
    ]
)

API_RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("fetched_at", NTZ),
        T.StructField("source_url", T.StringType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

RUN_LOG = T.StructType(
    [
        T.StructField("datamart_name", T.StringType()),
        T.StructField("load_date", T.DateType()),
        T.StructField("total_rows", T.LongType()),
        T.StructField("created_at", NTZ),
    ]
)

NAME_SERIES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("dt", T.DateType()),
    ]
)

MART = T.StructType(
    [
        T.StructField("card_order_dt", NTZ),
        T.StructField("card_num", T.StringType()),
        T.StructField("cookie", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("transaction_level", T.BooleanType()),
        T.StructField("status_flag", T.BooleanType()),
        T.StructField("load_date", T.DateType()),
    ]
)
MART_COLUMNS = [f.name for f in MART.fields]

LANDING_FILES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("modified_at", NTZ),
    ]
)

TABLES = {
    "card_orders": CARD_ORDERS,
    "card_statuses": CARD_STATUSES,
    "card_transactions": CARD_TRANSACTIONS,
    "payment_feed": PAYMENT_FEED,
    "payment_changes": PAYMENT_CHANGES,
    "payment_feed_changes": PAYMENT_CHANGES,
    "api_responses": API_RESPONSES,
    "mart_load_log": RUN_LOG,
    "name_series": NAME_SERIES,
    "debit_cards_published": MART,
    "landing_files": LANDING_FILES,
}
