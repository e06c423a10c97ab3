"""Payment feed jobs: the keyed load, its rejects and reports over accepted
payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from debitflow.config import new_run_dir
from debitflow.operators import payments as P
from debitflow.operators import sessions
from debitflow.schemas import PAYMENT_COLUMNS
from debitflow.sinks import keyed
from debitflow.sources.tables import read_table


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "payment_feed")


def accepted(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Payments that a load of the whole feed into an empty table accepts, with these columns or all."""
    return P.accepted_payments(feed(spark, data_dir), columns or PAYMENT_COLUMNS)


def _load(spark: SparkSession, data_dir: str, run_dir: str | None) -> str:
    run_dir = run_dir or new_run_dir(spark, "payment-load")
    keyed.insert_unique(
        spark, feed(spark, data_dir), f"{run_dir}/stage/transactions", f"{run_dir}/stage/rejects", batch_id=0
    )
    return run_dir


def payment_ingest_batch(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Load the feed into the keyed payments table; returns the table."""
    run_dir = _load(spark, data_dir, run_dir)
    return keyed.read_keyed(spark, f"{run_dir}/stage/transactions")


def payment_rejects(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Load the feed; returns every refused row with its reason."""
    run_dir = _load(spark, data_dir, run_dir)
    return keyed.read_rejects(spark, f"{run_dir}/stage/rejects")


def payment_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily payments, amount and voucher use per currency."""
    return P.daily_totals(accepted(spark, data_dir, "timestamp", "currency", "amount", "voucher_code"))


def voucher_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of payments with a voucher per payment method."""
    return P.voucher_usage(accepted(spark, data_dir, "payment_method", "voucher_code"))


def top_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten merchants with the largest amount in each currency."""
    return P.top_merchants(accepted(spark, data_dir, "currency", "merchant_name", "amount"))


def payment_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction ids delivered more than once: replays or conflicting versions."""
    return P.key_conflicts(feed(spark, data_dir))


def payment_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily arrival delay of payment events."""
    return P.arrival_lag(feed(spark, data_dir))


def approx_distinct_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct paying users per day."""
    return P.approx_distinct_payers(accepted(spark, data_dir, "timestamp", "user_id"))


def approx_heavy_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users making at least one percent of a day's payments."""
    return P.heavy_payers(accepted(spark, data_dir, "timestamp", "user_id"))


def payer_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, day and currency: payments and amount, for user histories."""
    return P.payer_daily_totals(accepted(spark, data_dir, "user_id", "timestamp", "currency", "amount"))


def payer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's payments grouped into sessions without a long pause, to spot
    bursts from many countries or addresses on one account."""
    return sessions.payer_sessions(accepted(spark, data_dir, "user_id", "timestamp", "country", "ip_address"))


# Reference SQL (DuckDB dialect) for the load and the reports.
ACCEPTED_SQL = """
SELECT transaction_id, user_id, timestamp, amount, currency, city, country, merchant_name,
       payment_method, ip_address, voucher_code, affiliateid
FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY arrival_seq) AS rn
      FROM payment_feed
      WHERE transaction_id IS NOT NULL
        AND coalesce(greatest(length(transaction_id), length(user_id), length(currency), length(city),
                              length(country), length(merchant_name), length(payment_method),
                              length(ip_address), length(voucher_code), length(affiliateid)), 0) <= 255) v
WHERE rn = 1
"""
PAYMENT_INGEST_BATCH_SQL = ACCEPTED_SQL

PAYMENT_REJECTS_SQL = f"""
SELECT arrival_seq, transaction_id,
       CASE WHEN transaction_id IS NULL THEN 'null_key'
            WHEN coalesce(greatest(length(transaction_id), length(user_id), length(currency), length(city),
                              length(country), length(merchant_name), length(payment_method),
                              length(ip_address), length(voucher_code), length(affiliateid)), 0) > 255
              THEN 'too_long'
            ELSE 'duplicate_key' END AS reason
FROM payment_feed
WHERE arrival_seq NOT IN (
  SELECT arrival_seq FROM (
    SELECT arrival_seq, row_number() OVER (PARTITION BY transaction_id ORDER BY arrival_seq) AS rn
    FROM payment_feed
    WHERE transaction_id IS NOT NULL
      AND coalesce(greatest(length(transaction_id), length(user_id), length(currency), length(city),
                            length(country), length(merchant_name), length(payment_method),
                            length(ip_address), length(voucher_code), length(affiliateid)), 0) <= 255) v
  WHERE rn = 1)
"""

PAYMENT_DAILY_TOTALS_SQL = f"""
SELECT CAST(timestamp AS DATE) AS pay_date, currency, count(*) AS payments,
       CAST(sum(amount) AS DECIMAL(28,2)) AS amount_total,
       count(*) FILTER (WHERE voucher_code = 'DISCOUNT10') AS voucher_payments
FROM ({ACCEPTED_SQL}) a GROUP BY 1, 2
"""

VOUCHER_USAGE_SQL = f"""
SELECT payment_method, count(*) AS payments,
       count(*) FILTER (WHERE voucher_code = 'DISCOUNT10') AS voucher_payments,
       count(*) FILTER (WHERE voucher_code = 'DISCOUNT10') / count(*) AS voucher_share
FROM ({ACCEPTED_SQL}) a GROUP BY 1
"""

TOP_MERCHANTS_SQL = f"""
SELECT currency, CAST(row_number() OVER (PARTITION BY currency ORDER BY amount_total DESC, merchant_name) AS INTEGER) AS rank,
       merchant_name, amount_total, payments
FROM (SELECT currency, merchant_name, CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS amount_total,
             count(*) AS payments
      FROM ({ACCEPTED_SQL}) a
      WHERE currency IS NOT NULL AND merchant_name IS NOT NULL GROUP BY 1, 2) m
QUALIFY rank <= 10
"""

PAYMENT_KEY_CONFLICTS_SQL = """
SELECT transaction_id, count(*) AS copies,
       count(DISTINCT (user_id, timestamp, amount, currency, city, country, merchant_name,
                       payment_method, ip_address, voucher_code, affiliateid)) AS versions,
       min(arrival_seq) AS first_seq,
       count(DISTINCT (user_id, timestamp, amount, currency, city, country, merchant_name,
                       payment_method, ip_address, voucher_code, affiliateid)) > 1 AS conflicting
FROM payment_feed WHERE transaction_id IS NOT NULL
GROUP BY transaction_id HAVING count(*) > 1
"""

PAYMENT_ARRIVAL_LAG_SQL = """
SELECT CAST(timestamp AS DATE) AS pay_date, count(*) AS events,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(timestamp) > 300000000) AS late_events,
       max((epoch_us(received_at) - epoch_us(timestamp)) / 1000000.0) AS max_lag_seconds
FROM payment_feed WHERE timestamp IS NOT NULL GROUP BY 1
"""

PAYER_DAILY_TOTALS_SQL = f"""
SELECT user_id, CAST(timestamp AS DATE) AS pay_date, currency, count(*) AS payments,
       CAST(sum(amount) AS DECIMAL(28,2)) AS amount_total
FROM ({ACCEPTED_SQL}) a GROUP BY 1, 2, 3
"""

APPROX_HEAVY_PAYERS_EXACT_SQL = f"""
WITH a AS (SELECT CAST(timestamp AS DATE) AS pay_date, user_id FROM ({ACCEPTED_SQL}) x
           WHERE timestamp IS NOT NULL AND user_id IS NOT NULL),
u AS (SELECT pay_date, user_id, count(*) AS payments FROM a GROUP BY 1, 2),
d AS (SELECT pay_date, count(*) AS n FROM a GROUP BY 1)
SELECT u.pay_date, u.user_id, u.payments FROM u JOIN d USING (pay_date) WHERE u.payments >= 0.01 * d.n
"""

PAYER_SESSIONS_SQL = f"""
WITH known AS (SELECT * FROM ({ACCEPTED_SQL}) a WHERE user_id IS NOT NULL AND timestamp IS NOT NULL),
marked AS (
  SELECT *, CASE WHEN timestamp - lag(timestamp) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
  FROM known WINDOW w AS (PARTITION BY user_id ORDER BY timestamp)
),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY timestamp ROWS UNBOUNDED PRECEDING) AS session FROM marked)
SELECT user_id, min(timestamp) AS session_start, max(timestamp) AS session_end, count(*) AS payments,
       count(DISTINCT country) AS countries, count(DISTINCT ip_address) AS ip_addresses
FROM numbered GROUP BY user_id, session
"""
