"""The card register: what is known of each card, whatever day it was loaded on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from debitflow.operators import register
from debitflow.sources.tables import read_table


def card_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current record per card across all load dates.

    The mart joins extracts of one date only; here an application of Monday meets
    the status of Wednesday and the transactions of Friday.
    """
    return register.card_register(*(read_table(spark, data_dir, name) for name in ("card_orders", "card_statuses", "card_transactions")))


CARD_REGISTER_SQL = """
WITH seen AS (
  SELECT NULL AS card_num, lower(card_num_md5) AS hash, card_order_dt AS applied, NULL AS issued, NULL AS refused, NULL AS paid FROM card_orders
  UNION ALL
  SELECT card_num, CASE WHEN card_num IS NULL THEN lower(card_num_md5) ELSE md5(card_num) END, NULL,
         CASE WHEN status = 'выдана' THEN datetime END, CASE WHEN status = 'не выдана' THEN datetime END, NULL FROM card_statuses
  UNION ALL
  SELECT card_num, md5(card_num), NULL, NULL, NULL, transaction_datetime FROM card_transactions
)
SELECT hash AS card_num_md5, min(card_num) AS card_num, min(applied) AS applied_at, max(issued) AS last_issued_at,
       max(refused) AS last_not_issued_at, min(paid) AS first_transaction_at, max(paid) AS last_transaction_at
FROM seen WHERE card_num IS NOT NULL OR regexp_full_match(hash, '[0-9a-f]{32}') GROUP BY hash
"""
