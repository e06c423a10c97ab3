"""The debit-card mart jobs: one day, a backfill, the legacy amount mode and
the whole daily load with lake, run log, warehouse and monitoring."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from debitflow.config import new_run_dir
from debitflow.functions.columns import date_range
from debitflow.operators import mart as M
from debitflow.operators.monitoring import monitoring_summary
from debitflow.sinks import lake, warehouse
from debitflow.sinks.paths import is_complete
from debitflow.sinks.versions import has_version
from debitflow.sources.extracts import read_daily_extracts, scan_daily_csv
from debitflow.sources.tables import read_table

# The published schedule: the daily run for 2024-07-15 and the July backfill.
DAY = dt.date(2024, 7, 15)
START = dt.date(2024, 7, 1)
END = dt.date(2024, 7, 30)
DATAMART_NAME = "debit_cards"


def history_extracts(
    spark: SparkSession, data_dir: str, start: dt.date = START, end: dt.date = END
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three extracts restricted to load dates in [start, end], any file."""
    return tuple(
        M.for_load_dates(read_table(spark, data_dir, name), start, end)
        for name in ("card_orders", "card_statuses", "card_transactions")
    )


def backfill_rows(
    spark: SparkSession,
    data_dir: str,
    start: dt.date = START,
    end: dt.date = END,
    legacy_amounts: bool = False,
) -> DataFrame:
    """Mart rows of every load date in the range, from the full history."""
    return M.build_mart(*history_extracts(spark, data_dir, start, end), legacy_amounts=legacy_amounts)


def daily_rows(spark: SparkSession, data_dir: str, day: dt.date = DAY) -> DataFrame:
    """Mart rows of one day from that day's three extract files."""
    return M.build_mart(*read_daily_extracts(spark, data_dir, day))


def landing_rows(spark: SparkSession, folder: str, day: dt.date = DAY) -> DataFrame:
    """Mart rows of one day read straight from the landing folder's
    cards_<day>.csv, cards_status_<day>.csv and transactions_<day>.csv
    (a missing file fails the read)."""
    extracts = [
        M.for_file_day(scan_daily_csv(spark, folder, table, day), day)
        for table in ("card_orders", "card_statuses", "card_transactions")
    ]
    return M.build_mart(*extracts)


def card_mart_daily(
    spark: SparkSession,
    data_dir: str,
    day: dt.date = DAY,
    now: dt.datetime | None = None,
    run_dir: str | None = None,
    lake_format: str = "parquet",
) -> DataFrame:
    """Build one day's mart, replace its lake partition and log the run.

    Reads the day's three extracts (a missing one fails the job), writes the
    rows as partition_date=day (a rerun replaces it), appends one run-log row
    with the rows written, and returns the partition as read back.
    """
    run_dir = run_dir or new_run_dir(spark, "card-mart-daily")
    now = now or dt.datetime.now().replace(microsecond=0)
    rows = daily_rows(spark, data_dir, day)
    counts = lake.write_lake(rows, f"{run_dir}/lake/debit_cards", [day], fmt=lake_format)
    lake.append_run_log(spark, f"{run_dir}/monitoring/logs_datamart", DATAMART_NAME, counts, now)
    return lake.read_lake(spark, f"{run_dir}/lake/debit_cards", [day], fmt=lake_format)


def card_mart_backfill(
    spark: SparkSession,
    data_dir: str,
    start: dt.date = START,
    end: dt.date = END,
    run_dir: str | None = None,
    lake_format: str = "parquet",
) -> DataFrame:
    """Rebuild the mart for every date of a range in one plan.

    Every date is its own lake partition; dates with no rows leave no stale
    partition behind. Returns the range as read back from the lake.
    """
    run_dir = run_dir or new_run_dir(spark, "card-mart-backfill")
    dates = date_range(start, end)
    rows = backfill_rows(spark, data_dir, start, end)
    lake.write_lake(rows, f"{run_dir}/lake/debit_cards", dates, fmt=lake_format)
    return lake.read_lake(spark, f"{run_dir}/lake/debit_cards", dates, fmt=lake_format)


def card_mart_legacy_amounts(
    spark: SparkSession, data_dir: str, start: dt.date = START, end: dt.date = END
) -> DataFrame:
    """The backfill with the original text-amount behaviour, for comparison
    with results published before amounts were parsed as decimals."""
    return backfill_rows(spark, data_dir, start, end, legacy_amounts=True)


def card_mart_daily_load(
    spark: SparkSession,
    data_dir: str,
    day: dt.date = DAY,
    now: dt.datetime = dt.datetime(2024, 7, 15, 12, 0, 0),
    run_dir: str | None = None,
) -> DataFrame:
    """The whole daily job; returns the warehouse mart table afterwards.

    1. build the day's mart from its extract files;
    2. replace the lake partition and append the run-log row;
    3. read the partition back with its declared schema;
    4. create the warehouse table if absent and publish the day unless the
       warehouse already holds that load date (published dates are never
       corrected by the daily job);
    5. rebuild the monitoring summary from the run log.

    Every step is idempotent, so the job can simply be rerun after a failure.
    The warehouse starts as a copy of the published mart and the run log as a
    copy of the existing log, both placed in this run's folder.
    """
    run_dir = run_dir or new_run_dir(spark, "card-mart-daily-load")
    wh_path = f"{run_dir}/warehouse/datamart/debit_cards"
    log_path = f"{run_dir}/monitoring/logs_datamart"
    # Each copy counts only once it is complete; an interrupted one is made anew.
    if not has_version(spark, wh_path):
        warehouse.clone_table(read_table(spark, data_dir, "debit_cards_published"), wh_path)
    if not is_complete(spark, log_path):
        lake.seed_run_log(read_table(spark, data_dir, "mart_load_log"), log_path)
    daily_load(spark, data_dir, day, now, run_dir)
    return warehouse.read_table(spark, wh_path)


def daily_load(
    spark: SparkSession, data_dir: str, day: dt.date, now: dt.datetime, run_dir: str
) -> None:
    """Steps 1-5 of the daily job against the folders of `run_dir`."""
    lake_root = f"{run_dir}/lake/debit_cards"
    log_path = f"{run_dir}/monitoring/logs_datamart"
    wh_path = f"{run_dir}/warehouse/datamart/debit_cards"
    rows = daily_rows(spark, data_dir, day)
    counts = lake.write_lake(rows, lake_root, [day])
    lake.append_run_log(spark, log_path, DATAMART_NAME, counts, now, once=True)
    published = lake.read_lake(spark, lake_root, [day])
    warehouse.publish_incremental(spark, published, wh_path)
    summary = monitoring_summary(lake.read_run_log(spark, log_path))
    warehouse.replace_table(
        summary,
        f"{run_dir}/warehouse/monitoring/logs_datamart",
        partition_by=["datamart_name"],
        sort_by=["created_at"],
    )


def join_audit(spark: SparkSession, data_dir: str, day: dt.date = DAY) -> DataFrame:
    """One-row audit of the day's enriched join: total rows, distinct cards
    (NULL counted as one), matched rows and rows with no amount."""
    return M.audit_join(M.enriched_join(*read_daily_extracts(spark, data_dir, day)))


def mart_card_multiplicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load date of the backfill: rows, distinct cards, cards with several rows."""
    per_card = backfill_rows(spark, data_dir).groupBy("load_date", "card_num").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_card.groupBy("load_date").agg(
        F.sum("n").cast("bigint").alias("mart_rows"),
        F.count(F.lit(1)).alias("distinct_cards"),
        F.count_if(F.col("n") > 1).alias("multi_row_cards"),
    )


# Reference SQL (DuckDB dialect, tables registered as views under their own
# names) stating the mart's definition directly: first transactions by a
# minimum and a join back, then the distinct grain. `{where}` selects the
# extract rows; `{level}` is the high-value rule.
AMOUNT_SQL = (
    "CASE WHEN regexp_matches(trim({c}), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') "
    "THEN TRY_CAST(trim({c}) AS DECIMAL(38,10)) END"
)
EXACT_LEVEL_SQL = "coalesce(amount_value > 300, false)"
LEGACY_LEVEL_SQL = (
    "coalesce(regexp_matches(trim(amount_text), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') "
    "AND NOT starts_with(trim(amount_text), '-') "
    "AND TRY_CAST(nullif(regexp_extract(trim(amount_text), '^[+-]?([0-9]*)', 1), '') AS DOUBLE) > 300, false)"
)
MART_GRAIN_SQL = """
WITH o AS (SELECT * FROM card_orders WHERE {where}),
s AS (SELECT * FROM card_statuses WHERE {where}),
t AS (SELECT * FROM card_transactions
      WHERE {where} AND card_num IS NOT NULL AND transaction_datetime IS NOT NULL),
m AS (SELECT load_date, card_num, min(transaction_datetime) AS ft FROM t GROUP BY load_date, card_num),
firsts AS (
  SELECT t.load_date, t.card_num,
         max(""" + AMOUNT_SQL.format(c="t.amount") + """) AS amount_value,
         max(t.amount) AS amount_text
  FROM t JOIN m ON t.load_date = m.load_date AND t.card_num = m.card_num
               AND t.transaction_datetime = m.ft
  GROUP BY t.load_date, t.card_num)
SELECT DISTINCT f.load_date, f.card_num, s.status, o.card_order_dt, o.url, o.cookie,
       f.amount_value, f.amount_text
FROM firsts f
JOIN s ON s.load_date = f.load_date AND s.card_num = f.card_num
JOIN o ON o.load_date = s.load_date AND o.card_num_md5 = s.card_num_md5
"""
MART_SQL = (
    "SELECT card_order_dt, card_num, cookie, url, {level} AS transaction_level, "
    "coalesce(status = 'выдана', false) AS status_flag, load_date FROM ("
    + MART_GRAIN_SQL
    + ") g"
)
DAILY_WHERE_SQL = "file_date = DATE '2024-07-15' AND load_date = DATE '2024-07-15'"
RANGE_WHERE_SQL = "load_date BETWEEN DATE '2024-07-01' AND DATE '2024-07-30'"

CARD_MART_DAILY_SQL = MART_SQL.format(where=DAILY_WHERE_SQL, level=EXACT_LEVEL_SQL)
CARD_MART_BACKFILL_SQL = MART_SQL.format(where=RANGE_WHERE_SQL, level=EXACT_LEVEL_SQL)
CARD_MART_LEGACY_SQL = MART_SQL.format(where=RANGE_WHERE_SQL, level=LEGACY_LEVEL_SQL)

JOIN_AUDIT_SQL = ("""
WITH o AS (SELECT * FROM card_orders WHERE {where}),
s AS (SELECT * FROM card_statuses WHERE {where}),
t AS (SELECT *, """ + AMOUNT_SQL.format(c="amount") + """ AS amount_value FROM card_transactions
      WHERE {where} AND card_num IS NOT NULL AND transaction_datetime IS NOT NULL),
m AS (SELECT load_date, card_num, min(transaction_datetime) AS ft FROM t GROUP BY load_date, card_num),
first_rows AS (SELECT t.* FROM t JOIN m ON t.load_date = m.load_date AND t.card_num = m.card_num
                                       AND t.transaction_datetime = m.ft),
act AS (SELECT f.load_date, f.card_num, s.card_num_md5, f.amount_value
        FROM first_rows f JOIN s ON s.load_date = f.load_date AND s.card_num = f.card_num),
j AS (SELECT act.card_num, act.amount_value FROM act
      RIGHT JOIN o ON o.load_date = act.load_date AND o.card_num_md5 = act.card_num_md5)
SELECT count(*) AS total_rows,
       count(DISTINCT card_num) + max(CASE WHEN card_num IS NULL THEN 1 ELSE 0 END) AS distinct_cards,
       count(card_num) AS matched_rows,
       count(*) FILTER (WHERE amount_value IS NULL) AS no_amount_rows
FROM j
""").format(where=DAILY_WHERE_SQL)

MART_CARD_MULTIPLICITY_SQL = """
SELECT load_date, sum(n) AS mart_rows, count(*) AS distinct_cards,
       count(*) FILTER (WHERE n > 1) AS multi_row_cards
FROM (SELECT load_date, card_num, count(*) AS n FROM (""" + CARD_MART_BACKFILL_SQL + """) b
      GROUP BY load_date, card_num) c
GROUP BY load_date
"""
