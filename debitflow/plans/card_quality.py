"""Checks and analyses over the card extracts and the mart.

Transaction-level jobs read the full history of an extract (any file date)
and keep every key scoped to its load_date. Where a result is a count per
key, rows are pre-aggregated per key before any join, so a card holding a
large share of all transactions is reduced to one row early.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from debitflow.config import new_run_dir
from debitflow.functions.columns import (
    ISSUED,
    NOT_ISSUED,
    TOTAL_TYPE,
    is_card_number,
    is_md5_hex,
    midnight,
    is_amount,
    parse_amount,
    year_month,
)
from debitflow.operators import mart as M
from debitflow.operators.graph import bipartite_components
from debitflow.plans.card_mart import (
    AMOUNT_SQL,
    CARD_MART_BACKFILL_SQL,
    EXACT_LEVEL_SQL,
    LEGACY_LEVEL_SQL,
    MART_GRAIN_SQL,
    MART_SQL,
    RANGE_WHERE_SQL,
    END,
    START,
    backfill_rows,
    history_extracts,
)
from debitflow.sinks.checked import write_checked
from debitflow.sources.tables import read_table

# The card investigated by the lookup job.
LOOKUP_CARD = "9997120042000176"


def _known(df: DataFrame, *cols: str) -> DataFrame:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def card_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (load_date, card_num): transactions, those with a readable amount,
    the exact amount total and the first and last transaction time.

    A total that its column cannot hold, or that has an amount of more than 28 digits
    in it, is NULL; all other totals stay exact.
    """
    trx = _known(read_table(spark, data_dir, "card_transactions"), "card_num", "load_date")
    amount = parse_amount("amount")
    return trx.groupBy("load_date", "card_num").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(is_amount("amount")).alias("valued_transactions"),
        F.when(F.count_if(is_amount("amount") & amount.isNull()) == 0, F.try_sum(amount).try_cast(TOTAL_TYPE)).alias("amount_total"),
        F.min("transaction_datetime").alias("first_datetime"),
        F.max("transaction_datetime").alias("last_datetime"),
    )


def first_transaction_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card-dates whose earliest transaction time is shared by several rows."""
    first = M.first_transactions(read_table(spark, data_dir, "card_transactions"))
    return first.where(F.col("first_rows") > 1).select(
        "load_date", "card_num", "first_datetime", F.col("first_rows").alias("total_rows")
    )


def top_tied_cards(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k card-dates with the most rows at their first transaction time."""
    first = M.first_transactions(read_table(spark, data_dir, "card_transactions"))
    order = [F.col("total_rows").desc(), F.col("load_date").asc(), F.col("card_num").asc()]
    top = (
        first.select("load_date", "card_num", F.col("first_rows").alias("total_rows"))
        .orderBy(*order)
        .limit(k)
    )
    # The window ranks at most k rows that are already in one partition.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", "load_date", "card_num", "total_rows")


def card_history_lookup(spark: SparkSession, data_dir: str, card_num: str = LOOKUP_CARD) -> DataFrame:
    """Every transaction row of one card number, matched as exact text."""
    trx = read_table(spark, data_dir, "card_transactions")
    return trx.where(F.col("card_num") == F.lit(card_num))


def attach_first_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction with its card's first time on the same load date.

    The first times come from an aggregate combined map-side and are stored
    before the join back. Joined straight from the aggregate, all rows of a
    busy card would meet in one task; against a stored table, adaptive
    execution is free to broadcast the first times or to split that card.
    """
    trx = _known(
        read_table(spark, data_dir, "card_transactions"),
        "card_num",
        "transaction_datetime",
        "load_date",
    )
    path = new_run_dir(spark, "first-times")
    trx.groupBy("load_date", "card_num").agg(
        F.min("transaction_datetime").alias("first_datetime")
    ).write.parquet(path)
    return trx.join(spark.read.parquet(path), ["load_date", "card_num"]).select(
        "card_num",
        "amount",
        "transaction_datetime",
        "load_date",
        "file_date",
        "first_datetime",
        (F.col("transaction_datetime") == F.col("first_datetime")).alias("is_first"),
    )


def transaction_check(trx: DataFrame) -> DataFrame:
    """The first failing rule of each transaction row as `reason` (NULL if clean)."""
    ts = F.col("transaction_datetime")
    reason = (
        F.when(F.col("card_num").isNull(), "null_card_num")
        .when(~is_card_number("card_num"), "bad_card_num")
        .when(F.col("load_date").isNull(), "null_load_date")
        .when(ts.isNull(), "null_time")
        .when(~is_amount("amount"), "bad_amount")
        .when(ts > midnight("load_date"), "after_load_date")
    )
    return trx.withColumn("reason", reason)


def status_check(statuses: DataFrame) -> DataFrame:
    """The first failing rule of each status row as `reason` (NULL if clean)."""
    md5 = F.col("card_num_md5")
    status = F.col("status")
    reason = (
        F.when(F.col("card_num").isNull(), "null_card_num")
        .when(~is_card_number("card_num"), "bad_card_num")
        .when(md5.isNull() | (md5 != F.md5("card_num")), "hash_mismatch")
        .when(status.isNull() | ~status.isin(ISSUED, NOT_ISSUED), "bad_status")
        .when(F.col("load_date").isNull(), "null_load_date")
    )
    return statuses.withColumn("reason", reason)


def order_check(orders: DataFrame) -> DataFrame:
    """The first failing rule of each application row as `reason` (NULL if clean)."""
    md5 = F.col("card_num_md5")
    reason = (
        F.when(md5.isNull() | ~is_md5_hex(md5), "bad_hash")
        .when(F.col("load_date").isNull(), "null_load_date")
        .when(F.col("card_order_dt").isNull(), "null_order_time")
        .when(F.col("card_order_dt") > midnight("load_date"), "order_after_load")
    )
    return orders.withColumn("reason", reason)


def _validate(spark: SparkSession, data_dir: str, table: str, check, run_dir: str | None) -> DataFrame:
    run_dir = run_dir or new_run_dir(spark, f"validate-{table}")
    checked = check(read_table(spark, data_dir, table))
    return write_checked(checked, f"{run_dir}/{table}")


def validate_card_transactions(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Split the transaction extract into validated and quarantined rows;
    returns the quarantined rows with their reason."""
    return _validate(spark, data_dir, "card_transactions", transaction_check, run_dir)


def validate_card_statuses(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Split the status extract into validated and quarantined rows."""
    return _validate(spark, data_dir, "card_statuses", status_check, run_dir)


def validate_card_orders(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Split the application extract into validated and quarantined rows."""
    return _validate(spark, data_dir, "card_orders", order_check, run_dir)


def extract_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extract and load date: rows, rows failing validation and the
    failing share, from one pass over each extract (NULL dates group
    together)."""
    checks = {
        "card_orders": order_check,
        "card_statuses": status_check,
        "card_transactions": transaction_check,
    }
    parts = [
        check(read_table(spark, data_dir, name))
        .groupBy("load_date")
        .agg(F.count(F.lit(1)).alias("rows"), F.count("reason").alias("failed_rows"))
        .select(F.lit(name).alias("extract"), "load_date", "rows", "failed_rows")
        for name, check in checks.items()
    ]
    union = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return union.withColumn("failed_share", (F.col("failed_rows") / F.col("rows")).cast("double"))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that came in a later day's file than their load date, per extract."""
    parts = [
        _known(read_table(spark, data_dir, name), "load_date")
        .where(F.col("file_date") != F.col("load_date"))
        .select(F.lit(name).alias("extract"), "load_date", "file_date")
        for name in ("card_orders", "card_statuses", "card_transactions")
    ]
    late = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return late.groupBy("extract", "load_date", "file_date").agg(
        F.datediff("file_date", "load_date").alias("lag_days"),
        F.count(F.lit(1)).alias("late_rows"),
    ).select("extract", "load_date", "file_date", F.col("lag_days").cast("int"), "late_rows")


def issuance_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards reported both issued and not issued on one load date."""
    st = _known(read_table(spark, data_dir, "card_statuses"), "card_num", "load_date")
    counts = st.groupBy("load_date", "card_num").agg(
        F.count_if(F.col("status") == F.lit(ISSUED)).alias("issued_rows"),
        F.count_if(F.col("status") == F.lit(NOT_ISSUED)).alias("not_issued_rows"),
    )
    return counts.where((F.col("issued_rows") > 0) & (F.col("not_issued_rows") > 0))


def orphan_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load date, transactions whose card has no status row that day."""
    per_card = (
        _known(read_table(spark, data_dir, "card_transactions"), "card_num", "load_date")
        .groupBy("load_date", "card_num")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    with_status = (
        _known(read_table(spark, data_dir, "card_statuses"), "card_num", "load_date")
        .select("load_date", "card_num")
        .distinct()
    )
    orphans = per_card.join(with_status, ["load_date", "card_num"], "left_anti")
    return orphans.groupBy("load_date").agg(
        F.sum("n").cast("bigint").alias("orphan_rows"),
        F.count(F.lit(1)).alias("orphan_cards"),
    )


def applications_without_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load date: distinct applications, those with no status bridge and
    those bridged to cards without any transaction."""
    apps = _known(read_table(spark, data_dir, "card_orders"), "load_date").distinct()
    bridge = (
        _known(read_table(spark, data_dir, "card_statuses"), "card_num", "card_num_md5", "load_date")
        .select("load_date", "card_num_md5", "card_num")
        .distinct()
    )
    trx_cards = (
        _known(read_table(spark, data_dir, "card_transactions"), "card_num", "transaction_datetime", "load_date")
        .select("load_date", "card_num")
        .distinct()
    )
    bridged = bridge.select("load_date", "card_num_md5").distinct().withColumn("bridged", F.lit(True))
    active = (
        bridge.join(trx_cards, ["load_date", "card_num"], "left_semi")
        .select("load_date", "card_num_md5")
        .distinct()
        .withColumn("active", F.lit(True))
    )
    flagged = apps.join(bridged, ["load_date", "card_num_md5"], "left").join(
        active, ["load_date", "card_num_md5"], "left"
    )
    return flagged.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("applications"),
        F.count_if(F.col("bridged").isNull()).alias("no_bridge"),
        F.count_if(F.col("bridged").isNotNull() & F.col("active").isNull()).alias("no_transactions"),
    )


def amount_mode_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfilled mart rows whose high-value flag differs between exact
    decimal amounts and the original text-amount behaviour."""
    rows = M.mart_with_levels(*history_extracts(spark, data_dir))
    return rows.where(F.col("exact_level") != F.col("legacy_level")).select(
        "load_date", "card_num", "card_order_dt", "url", "cookie", "status_flag", "exact_level", "legacy_level"
    )


def card_funnel_daily(
    spark: SparkSession, data_dir: str, start: dt.date = START, end: dt.date = END
) -> DataFrame:
    """Daily funnel: applicants, cards with a status, issued cards,
    transacting cards, mart rows and high-value mart rows."""
    orders, statuses, trx = history_extracts(spark, data_dir, start, end)
    metrics = ["applicants", "status_cards", "issued_cards", "transacting_cards", "mart_rows", "high_value_rows"]

    def tagged(df: DataFrame, **values) -> DataFrame:
        return df.select(
            "load_date", *[(values[m] if m in values else F.lit(0)).cast("bigint").alias(m) for m in metrics]
        )

    applicants = orders.groupBy("load_date").agg(F.count_distinct("card_num_md5").alias("v"))
    status_cards = statuses.groupBy("load_date").agg(
        F.count_distinct("card_num").alias("s"),
        F.count_distinct(F.when(F.col("status") == F.lit(ISSUED), F.col("card_num"))).alias("i"),
    )
    transacting = trx.groupBy("load_date").agg(F.count_distinct("card_num").alias("v"))
    mart = M.build_mart(orders, statuses, trx).groupBy("load_date").agg(
        F.count(F.lit(1)).alias("m"), F.count_if("transaction_level").alias("h")
    )
    parts = [
        tagged(applicants, applicants=F.col("v")),
        tagged(status_cards, status_cards=F.col("s"), issued_cards=F.col("i")),
        tagged(transacting, transacting_cards=F.col("v")),
        tagged(mart, mart_rows=F.col("m"), high_value_rows=F.col("h")),
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("load_date").agg(*[F.sum(m).cast("bigint").alias(m) for m in metrics])


def pseudonymize_statuses(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """The status extract without card numbers, keyed by their MD5 only.

    Written as a new dataset; the input is left untouched.
    """
    run_dir = run_dir or new_run_dir(spark, "pseudonymized-statuses")
    st = read_table(spark, data_dir, "card_statuses")
    out = st.select(
        "status",
        "datetime",
        F.when(F.col("card_num").isNotNull(), F.md5("card_num"))
        .otherwise(F.col("card_num_md5"))
        .alias("card_num_md5"),
        "load_date",
        "file_date",
    )
    path = f"{run_dir}/card_statuses_pseudonymized"
    out.write.mode("overwrite").parquet(path)
    return spark.read.schema(out.schema).parquet(path)


def dominant_cards_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load date, the card with the most transaction rows and its share."""
    trx = _known(read_table(spark, data_dir, "card_transactions"), "load_date")
    per_card = trx.groupBy("load_date", "card_num").agg(F.count(F.lit(1)).alias("n"))
    per_day = per_card.groupBy("load_date").agg(
        F.sum("n").cast("bigint").alias("total_rows"),
        # Smallest (-rows, card): most rows first, then the smallest card number.
        F.min(F.when(F.col("card_num").isNotNull(), F.struct((-F.col("n")).alias("neg"), "card_num"))).alias("top"),
    )
    return per_day.select(
        "load_date",
        F.col("top.card_num").alias("top_card"),
        (-F.col("top.neg")).alias("top_rows"),
        "total_rows",
        ((-F.col("top.neg")) / F.col("total_rows")).cast("double").alias("top_share"),
    )


def repeat_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card hashes that applied more than once on a load date."""
    apps = (
        _known(read_table(spark, data_dir, "card_orders"), "card_num_md5", "load_date")
        .select("load_date", "card_num_md5", "card_order_dt", "url", "cookie")
        .distinct()
    )
    per_hash = apps.groupBy("load_date", "card_num_md5").agg(
        F.count(F.lit(1)).alias("applications"),
        F.count_distinct("cookie").alias("cookies"),
        F.count_distinct("url").alias("urls"),
    )
    return per_hash.where(F.col("applications") > 1)


def _calendar(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("load_date")
    )


def _multiset_diff(a: DataFrame, b: DataFrame, cols: list[str]) -> DataFrame:
    """Per distinct row over `cols` (NULLs equal): its count in a and in b."""
    tagged = a.select(*cols, F.lit(1).alias("in_a"), F.lit(0).alias("in_b")).unionByName(
        b.select(*cols, F.lit(0).alias("in_a"), F.lit(1).alias("in_b"))
    )
    return tagged.groupBy(*cols).agg(
        F.sum("in_a").cast("bigint").alias("n_a"), F.sum("in_b").cast("bigint").alias("n_b")
    )


def late_file_impact(
    spark: SparkSession, data_dir: str, start: dt.date = START, end: dt.date = END
) -> DataFrame:
    """Per load date: daily-run rows, full-history rows, and whether they differ.

    The daily run of every date is computed in one plan: keeping only rows
    whose file_date equals their load_date gives, date by date, exactly the
    inputs of each daily run.
    """
    orders, statuses, trx = history_extracts(spark, data_dir, start, end)
    same_file = [df.where(F.col("file_date") == F.col("load_date")) for df in (orders, statuses, trx)]
    daily = M.build_mart(*same_file)
    history = M.build_mart(orders, statuses, trx)
    diff = _multiset_diff(daily, history, list(daily.columns))
    per_day = diff.groupBy("load_date").agg(
        F.sum("n_a").cast("bigint").alias("daily_rows"),
        F.sum("n_b").cast("bigint").alias("history_rows"),
        F.max(F.col("n_a") != F.col("n_b")).alias("changed"),
    )
    return _calendar(spark, start, end).join(per_day, "load_date", "left").select(
        "load_date",
        F.coalesce("daily_rows", F.lit(0)).cast("bigint").alias("daily_rows"),
        F.coalesce("history_rows", F.lit(0)).cast("bigint").alias("history_rows"),
        F.coalesce("changed", F.lit(False)).alias("changed"),
    )


def published_mart_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load date held both in the warehouse and in a fresh rebuild:
    rows only in the rebuild, rows only published, and whether to correct."""
    rebuilt = backfill_rows(spark, data_dir)
    published = read_table(spark, data_dir, "debit_cards_published")
    diff = _multiset_diff(rebuilt, published, list(rebuilt.columns))
    per_day = diff.groupBy("load_date").agg(
        F.sum("n_a").cast("bigint").alias("rebuilt_rows"),
        F.sum("n_b").cast("bigint").alias("published_rows"),
        F.sum(F.greatest(F.col("n_a") - F.col("n_b"), F.lit(0))).cast("bigint").alias("only_rebuilt"),
        F.sum(F.greatest(F.col("n_b") - F.col("n_a"), F.lit(0))).cast("bigint").alias("only_published"),
    )
    return per_day.where((F.col("rebuilt_rows") > 0) & (F.col("published_rows") > 0)).withColumn(
        "needs_correction", (F.col("only_rebuilt") > 0) | (F.col("only_published") > 0)
    )


def landing_page_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing page: mart rows, high-value rows, issued rows and the
    high-value share."""
    per_url = backfill_rows(spark, data_dir).groupBy("url").agg(
        F.count(F.lit(1)).alias("mart_rows"),
        F.count_if("transaction_level").alias("high_value_rows"),
        F.count_if("status_flag").alias("issued_rows"),
    )
    return per_url.withColumn(
        "high_value_share", (F.col("high_value_rows") / F.col("mart_rows")).cast("double")
    )


def mart_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load date of the backfill: mart rows, high-value and issued rows,
    the high-value share and the change in rows from the previous date with
    rows, to spot days whose volume jumps or drops.

    The day-to-day comparison runs over one row per date, so the window
    without a partition key holds only as many rows as the range has dates.
    """
    per_day = backfill_rows(spark, data_dir).groupBy("load_date").agg(
        F.count(F.lit(1)).alias("mart_rows"),
        F.count_if("transaction_level").alias("high_value_rows"),
        F.count_if("status_flag").alias("issued_rows"),
    )
    prev = F.lag("mart_rows").over(Window.orderBy("load_date"))
    return per_day.select(
        "load_date",
        "mart_rows",
        "high_value_rows",
        "issued_rows",
        (F.col("high_value_rows") / F.col("mart_rows")).cast("double").alias("high_value_share"),
        (F.col("mart_rows") - prev).alias("rows_change"),
    )


def issuance_latency_daily(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per load date: how long after the application its card was first
    reported issued, in hours (mean, minimum, maximum exact; median and
    90th percentile estimated with rank error at most 1/accuracy).

    Applications are distinct (load_date, hash, order time); the first
    issued time is the earliest status row exactly 'issued' for the same
    hash on the same load date. Both sides are reduced per key before the
    join, and the percentiles use fixed-size sketches per date.
    """
    orders, statuses = (read_table(spark, data_dir, name) for name in ("card_orders", "card_statuses"))
    apps = (
        _known(orders, "card_num_md5", "card_order_dt", "load_date")
        .select("load_date", "card_num_md5", "card_order_dt")
        .distinct()
    )
    issued = (
        _known(statuses, "card_num", "card_num_md5", "datetime", "load_date")
        .where(F.col("status") == F.lit(ISSUED))
        .groupBy("load_date", "card_num_md5")
        .agg(F.min("datetime").alias("first_issued"))
    )
    hours = (F.timestamp_diff("SECOND", F.col("card_order_dt"), F.col("first_issued")) / F.lit(3600.0)).cast(
        "double"
    )
    latency = apps.join(issued, ["load_date", "card_num_md5"]).select("load_date", hours.alias("h"))
    return latency.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("applications"),
        F.avg("h").alias("avg_hours"),
        F.min("h").alias("min_hours"),
        F.max("h").alias("max_hours"),
        F.percentile_approx("h", 0.5, accuracy).alias("p50_hours"),
        F.percentile_approx("h", 0.9, accuracy).alias("p90_hours"),
    )


def mart_month_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly totals of the backfilled mart."""
    return (
        backfill_rows(spark, data_dir)
        .groupBy(year_month("load_date").alias("year_month"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("card_num").alias("distinct_cards"),
            F.count_if("transaction_level").alias("high_value_rows"),
            F.count_if("status_flag").alias("issued_rows"),
        )
    )


def approx_distinct_cards_daily(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct transacting cards per load date (HyperLogLog++,
    relative standard deviation `rsd`, fixed memory per date)."""
    trx = _known(read_table(spark, data_dir, "card_transactions"), "card_num", "load_date")
    return trx.groupBy("load_date").agg(F.approx_count_distinct("card_num", rsd).cast("bigint").alias("cards"))


def approx_amount_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Estimated median, 90th and 99th percentile of readable amounts per
    load date; rank error at most 1/accuracy of the day's amounts."""
    trx = _known(read_table(spark, data_dir, "card_transactions"), "load_date")
    amt = F.when(is_amount("amount"), F.trim("amount").try_cast(T.DoubleType()))
    q = trx.where(amt.isNotNull()).groupBy("load_date").agg(
        F.percentile_approx(amt, [0.5, 0.9, 0.99], accuracy).alias("q")
    )
    return q.select("load_date", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def applicant_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group card hashes connected through shared browser cookies.

    One row per hash that shares an application row with a cookie:
    component_id is the smallest hash of its component, and the component's
    distinct hashes and cookies are counted.
    """
    orders = _known(read_table(spark, data_dir, "card_orders"), "card_num_md5", "cookie")
    hashes, cookies = bipartite_components(
        orders.select("card_num_md5", "cookie"), "card_num_md5", "cookie"
    )
    card_counts = hashes.groupBy("component").agg(F.count(F.lit(1)).alias("component_cards"))
    cookie_counts = cookies.groupBy("component").agg(F.count(F.lit(1)).alias("component_cookies"))
    return (
        hashes.join(card_counts, "component")
        .join(cookie_counts, "component")
        .select(
            "card_num_md5",
            F.col("component").alias("component_id"),
            "component_cards",
            "component_cookies",
        )
    )


# Reference SQL (DuckDB dialect, tables registered as views under their own
# names) for the jobs above, stated directly from their definitions.
_AMOUNT = AMOUNT_SQL.format(c="amount")
_KNOWN_TRX = (
    "SELECT * FROM card_transactions WHERE card_num IS NOT NULL "
    "AND transaction_datetime IS NOT NULL AND load_date IS NOT NULL"
)
_FIRST_COUNTS = f"""
WITH t AS ({_KNOWN_TRX}),
m AS (SELECT load_date, card_num, min(transaction_datetime) AS ft FROM t GROUP BY load_date, card_num)
SELECT t.load_date, t.card_num, m.ft AS first_datetime, count(*) AS total_rows
FROM t JOIN m ON t.load_date = m.load_date AND t.card_num = m.card_num AND t.transaction_datetime = m.ft
GROUP BY t.load_date, t.card_num, m.ft
"""

CARD_DAILY_ACTIVITY_SQL = f"""
SELECT load_date, card_num, count(*) AS transactions, count(a) AS valued_transactions,
       CAST(sum(a) AS DECIMAL(28,2)) AS amount_total,
       min(transaction_datetime) AS first_datetime, max(transaction_datetime) AS last_datetime
FROM (SELECT *, {_AMOUNT} AS a FROM card_transactions
      WHERE card_num IS NOT NULL AND load_date IS NOT NULL) t
GROUP BY load_date, card_num
"""

FIRST_TRANSACTION_TIES_SQL = f"SELECT * FROM ({_FIRST_COUNTS}) c WHERE total_rows > 1"

TOP_TIED_CARDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_rows DESC, load_date, card_num) AS INTEGER) AS rank,
       load_date, card_num, total_rows
FROM ({_FIRST_COUNTS}) c
QUALIFY rank <= 20
"""

CARD_HISTORY_LOOKUP_SQL = "SELECT * FROM card_transactions WHERE card_num = '9997120042000176'"

ATTACH_FIRST_TIME_SQL = f"""
WITH t AS ({_KNOWN_TRX}),
m AS (SELECT load_date, card_num, min(transaction_datetime) AS ft FROM t GROUP BY load_date, card_num)
SELECT t.card_num, t.amount, t.transaction_datetime, t.load_date, t.file_date,
       m.ft AS first_datetime, t.transaction_datetime = m.ft AS is_first
FROM t JOIN m ON t.load_date = m.load_date AND t.card_num = m.card_num
"""

VALIDATE_CARD_TRANSACTIONS_SQL = f"""
SELECT * FROM (
  SELECT *, CASE
    WHEN card_num IS NULL THEN 'null_card_num'
    WHEN NOT regexp_matches(card_num, '^[0-9]{{16}}$') THEN 'bad_card_num'
    WHEN load_date IS NULL THEN 'null_load_date'
    WHEN transaction_datetime IS NULL THEN 'null_time'
    WHEN {_AMOUNT} IS NULL THEN 'bad_amount'
    WHEN transaction_datetime > CAST(load_date AS TIMESTAMP) THEN 'after_load_date'
  END AS reason FROM card_transactions) v
WHERE reason IS NOT NULL
"""

VALIDATE_CARD_STATUSES_SQL = """
SELECT * FROM (
  SELECT *, CASE
    WHEN card_num IS NULL THEN 'null_card_num'
    WHEN NOT regexp_matches(card_num, '^[0-9]{16}$') THEN 'bad_card_num'
    WHEN card_num_md5 IS NULL OR card_num_md5 <> md5(card_num) THEN 'hash_mismatch'
    WHEN status IS NULL OR status NOT IN ('выдана', 'не выдана') THEN 'bad_status'
    WHEN load_date IS NULL THEN 'null_load_date'
  END AS reason FROM card_statuses) v
WHERE reason IS NOT NULL
"""

VALIDATE_CARD_ORDERS_SQL = """
SELECT * FROM (
  SELECT *, CASE
    WHEN card_num_md5 IS NULL OR NOT regexp_matches(card_num_md5, '^[0-9a-f]{32}$') THEN 'bad_hash'
    WHEN load_date IS NULL THEN 'null_load_date'
    WHEN card_order_dt IS NULL THEN 'null_order_time'
    WHEN card_order_dt > CAST(load_date AS TIMESTAMP) THEN 'order_after_load'
  END AS reason FROM card_orders) v
WHERE reason IS NOT NULL
"""

LATE_ARRIVALS_SQL = """
SELECT extract, load_date, file_date, CAST(date_diff('day', load_date, file_date) AS INTEGER) AS lag_days,
       count(*) AS late_rows
FROM (SELECT 'card_orders' AS extract, load_date, file_date FROM card_orders
      UNION ALL SELECT 'card_statuses', load_date, file_date FROM card_statuses
      UNION ALL SELECT 'card_transactions', load_date, file_date FROM card_transactions) x
WHERE load_date IS NOT NULL AND file_date <> load_date
GROUP BY extract, load_date, file_date
"""

ISSUANCE_CONFLICTS_SQL = """
SELECT load_date, card_num,
       count(*) FILTER (WHERE status = 'выдана') AS issued_rows,
       count(*) FILTER (WHERE status = 'не выдана') AS not_issued_rows
FROM card_statuses WHERE card_num IS NOT NULL AND load_date IS NOT NULL
GROUP BY load_date, card_num
HAVING issued_rows > 0 AND not_issued_rows > 0
"""

ORPHAN_TRANSACTIONS_SQL = """
SELECT t.load_date, count(*) AS orphan_rows, count(DISTINCT t.card_num) AS orphan_cards
FROM card_transactions t
WHERE t.card_num IS NOT NULL AND t.load_date IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM card_statuses s WHERE s.card_num = t.card_num AND s.load_date = t.load_date)
GROUP BY t.load_date
"""

APPLICATIONS_WITHOUT_ACTIVITY_SQL = """
WITH apps AS (SELECT DISTINCT * FROM card_orders WHERE load_date IS NOT NULL),
bridge AS (SELECT DISTINCT load_date, card_num_md5, card_num FROM card_statuses
           WHERE card_num IS NOT NULL AND card_num_md5 IS NOT NULL AND load_date IS NOT NULL),
tc AS (SELECT DISTINCT load_date, card_num FROM card_transactions
       WHERE card_num IS NOT NULL AND transaction_datetime IS NOT NULL AND load_date IS NOT NULL),
bridged AS (SELECT DISTINCT load_date, card_num_md5 FROM bridge),
active AS (SELECT DISTINCT b.load_date, b.card_num_md5 FROM bridge b
           JOIN tc ON tc.load_date = b.load_date AND tc.card_num = b.card_num)
SELECT a.load_date, count(*) AS applications,
       count(*) FILTER (WHERE br.card_num_md5 IS NULL) AS no_bridge,
       count(*) FILTER (WHERE br.card_num_md5 IS NOT NULL AND ac.card_num_md5 IS NULL) AS no_transactions
FROM apps a
LEFT JOIN bridged br ON br.load_date = a.load_date AND br.card_num_md5 = a.card_num_md5
LEFT JOIN active ac ON ac.load_date = a.load_date AND ac.card_num_md5 = a.card_num_md5
GROUP BY a.load_date
"""

AMOUNT_MODE_DIFF_SQL = (
    "SELECT load_date, card_num, card_order_dt, url, cookie, "
    "coalesce(status = 'выдана', false) AS status_flag, "
    + EXACT_LEVEL_SQL + " AS exact_level, " + LEGACY_LEVEL_SQL + " AS legacy_level FROM ("
    + MART_GRAIN_SQL.format(where=RANGE_WHERE_SQL)
    + ") g WHERE " + EXACT_LEVEL_SQL + " <> " + LEGACY_LEVEL_SQL
)

CARD_FUNNEL_DAILY_SQL = f"""
WITH o AS (SELECT * FROM card_orders WHERE {RANGE_WHERE_SQL}),
s AS (SELECT * FROM card_statuses WHERE {RANGE_WHERE_SQL}),
t AS (SELECT * FROM card_transactions WHERE {RANGE_WHERE_SQL}),
dates AS (SELECT load_date FROM o UNION SELECT load_date FROM s UNION SELECT load_date FROM t),
a AS (SELECT load_date, count(DISTINCT card_num_md5) AS v FROM o GROUP BY load_date),
sc AS (SELECT load_date, count(DISTINCT card_num) AS v,
              count(DISTINCT CASE WHEN status = 'выдана' THEN card_num END) AS i FROM s GROUP BY load_date),
tc AS (SELECT load_date, count(DISTINCT card_num) AS v FROM t GROUP BY load_date),
mr AS (SELECT load_date, count(*) AS v, count(*) FILTER (WHERE transaction_level) AS h
       FROM ({CARD_MART_BACKFILL_SQL}) b GROUP BY load_date)
SELECT d.load_date, coalesce(a.v, 0) AS applicants, coalesce(sc.v, 0) AS status_cards,
       coalesce(sc.i, 0) AS issued_cards, coalesce(tc.v, 0) AS transacting_cards,
       coalesce(mr.v, 0) AS mart_rows, coalesce(mr.h, 0) AS high_value_rows
FROM dates d LEFT JOIN a USING (load_date) LEFT JOIN sc USING (load_date)
LEFT JOIN tc USING (load_date) LEFT JOIN mr USING (load_date)
"""

PSEUDONYMIZE_STATUSES_SQL = """
SELECT status, datetime,
       CASE WHEN card_num IS NOT NULL THEN md5(card_num) ELSE card_num_md5 END AS card_num_md5,
       load_date, file_date
FROM card_statuses
"""

DOMINANT_CARDS_DAILY_SQL = """
WITH c AS (SELECT load_date, card_num, count(*) AS n FROM card_transactions
           WHERE load_date IS NOT NULL GROUP BY load_date, card_num),
tot AS (SELECT load_date, sum(n) AS total_rows FROM c GROUP BY load_date),
top AS (SELECT load_date, card_num AS top_card, n AS top_rows FROM c WHERE card_num IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY load_date ORDER BY n DESC, card_num) = 1)
SELECT tot.load_date, top.top_card, top.top_rows, CAST(tot.total_rows AS BIGINT) AS total_rows,
       top.top_rows / tot.total_rows AS top_share
FROM tot LEFT JOIN top USING (load_date)
"""

REPEAT_APPLICATIONS_SQL = """
SELECT load_date, card_num_md5, count(*) AS applications, count(DISTINCT cookie) AS cookies,
       count(DISTINCT url) AS urls
FROM (SELECT DISTINCT load_date, card_num_md5, card_order_dt, url, cookie FROM card_orders
      WHERE card_num_md5 IS NOT NULL AND load_date IS NOT NULL) d
GROUP BY load_date, card_num_md5
HAVING count(*) > 1
"""

MART_SQL_DAILY_ALL = MART_SQL.format(
    where=RANGE_WHERE_SQL + " AND file_date = load_date", level=EXACT_LEVEL_SQL
)
_MART7 = "card_order_dt, card_num, cookie, url, transaction_level, status_flag, load_date"
_SAME7 = " AND ".join(
    f"a.{c} IS NOT DISTINCT FROM b.{c}" for c in _MART7.split(", ")
)

LATE_FILE_IMPACT_SQL = f"""
WITH d AS (SELECT {_MART7}, count(*) AS n FROM ({MART_SQL_DAILY_ALL}) x GROUP BY ALL),
h AS (SELECT {_MART7}, count(*) AS n FROM ({CARD_MART_BACKFILL_SQL}) y GROUP BY ALL),
j AS (SELECT coalesce(a.load_date, b.load_date) AS load_date, coalesce(a.n, 0) AS na, coalesce(b.n, 0) AS nb
      FROM d a FULL OUTER JOIN h b ON {_SAME7}),
per AS (SELECT load_date, sum(na) AS daily_rows, sum(nb) AS history_rows, bool_or(na <> nb) AS changed
        FROM j GROUP BY load_date),
cal AS (SELECT CAST(range AS DATE) AS load_date
        FROM range(DATE '2024-07-01', DATE '2024-07-31', INTERVAL 1 DAY))
SELECT cal.load_date, CAST(coalesce(daily_rows, 0) AS BIGINT) AS daily_rows,
       CAST(coalesce(history_rows, 0) AS BIGINT) AS history_rows, coalesce(changed, false) AS changed
FROM cal LEFT JOIN per USING (load_date)
"""

PUBLISHED_MART_DIFF_SQL = f"""
WITH r AS (SELECT {_MART7}, count(*) AS n FROM ({CARD_MART_BACKFILL_SQL}) x GROUP BY ALL),
p AS (SELECT {_MART7}, count(*) AS n FROM debit_cards_published GROUP BY ALL),
j AS (SELECT coalesce(a.load_date, b.load_date) AS load_date, coalesce(a.n, 0) AS nr, coalesce(b.n, 0) AS np
      FROM r a FULL OUTER JOIN p b ON {_SAME7})
SELECT load_date, sum(nr) AS rebuilt_rows, sum(np) AS published_rows,
       sum(greatest(nr - np, 0)) AS only_rebuilt, sum(greatest(np - nr, 0)) AS only_published,
       sum(greatest(nr - np, 0)) + sum(greatest(np - nr, 0)) > 0 AS needs_correction
FROM j GROUP BY load_date
HAVING sum(nr) > 0 AND sum(np) > 0
"""

LANDING_PAGE_CONVERSION_SQL = f"""
SELECT url, count(*) AS mart_rows, count(*) FILTER (WHERE transaction_level) AS high_value_rows,
       count(*) FILTER (WHERE status_flag) AS issued_rows,
       count(*) FILTER (WHERE transaction_level) / count(*) AS high_value_share
FROM ({CARD_MART_BACKFILL_SQL}) b GROUP BY url
"""

MART_MONTH_SUMMARY_SQL = f"""
SELECT CAST(year(load_date) * 100 + month(load_date) AS INTEGER) AS year_month, count(*) AS rows,
       count(DISTINCT card_num) AS distinct_cards,
       count(*) FILTER (WHERE transaction_level) AS high_value_rows,
       count(*) FILTER (WHERE status_flag) AS issued_rows
FROM ({CARD_MART_BACKFILL_SQL}) b GROUP BY 1
"""

EXTRACT_QUALITY_DAILY_SQL = f"""
SELECT extract, load_date, count(*) AS rows, count(reason) AS failed_rows,
       count(reason) / count(*) AS failed_share
FROM (
  SELECT 'card_orders' AS extract, load_date, reason FROM (
    SELECT load_date, CASE
      WHEN card_num_md5 IS NULL OR NOT regexp_matches(card_num_md5, '^[0-9a-f]{{32}}$') THEN 'bad_hash'
      WHEN load_date IS NULL THEN 'null_load_date'
      WHEN card_order_dt IS NULL THEN 'null_order_time'
      WHEN card_order_dt > CAST(load_date AS TIMESTAMP) THEN 'order_after_load' END AS reason
    FROM card_orders) o
  UNION ALL
  SELECT 'card_statuses', load_date, reason FROM (
    SELECT load_date, CASE
      WHEN card_num IS NULL THEN 'null_card_num'
      WHEN NOT regexp_matches(card_num, '^[0-9]{{16}}$') THEN 'bad_card_num'
      WHEN card_num_md5 IS NULL OR card_num_md5 <> md5(card_num) THEN 'hash_mismatch'
      WHEN status IS NULL OR status NOT IN ('выдана', 'не выдана') THEN 'bad_status'
      WHEN load_date IS NULL THEN 'null_load_date' END AS reason
    FROM card_statuses) s
  UNION ALL
  SELECT 'card_transactions', load_date, reason FROM (
    SELECT load_date, CASE
      WHEN card_num IS NULL THEN 'null_card_num'
      WHEN NOT regexp_matches(card_num, '^[0-9]{{16}}$') THEN 'bad_card_num'
      WHEN load_date IS NULL THEN 'null_load_date'
      WHEN transaction_datetime IS NULL THEN 'null_time'
      WHEN {_AMOUNT} IS NULL THEN 'bad_amount'
      WHEN transaction_datetime > CAST(load_date AS TIMESTAMP) THEN 'after_load_date' END AS reason
    FROM card_transactions) t
) x
GROUP BY extract, load_date
"""

MART_DAILY_TREND_SQL = f"""
SELECT load_date, mart_rows, high_value_rows, issued_rows, high_value_rows / mart_rows AS high_value_share,
       mart_rows - lag(mart_rows) OVER (ORDER BY load_date) AS rows_change
FROM (SELECT load_date, count(*) AS mart_rows, count(*) FILTER (WHERE transaction_level) AS high_value_rows,
             count(*) FILTER (WHERE status_flag) AS issued_rows
      FROM ({CARD_MART_BACKFILL_SQL}) b GROUP BY load_date) d
"""

# The exact columns of issuance_latency_daily, and every latency value, for tests.
ISSUANCE_LATENCIES_SQL = """
WITH apps AS (SELECT DISTINCT load_date, card_num_md5, card_order_dt FROM card_orders
              WHERE card_num_md5 IS NOT NULL AND card_order_dt IS NOT NULL AND load_date IS NOT NULL),
issued AS (SELECT load_date, card_num_md5, min(datetime) AS first_issued FROM card_statuses
           WHERE status = 'выдана' AND card_num IS NOT NULL AND card_num_md5 IS NOT NULL
             AND datetime IS NOT NULL AND load_date IS NOT NULL
           GROUP BY load_date, card_num_md5)
SELECT a.load_date, (epoch(i.first_issued) - epoch(a.card_order_dt)) / 3600.0 AS h
FROM apps a JOIN issued i ON a.load_date = i.load_date AND a.card_num_md5 = i.card_num_md5
"""
