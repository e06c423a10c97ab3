"""Generated extracts and payment events: reproducible under any
partitioning, within their ranges, related as the real extracts are, and
usable by the mart and the keyed load."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from debitflow.functions.columns import ISSUED, NOT_ISSUED
from debitflow.operators import generate as G
from debitflow.operators.mart import build_mart
from debitflow.operators.payments import split_feed
from debitflow.plans import generate as GP
from debitflow.sources.tables import read_table


def _days(spark, parts):
    rows = [(dt.date(2024, 7, 1) + dt.timedelta(days=d), 40 + 7 * d) for d in range(5)]
    return spark.createDataFrame(rows, "load_date date, rows bigint").repartition(parts)


def test_same_rows_under_any_partitioning(spark):
    a = G.generate_transactions(G.generate_statuses(G.generate_cards(_days(spark, 1), 7), _days(spark, 1), 7), 7)
    b = G.generate_transactions(G.generate_statuses(G.generate_cards(_days(spark, 5), 7), _days(spark, 5), 7), 7)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_ranges_and_relations(spark):
    days = _days(spark, 3)
    cards = G.generate_cards(days, 11)
    statuses = G.generate_statuses(cards, days, 11)
    trx = G.generate_transactions(statuses, 11)
    c = cards.collect()
    assert len(c) == sum(40 + 7 * d for d in range(5))
    for r in c:
        assert len(r.card_num) == 16 and r.card_num.isdigit()
        lag = dt.datetime.combine(r.load_date, dt.time()) - r.card_order_dt
        assert dt.timedelta(0) < lag <= dt.timedelta(days=30)
        assert 1 <= int(r.url.removeprefix("http://example.com/page")) <= 10
        assert 100000 <= int(r.cookie.removeprefix("session_")) <= 999999
    day_cards = {(r.load_date, r.card_num) for r in c}
    st = statuses.collect()
    assert {r.status for r in st} == {ISSUED, NOT_ISSUED}
    for r in st:
        if r.status == ISSUED:
            assert (r.load_date, r.card_num) in day_cards
    issued = {(r.load_date, r.card_num) for r in st if r.status == ISSUED}
    for r in trx.collect():
        assert (r.load_date, r.card_num) in issued
        assert 1.0 <= float(r.amount) <= 500.0
        assert r.transaction_datetime <= dt.datetime.combine(r.load_date, dt.time())
    mart = build_mart(cards, statuses, trx)
    assert mart.count() > 0
    assert mart.where(~F.col("status_flag")).count() == 0


def test_generated_folder_feeds_the_mart(spark, sf0001, scratch):
    summary = GP.generate_card_extracts(spark, sf0001, run_dir=scratch)
    assert summary.where(F.col("extract") == "card_orders").agg(F.sum("rows")).first()[0] == (
        read_table(spark, sf0001, "card_orders").where(F.col("load_date").isNotNull()).count()
    )
    data = f"{scratch}/data"
    m = build_mart(*(read_table(spark, data, n) for n in ("card_orders", "card_statuses", "card_transactions")))
    assert m.count() > 0


def test_payment_events(spark, sf0001):
    a = GP.generate_payment_events(spark, sf0001)
    b = GP.generate_payment_events(spark, sf0001)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    rows = a.collect()
    assert len({r.transaction_id for r in rows}) == len(rows)
    for r in rows:
        assert 10 <= float(r.amount) <= 1000
        assert r.voucher_code in ("DISCOUNT10", "")
        assert r.received_at > r.timestamp
    accepted, rejected = split_feed(a)
    assert accepted.count() == len(rows) and rejected.count() == 0


def test_hourly_series(spark, scratch):
    from debitflow.operators.series import hourly_series, insert_rows

    rows = hourly_series(spark, dt.datetime(2024, 8, 15, 12, 34, 56))
    stats = rows.agg(F.count("*"), F.min("dt"), F.max("dt"), F.countDistinct("name")).first()
    assert tuple(stats) == (5000, dt.date(2024, 7, 4), dt.date(2024, 8, 15), 5)
    insert_rows(rows, f"{scratch}/my_table", ["id", "name", "dt"])
    insert_rows(rows, f"{scratch}/my_table", ["id", "name", "dt"])
    assert spark.read.parquet(f"{scratch}/my_table").count() == 10000


def test_one_large_day_is_spread_over_tasks(spark):
    days = spark.createDataFrame([(dt.date(2024, 7, 1), 100_000)], "load_date date, rows bigint")
    cards = G.generate_cards(days, 3)
    sizes = [r[1] for r in cards.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 100_000 and max(sizes) <= 60_000
    assert cards.select("i").distinct().count() == 100_000


def test_cards_are_not_broadcast_to_statuses(spark, sf0001):
    days = read_table(spark, sf0001, "card_orders").groupBy("load_date").agg(F.count("*").alias("rows"))
    statuses = G.generate_statuses(G.generate_cards(days, 3), days, 3)
    plan = statuses._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_hourly_series_in_a_skipped_hour(spark):
    from debitflow.operators.series import hourly_series

    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for other in ("UTC", "Europe/Berlin"):  # where 02:30 did not exist on that day
            spark.conf.set("spark.sql.session.timeZone", other)
            dates = [row.dt for row in hourly_series(spark, dt.datetime(2024, 3, 31, 2, 30), n=4, names=["a"]).orderBy("id").collect()]
            assert dates == [dt.date(2024, 3, 31)] * 3 + [dt.date(2024, 3, 30)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
