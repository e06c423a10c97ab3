"""Column expressions against plain-Python definitions, on generated text
including blanks, signs, commas, exponents and stray characters."""

from __future__ import annotations

import decimal
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from debitflow.functions.columns import date_from_name, high_value_text, legacy_high_value, parse_amount

NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")


def py_amount(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not NUMBER.fullmatch(t):
        return None
    with decimal.localcontext(decimal.Context(prec=100)):
        d = decimal.Decimal(t).quantize(decimal.Decimal("1e-10"), rounding=decimal.ROUND_HALF_UP)
    return d if abs(d) < decimal.Decimal(10) ** 28 else None


def py_legacy(text):
    if text is None:
        return False
    t = text.strip(" ")
    if not NUMBER.fullmatch(t):
        return False
    return int(decimal.Decimal(t)) > 300


amount_text = st.one_of(
    st.none(),
    st.from_regex(r"\A ?[+-]?[0-9]{0,4}([.,][0-9]{0,3})? ?\Z", fullmatch=True),
    st.sampled_from(
        ["", " ", "300", "300.00", "300.5", "300.999", "301", "1e3", "12,50", " 99.5 ", "\t5", "5\n", "-", ".",
         "-301", "0301.5", "123456789012345678901234567890", "000300.99"]
    ),
)


@settings(max_examples=40, deadline=None)
@given(st.lists(amount_text, min_size=1, max_size=30))
def test_amount_parsing(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "amount string")
    got = df.select(parse_amount("amount").alias("v"), legacy_high_value("amount").alias("l")).collect()
    for t, r in zip(texts, got):
        assert r.v == py_amount(t), t
        assert r.l == py_legacy(t), t


def test_dates_in_names(spark):
    # Made-up file names: valid, impossible, unpadded and suffixed dates.
    names = ["cards_2024-07-01.csv", "cards_2024-02-30.csv", "cards_2024-7-01.csv", "cards_2024-07-01.csv.bak", "cards_2024-02-29.csv"]
    pattern = r"^cards_([0-9]{4})-([0-9]{2})-([0-9]{2})\.csv\z"
    df = spark.createDataFrame([(n,) for n in names], "file_name string")
    got = [r[0] for r in df.select(date_from_name("file_name", pattern)).collect()]
    assert [d.isoformat() if d else None for d in got] == ["2024-07-01", None, None, None, "2024-02-29"]


def test_high_value_compares_amounts_in_full(spark):
    above = ["300.004", "99999999999999999999", " 301 ", "+0300.00000000000001", "1" * 60]
    not_above = ["300", "300.000", "0299.999", "-301", "3.01", ".5", "300,01", "", None, "3e5"]
    rows = spark.createDataFrame([(t,) for t in above + not_above], "amount string")
    assert [r[0] for r in rows.select(high_value_text("amount")).collect()] == [True] * len(above) + [False] * len(not_above)


def test_long_amounts_stop_no_report(spark, scratch):
    # Made-up amounts: the column for totals holds 26 digits before the point.
    import datetime as dt

    from debitflow.plans import card_quality as CQ
    from debitflow.schemas import TABLES

    day, texts = dt.date(2024, 7, 1), {"a": ["1.5", "2"], "b": ["9" * 27], "c": ["9" * 30, "1"], "d": ["9" * 26, "1"], "e": ["x"]}
    rows = [(card, text, None, day, day) for card, amounts in texts.items() for text in amounts]
    spark.createDataFrame(rows, TABLES["card_transactions"]).write.parquet(f"{scratch}/card_transactions.parquet")
    found = {r.card_num: (r.valued_transactions, r.amount_total) for r in CQ.card_daily_activity(spark, scratch).collect()}
    assert found == {"a": (2, 3.5), "b": (1, None), "c": (2, None), "d": (2, None), "e": (0, None)}
    quantiles = CQ.approx_amount_quantiles(spark, scratch).first()
    assert (quantiles.p50, quantiles.p99) == (2, 1e30)
