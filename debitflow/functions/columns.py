"""Column expressions: amount parsing, mart flags, dates in file names.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation; no Python UDF is involved.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Status texts of the status extract: issued, not issued.
ISSUED = "выдана"
NOT_ISSUED = "не выдана"

# A first transaction strictly above this amount marks a high-value card.
HIGH_VALUE_THRESHOLD = 300

# A plain decimal number: optional sign, digits with an optional point, no
# exponent, no thousands separator, no decimal comma. Patterns end in \z (the
# very end of the text), since $ would also accept a trailing line break.
DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"

# Wide enough for amounts of 28 digits with ten decimals.
AMOUNT_TYPE = T.DecimalType(38, 10)
TOTAL_TYPE = T.DecimalType(28, 2)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_amount(amount: str | Column) -> Column:
    """Raw amount text as a decimal; blanks around it are ignored.

    Empty text, a decimal comma or any other text gives NULL.
    """
    t = F.trim(col(amount))
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast(AMOUNT_TYPE))


def is_amount(amount: str | Column) -> Column:
    """Whether the text reads as a number of any length; NULL gives false."""
    return F.coalesce(F.trim(col(amount)).rlike(DECIMAL_TEXT), F.lit(False))


def high_value_text(amount: str | Column) -> Column:
    """Whether the amount text is a number strictly above the threshold.

    Compares the digits, so neither length nor decimals are limited.
    """
    t = F.trim(col(amount))
    whole = F.regexp_extract(t, r"^[+]?0*([0-9]*)", 1)
    limit = F.lit(str(HIGH_VALUE_THRESHOLD))
    more = (F.length(whole) > F.length(limit)) | ((F.length(whole) == F.length(limit)) & (whole > limit))
    return is_amount(amount) & ~t.startswith("-") & (more | ((whole == limit) & t.rlike("[.][0-9]*[1-9]")))


def legacy_high_value(amount_text: str | Column) -> Column:
    """The original text-amount test: the integer part of the text > 300.

    The text must read as a number (blanks around it allowed); its integer
    part, truncated toward zero, is compared, so '300.50' is not high value.
    Anything unreadable is false.
    """
    t = F.trim(col(amount_text))
    # The integer part's digits without leading zeros, compared as text so
    # that numbers of any length work: more than three digits is above 300,
    # three digits compare in text order. Negative numbers never qualify.
    digits = F.regexp_extract(t, r"^[+-]?0*([0-9]*)", 1)
    above = (F.length(digits) > 3) | ((F.length(digits) == 3) & (digits > F.lit(str(HIGH_VALUE_THRESHOLD))))
    return F.coalesce(t.rlike(DECIMAL_TEXT) & ~t.startswith("-") & above, F.lit(False))


def issued_flag(status: str | Column) -> Column:
    """status_flag: exactly the issued text, no trimming or case folding."""
    return col(status).eqNullSafe(F.lit(ISSUED))


def is_card_number(card_num: str | Column) -> Column:
    """Exactly sixteen ASCII digits."""
    return col(card_num).rlike(r"^[0-9]{16}\z")


def is_md5_hex(value: str | Column) -> Column:
    """Exactly 32 lower-case hexadecimal characters."""
    return col(value).rlike(r"^[0-9a-f]{32}\z")


def midnight(day: str | Column) -> Column:
    """The zoneless timestamp at the start of a date."""
    return col(day).cast(T.TimestampNTZType())


def year_month(day: str | Column) -> Column:
    """An integer such as 202407 for a date in July 2024."""
    d = col(day)
    return (F.year(d) * 100 + F.month(d)).cast(T.IntegerType())


def date_from_name(name: str | Column, pattern: str) -> Column:
    """The calendar date captured by `pattern` (groups: year, month, day).

    Returns NULL when the name does not match or the date does not exist
    (such as 2024-02-30).
    """
    n = col(name)
    text = F.concat_ws(
        "-",
        F.regexp_extract(n, pattern, 1),
        F.regexp_extract(n, pattern, 2),
        F.regexp_extract(n, pattern, 3),
    )
    parsed = F.try_to_timestamp(text, F.lit("yyyy-MM-dd")).cast(T.DateType())
    # Formatting the parsed date back must give the same text, so a parser
    # that rolled 2024-02-30 over to March would still be caught.
    return F.when(n.rlike(pattern) & (F.date_format(parsed, "yyyy-MM-dd") == text), parsed)


def as_date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def date_range(start: dt.date | str, end: dt.date | str) -> list[dt.date]:
    """Every date from start to end, inclusive."""
    s, e = as_date(start), as_date(end)
    return [s + dt.timedelta(days=i) for i in range((e - s).days + 1)]
