"""Seeded pseudo-random draws as column expressions.

Every draw is a hash of (seed, field name, row identity), so a generated
row is the same however the job is partitioned or re-run, and any number
of rows can be produced in parallel without coordination.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def draw(seed: int, field: str, ids: Sequence[Column]) -> Column:
    """A 64-bit hash of the seed, the field and the row's identity."""
    return F.xxhash64(F.lit(seed), F.lit(field), *ids)


def uniform_int(seed: int, field: str, ids: Sequence[Column], lo: int, hi: int) -> Column:
    """An integer from lo to hi inclusive."""
    return (F.lit(lo) + F.pmod(draw(seed, field, ids), F.lit(hi - lo + 1))).cast(T.LongType())


def uniform_amount(seed: int, field: str, ids: Sequence[Column], lo: float, hi: float) -> Column:
    """An amount with two decimals from lo to hi inclusive, as decimal(18,2)."""
    cents = uniform_int(seed, field, ids, round(lo * 100), round(hi * 100))
    return (cents.cast(T.DecimalType(18, 0)) / F.lit(100)).cast(T.DecimalType(18, 2))


def choice(seed: int, field: str, ids: Sequence[Column], values: Sequence[str]) -> Column:
    """One of `values`, each equally likely."""
    idx = uniform_int(seed, field, ids, 1, len(values)).cast(T.IntegerType())
    return F.element_at(F.array(*[F.lit(v) for v in values]), idx)


def digits(seed: int, field: str, ids: Sequence[Column], n: int = 16) -> Column:
    """A string of n decimal digits (leading zeros possible)."""
    chunks = []
    for k in range(0, n, 8):
        width = min(8, n - k)
        part = F.pmod(draw(seed, f"{field}:{k}", ids), F.lit(10**width))
        chunks.append(F.lpad(part.cast("string"), width, "0"))
    return F.concat(*chunks)


def uuid_text(seed: int, field: str, ids: Sequence[Column]) -> Column:
    """A UUID-shaped lower-case hex text."""
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(field), *[c.cast("string") for c in ids]))
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4), F.substring(h, 17, 4), F.substring(h, 21, 12)
    )
