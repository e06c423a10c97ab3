"""Compare a Spark result with reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(Path(data_dir).glob("*.parquet")):
        con.execute(f"CREATE VIEW {f.stem} AS SELECT * FROM read_parquet('{f}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return ("dec", str(v.normalize()) if v != 0 else "0")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def assert_same_rows(df, sql: str, data_dir: str) -> int:
    """The Spark DataFrame and the SQL give the same multiset of rows,
    compared by column name. Returns the row count."""
    cols, expected = duckdb_rows(sql, data_dir)
    assert sorted(cols) == sorted(df.columns), (cols, df.columns)
    got = df.select(*cols).collect()
    got_c = Counter(tuple(_norm(v) for v in r) for r in got)
    exp_c = Counter(tuple(_norm(v) for v in r) for r in expected)
    if got_c != exp_c:
        only_got = list((got_c - exp_c).elements())[:5]
        only_exp = list((exp_c - got_c).elements())[:5]
        raise AssertionError(
            f"rows differ: spark {len(got)} vs sql {len(expected)}\n"
            f"only in spark: {only_got}\nonly in sql: {only_exp}"
        )
    return len(got)
