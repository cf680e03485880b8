"""Compare a Spark DataFrame with the result of a SQL statement run on DuckDB.

Both sides are compared as multisets of rows, column by column in the DataFrame's order, after
bringing values to comparable Python types (decimals and integers as exact numbers, dates
and timestamps as ISO text).
"""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
from collections import Counter

import duckdb


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, decimal.Decimal)):
        return decimal.Decimal(v).normalize() if isinstance(v, decimal.Decimal) else decimal.Decimal(v)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    return v


def duckdb_rows(folder: str, sql: str, columns: list[str] | None = None) -> list[tuple]:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    rows = rel.fetchall()
    if columns is not None:
        idx = [names.index(c) for c in columns]
        rows = [tuple(r[i] for i in idx) for r in rows]
    return rows


def multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def diff(spark_rows, sql_rows, limit: int = 5) -> str:
    a, b = multiset(spark_rows), multiset(sql_rows)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return (
        f"spark rows {sum(a.values())}, sql rows {sum(b.values())}\n"
        f"only in spark: {only_a}\nonly in sql: {only_b}"
    )


def check(df, folder: str, sql: str) -> str:
    """Empty string when the DataFrame equals the SQL result, else a short report."""
    cols = df.columns
    spark_rows = [tuple(r) for r in df.collect()]
    return diff(spark_rows, duckdb_rows(folder, sql, cols))
