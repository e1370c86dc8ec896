"""Row comparison helpers: multisets of rows, NULL-aware, decimal-exact."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("n", v.normalize() if v == v else v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", decimal.Decimal(v))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("n", decimal.Decimal(repr(round(v, 9))).normalize())
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    if isinstance(v, dt.date):
        return ("d", v)
    return ("s", v)


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def spark_rows(df) -> Counter:
    return normalized(tuple(r) for r in df.collect())


def duckdb_rows(sql: str, folder: str, tables: list[str]) -> Counter:
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return normalized(con.execute(sql).fetchall())


def diff(left: Counter, right: Counter, limit: int = 5) -> str:
    only_left = list((left - right).elements())[:limit]
    only_right = list((right - left).elements())[:limit]
    return f"only in spark: {only_left}\nonly in oracle: {only_right}"
