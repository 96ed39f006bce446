"""Compare a Spark query with its reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter
from pathlib import Path

import duckdb

SOURCE_TABLES = ("categories", "products", "customers", "order_headers", "order_details")


def duck_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        path = Path(data_dir) / f"{t}.parquet"
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.0001")))
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, int):
        return int(v)
    return str(v)


def normalized(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def diff(spark_rows, duck_rows_, limit: int = 5) -> str:
    a, b = Counter(normalized(spark_rows)), Counter(normalized(duck_rows_))
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"spark {sum(a.values())} rows, sql {sum(b.values())} rows; only spark: {only_a}; only sql: {only_b}"


def same_rows(spark_rows, duck_rows_) -> bool:
    return Counter(normalized(spark_rows)) == Counter(normalized(duck_rows_))
