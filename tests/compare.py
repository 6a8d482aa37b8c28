"""Helpers to compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("shop_products", "product_details", "probe_responses", "sitemap_docs", "url_mapping")


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return bool(v)
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, str(type(x).__name__), x) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def diff(expected: list[tuple], actual: list[tuple], limit: int = 5) -> str:
    from collections import Counter

    e, a = Counter(expected), Counter(actual)
    missing = list((e - a).elements())[:limit]
    extra = list((a - e).elements())[:limit]
    return f"expected {len(expected)} rows, got {len(actual)}; missing {missing}; unexpected {extra}"
