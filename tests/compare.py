"""Helpers to compare Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime

import duckdb

TABLES = ("car_listings", "listing_store", "csv_exports", "car_makes")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0 or math.isinf(v):
            return v
        return float(f"{v:.{digits}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    return v


def normalized(rows, digits: int = 10) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def assert_same_rows(spark_df, data_dir: str, sql: str, digits: int = 10) -> None:
    cols, expected = duckdb_rows(data_dir, sql)
    got = [tuple(r) for r in spark_df.select(*cols).collect()]
    a, b = normalized(got, digits), normalized(expected, digits)
    if a != b:
        missing = list((b - a).elements())[:5]
        extra = list((a - b).elements())[:5]
        raise AssertionError(
            f"{len(got)} Spark rows vs {len(expected)} DuckDB rows; "
            f"missing from Spark: {missing}; unexpected in Spark: {extra}")
