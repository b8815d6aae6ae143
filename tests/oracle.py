"""Helpers to run reference SQL in DuckDB over the same Parquet tables and to
compare its rows with a Spark DataFrame."""

from __future__ import annotations

import datetime
import decimal
import glob
import math
import os

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, datetime.datetime):
        return v.isoformat()
    return v


def norm_rows(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def sorted_rows(rows) -> list[tuple]:
    return sorted(norm_rows(rows), key=_key)


def assert_same_rows(spark_df, con, sql: str, ordered: bool = False) -> int:
    got = [tuple(r) for r in spark_df.collect()]
    res = con.execute(sql)
    want = res.fetchall()
    cols = [d[0] for d in res.description]
    assert spark_df.columns == cols, (spark_df.columns, cols)
    if ordered:
        assert norm_rows(got) == norm_rows(want)
    else:
        g, w = sorted_rows(got), sorted_rows(want)
        if g != w:
            missing = [r for r in w if r not in g][:5]
            extra = [r for r in g if r not in w][:5]
            raise AssertionError(f"{len(g)} vs {len(w)} rows; missing {missing}; extra {extra}")
    return len(got)
