"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb
import pandas as pd

TABLES = (
    "localizacao empresabarco barco condutor viagem contentores taxas viagens_csv condicoes_csv "
    "nation region supplier part customer orders lineitem events"
).split()


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, Decimal):
        return format(v.normalize(), "f") if v == v.to_integral() else format(v.normalize(), "f")
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def assert_same_rows(df, folder: str, sql: str, float_tol: float = 1e-6) -> int:
    """Assert same column names and the same multiset of rows; return row count."""
    cols, expected = duckdb_rows(folder, sql)
    assert list(df.columns) == cols, (df.columns, cols)
    actual = [tuple(r) for r in df.collect()]
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    assert len(a) == len(e), f"{len(a)} rows from Spark, {len(e)} from SQL"
    for ra, re_ in zip(a, e):
        for va, ve in zip(ra, re_):
            if isinstance(va, float) and isinstance(ve, float):
                assert math.isclose(va, ve, rel_tol=float_tol, abs_tol=float_tol), (ra, re_)
            else:
                assert va == ve, (ra, re_)
    return len(a)


def compare_with_spark(spark_df, folder, sql):
    """Like assert_same_rows, returning (ok, message) instead of raising."""
    try:
        n = assert_same_rows(spark_df, folder, sql)
        return True, f"{n} rows"
    except AssertionError as exc:
        return False, str(exc)[:400]
