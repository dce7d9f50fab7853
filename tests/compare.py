"""Compare Spark results with DuckDB statements over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

from tests.conftest import PROJECT_TABLES


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in PROJECT_TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def assert_same(spark_df, data_dir: str, sql: str, rel_tol: float = 1e-9):
    """Same columns and the same multiset of rows, floats compared with a tolerance."""
    cols, d_rows = duckdb_rows(data_dir, sql)
    assert cols == spark_df.columns, (cols, spark_df.columns)
    s_rows = [tuple(r) for r in spark_df.collect()]
    assert len(s_rows) == len(d_rows), (len(s_rows), len(d_rows))
    a = sorted((tuple(_norm(x) for x in r) for r in s_rows), key=_key)
    b = sorted((tuple(_norm(x) for x in r) for r in d_rows), key=_key)
    for ra, rb in zip(a, b):
        assert len(ra) == len(rb)
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, (float, int)) and y is not None:
                assert math.isclose(x, float(y), rel_tol=rel_tol, abs_tol=1e-6), (ra, rb)
            else:
                assert x == y, (ra, rb)
