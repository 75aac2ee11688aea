"""Comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duckdb_result(sql: str, data_dir: str):
    """(column names, rows) of a statement over the table folder's Parquet files."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    """A sortable, comparable form of one value."""
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return (0, "")
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, float):
        return (1, round(v, 6))
    if isinstance(v, int):
        return (1, float(v)) if abs(v) < 2**53 else (1, v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return (2, v.isoformat())
    if isinstance(v, dt.date):
        return (2, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (3, tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return (3, tuple(sorted((k, _norm(x)) for k, x in v.items())))
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    return (4, str(v))


def _close(x, y, rel_tol) -> bool:
    if isinstance(x, float) or isinstance(y, float):
        if x is None or y is None:
            return _norm(x) == _norm(y)
        fx, fy = float(x), float(y)
        if math.isnan(fx) or math.isnan(fy):
            return math.isnan(fx) and math.isnan(fy)
        return math.isclose(fx, fy, rel_tol=rel_tol, abs_tol=1e-9)
    return _norm(x) == _norm(y)


def _row_key(row):
    return tuple(_norm(x) for x in row)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_matches(spark_df, sql: str, data_dir: str, rel_tol: float = 1e-9) -> None:
    """Same columns, same multiset of rows; doubles compared with a relative tolerance."""
    got = spark_rows(spark_df)
    cols, want = duckdb_result(sql, data_dir)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    assert len(got) == len(want), (len(got), len(want))
    g, w = sorted(got, key=_row_key), sorted(want, key=_row_key)
    for a, b in zip(g, w):
        assert all(_close(x, y, rel_tol) for x, y in zip(a, b)), (a, b)
