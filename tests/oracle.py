"""Compare a Spark result with the same result stated in SQL and run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = (
    "businesses reviewers reviews tips checkins salaries skills rosters patients "
    "products product_orders sellers review_deliveries"
).split()


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of_spark(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_sql(con, sql):
    cur = con.execute(sql)
    return [tuple(_norm(x) for x in r) for r in cur.fetchall()]


def _key(row):
    return tuple(
        (x is None, str(type(x)), round(x, 6) if isinstance(x, float) else (x if x is not None else 0))
        for x in row
    )


def _same(a, b):
    if isinstance(a, float) and isinstance(b, (float, int)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(b, float) and isinstance(a, int):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same(spark_df, sql, root, ordered=False):
    con = duck(root)
    expected = rows_of_sql(con, sql)
    expected_cols = [d[0] for d in con.execute(sql).description]
    got = rows_of_spark(spark_df)
    assert list(spark_df.columns) == expected_cols, (spark_df.columns, expected_cols)
    if not ordered:
        got = sorted(got, key=_key)
        expected = sorted(expected, key=_key)
    assert len(got) == len(expected), (len(got), len(expected))
    for g, e in zip(got, expected):
        assert len(g) == len(e) and all(_same(a, b) for a, b in zip(g, e)), (g, e)


def plan_text(df) -> str:
    """The formatted physical plan of ``df`` as text."""
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()
