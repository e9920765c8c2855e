"""Row-set comparison of a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("borrowers", "repayments", "panel_areas", "indicator_series", "indicator_panel",
          "transitions", "grid_steps", "pole_frames")


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 6)) for x in row)


def _close(a, b, rel, abs_tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(df, data_dir: str, sql: str, rel: float = 1e-9, abs_tol: float = 1e-9):
    """The Spark DataFrame and the SQL give the same multiset of rows (column order by name)."""
    cols, expected = duckdb_rows(data_dir, sql)
    assert sorted(df.columns) == sorted(cols), (df.columns, cols)
    got = [tuple(_norm(r[c]) for c in cols) for r in df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(exp), f"{len(got)} rows from Spark, {len(exp)} from SQL"
    got.sort(key=_key)
    exp.sort(key=_key)
    for g, e in zip(got, exp):
        assert all(_close(a, b, rel, abs_tol) for a, b in zip(g, e)), f"\nspark: {g}\nsql:   {e}"
