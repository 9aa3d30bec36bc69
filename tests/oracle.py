"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("set TimeZone = 'UTC'")
    for name in os.listdir(data_dir):
        if name.endswith(".parquet"):
            con.execute(f"create view {name[:-8]} as select * from read_parquet('{data_dir}/{name}')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return v + 0.0
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if hasattr(v, "as_py"):
        v = v.as_py()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((str(k), _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        if v and all(isinstance(x, tuple) and len(x) == 2 for x in v) and not isinstance(v, tuple):
            pass
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def spark_rows(df, digits=9):
    cols = df.columns
    rows = []
    for r in df.collect():
        rows.append(tuple(_norm(r[c], digits) for c in cols))
    return cols, rows


def duck_rows(con, sql, digits=9):
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    rows = [tuple(_norm(v, digits) for v in r) for r in res.fetchall()]
    return cols, rows


def _sortable(x):
    if isinstance(x, float):
        return repr(round(x, 6) + 0.0)
    if isinstance(x, tuple):
        return tuple(_sortable(y) for y in x)
    return repr(x)


def _key(row):
    return tuple((x is None, _sortable(x)) for x in row)


def _close(a, b, abs_tol=1e-9):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, abs_tol) for x, y in zip(a, b))
    return a == b


def assert_same(df, con, sql, digits=9, abs_tol=1e-9):
    scols, srows = spark_rows(df, digits)
    dcols, drows = duck_rows(con, sql, digits)
    assert [c.lower() for c in scols] == [c.lower() for c in dcols], (scols, dcols)
    srows = sorted(srows, key=_key)
    drows = sorted(drows, key=_key)
    assert len(srows) == len(drows), f"{len(srows)} spark rows vs {len(drows)} reference rows"
    for a, b in zip(srows, drows):
        assert _close(a, b, abs_tol), f"\nspark:     {a}\nreference: {b}"
