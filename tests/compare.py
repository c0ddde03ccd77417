"""Order-insensitive comparison of query results with a tolerance for floats."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return _norm(v.tolist())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else f"{v:.6g}"))
        elif isinstance(v, (int, bool)):
            out.append((1, f"{float(v):.6g}"))
        elif isinstance(v, (dt.date, dt.datetime)):
            out.append((2, v.isoformat()))
        else:
            out.append((3, repr(v)))
    return out


def close(a, b, rel=1e-6, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def assert_same_rows(actual, expected, rel=1e-6, abs_=1e-6):
    a = sorted([tuple(_norm(v) for v in r) for r in actual], key=_sort_key)
    e = sorted([tuple(_norm(v) for v in r) for r in expected], key=_sort_key)
    assert len(a) == len(e), f"row counts differ: {len(a)} != {len(e)}"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_), f"widths differ: {ra} vs {re_}"
        assert all(close(x, y, rel, abs_) for x, y in zip(ra, re_)), f"{ra} != {re_}"


TABLES = ["store_days", "receipts", "quotes", "income_by_gender", "expected_shares"]


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()
