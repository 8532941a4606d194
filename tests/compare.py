"""Comparing a Spark result with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = [
    "position_events",
    "containers",
    "vessels",
    "bookings",
    "event_log",
    "rate_rules",
    "quote_log",
    "notifications",
    "delivery_attempts",
    "user_prefs",
    "templates",
    "bol_uploads",
    "container_voyages",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = f"{data_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).normalize()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        # DuckDB returns structs as dicts in field order
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def _split(row):
    """Exact part and float part of a normalised row."""
    exact, floats = [], []
    for v in row:
        if isinstance(v, float):
            exact.append("<float>")
            floats.append(v)
        else:
            exact.append(v)
    return tuple(exact), floats


def _close(a: list[float], b: list[float], rel: float = 1e-9) -> bool:
    return all(math.isclose(x, y, rel_tol=rel, abs_tol=1e-9) for x, y in zip(a, b))


def same_rows(a_rows: list[tuple], b_rows: list[tuple]) -> tuple[bool, list, list]:
    """Multiset equality with floats compared to a relative tolerance of 1e-9."""
    a = Counter(_norm(r) for r in a_rows)
    b = Counter(_norm(r) for r in b_rows)
    if a == b:
        return True, [], []
    only_a = list((a - b).elements())
    only_b = list((b - a).elements())
    pool: dict = {}
    for r in only_b:
        e, f = _split(r)
        pool.setdefault(e, []).append(f)
    left = []
    for r in only_a:
        e, f = _split(r)
        cands = pool.get(e, [])
        for i, g in enumerate(cands):
            if _close(f, g):
                cands.pop(i)
                break
        else:
            left.append(r)
    right = [e for e, fs in pool.items() for _ in fs]
    return not left and not right, left[:3], right[:3]


def compare(df, data_dir: str, sql: str) -> tuple[bool, str]:
    """Order-insensitive comparison of rows; column names must agree."""
    s_names, s_rows = spark_rows(df)
    d_names, d_rows = duckdb_rows(data_dir, sql)
    if s_names != d_names:
        return False, f"columns differ: spark {s_names} vs sql {d_names}"
    ok, only_s, only_d = same_rows(s_rows, d_rows)
    if ok:
        return True, f"{len(s_rows)} rows match"
    return False, f"spark {len(s_rows)} rows, sql {len(d_rows)} rows; only spark {only_s}; only sql {only_d}"
