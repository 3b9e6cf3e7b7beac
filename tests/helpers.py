"""Row comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "item"):
        return _norm(value.item())
    return value


def normalize_rows(rows, columns):
    return Counter(tuple(_norm(r[c]) for c in columns) for r in rows)


def assert_same_rows(left, right, columns):
    """Both sides hold the same multiset of rows over ``columns``."""
    a = normalize_rows(left, columns)
    b = normalize_rows(right, columns)
    if a != b:
        only_a = list((a - b).items())[:5]
        only_b = list((b - a).items())[:5]
        raise AssertionError(f"rows differ: only left {only_a}; only right {only_b}")


def duck_rows(sql: str, folder: str, tables) -> list[dict]:
    """Run DuckDB SQL with each table registered as a view of its Parquet file."""
    import os

    import duckdb

    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, row)) for row in cur.fetchall()]
