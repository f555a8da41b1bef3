"""Compare a Spark result with rows from DuckDB (or any list of tuples)."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return _norm(v.tolist())
    if isinstance(v, Decimal):
        return v
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, round(v, 3)))
        elif isinstance(v, Decimal):
            out.append((1, float(round(v, 3))))
        elif isinstance(v, (int,)):
            out.append((1, v))
        else:
            out.append((2, repr(v)))
    return out


def _same(a, b, rel=1e-9, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, (float, Decimal)) or isinstance(b, (float, Decimal)):
        if isinstance(a, bool) or isinstance(b, bool):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_rows_equal(got: list[tuple], want: list[tuple], ordered: bool = False, rel=1e-9, abs_tol=1e-6):
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}\n got[:5]={got[:5]}\nwant[:5]={want[:5]}"
    if not ordered:
        got = sorted(got, key=_sort_key)
        want = sorted(want, key=_sort_key)
    for i, (g, w) in enumerate(zip(got, want)):
        assert _same(g, w, rel, abs_tol), f"row {i}: {g} != {w}"


def assert_matches_sql(df, con, sql: str, ordered: bool = False, rel=1e-9, abs_tol=1e-6):
    assert_rows_equal(rows_of(df), duck_rows(con, sql), ordered=ordered, rel=rel, abs_tol=abs_tol)
