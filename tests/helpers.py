"""Comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal


def norm(v):
    if isinstance(v, Decimal):
        return str(v.quantize(Decimal("0.01"))) if v == v.quantize(Decimal("0.01")) else str(v.normalize())
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def as_bag(rows) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in rows)


def assert_same(df, con, sql: str):
    """The DataFrame's rows equal the SQL's rows (as a multiset) and column names match."""
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    assert df.columns == cols
    got, want = as_bag(df.collect()), as_bag(rel.fetchall())
    assert got == want, f"only in Spark: {list((got - want).elements())[:3]}; only in SQL: {list((want - got).elements())[:3]}"
