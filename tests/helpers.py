"""Comparison helpers: results are compared as multisets of normalised rows."""

from __future__ import annotations

import collections
import datetime as dt
import math


def norm(v, places: int = 6):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, places)
    if isinstance(v, dt.datetime):
        if v.tzinfo:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        # Struct values arrive as dicts in field order.
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df, columns=None):
    cols = columns or df.columns
    return collections.Counter(tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect())


def sql_rows(con, sql: str):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, collections.Counter(tuple(norm(x) for x in r) for r in cur.fetchall())


def assert_same(df, con, sql: str):
    names, expected = sql_rows(con, sql)
    got = spark_rows(df, names)
    missing = list((expected - got).elements())[:3]
    extra = list((got - expected).elements())[:3]
    assert got == expected, f"rows differ; only in SQL: {missing}; only in Spark: {extra}"
