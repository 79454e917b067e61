"""Comparison helpers for DataFrame results."""

from __future__ import annotations

import math
from collections import Counter

from creditlens.sources.schemas import SCHEMAS


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def same_bag(df, con, sql: str) -> tuple[bool, str]:
    """Whether a DataFrame and a DuckDB query return the same columns and multiset of rows."""
    got = rows_of(df)
    res = con.execute(sql)
    want = [tuple(_norm(x) for x in r) for r in res.fetchall()]
    cols = [d[0] for d in res.description]
    if df.columns != cols:
        return False, f"columns {df.columns} != {cols}"
    a, b = Counter(got), Counter(want)
    if a != b:
        return False, (f"{len(got)} vs {len(want)} rows; only spark {list((a - b).elements())[:3]}"
                       f"; only duckdb {list((b - a).elements())[:3]}")
    return True, ""


def frame(spark, table, rows):
    """Rows given as dicts of the columns that matter; the rest are NULL."""
    schema = SCHEMAS[table]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def plain(df):
    return sorted((tuple(r) for r in df.collect()), key=str)
