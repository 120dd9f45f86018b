"""Comparison helpers for Spark results against DuckDB or hand-built expectations."""

from __future__ import annotations

import math
from collections import Counter


def _norm(v, places):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        return round(v, places)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def rows_multiset(rows, places=6):
    return Counter(tuple(_norm(v, places) for v in r) for r in rows)


def assert_same_rows(spark_df, duck_rows, places=6):
    got = rows_multiset([tuple(r) for r in spark_df.collect()], places)
    want = rows_multiset(duck_rows, places)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(f"rows differ; only in Spark: {extra}; only in SQL: {missing}")
