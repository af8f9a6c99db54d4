"""Helpers for comparing Spark results with expected rows."""

from __future__ import annotations

import datetime
import decimal
import math

from corridorlens.functions.columns import RAW_TEXT_COLUMNS

RAW_SCHEMA = ", ".join(f"{c} string" for c in RAW_TEXT_COLUMNS) + ", event_seq bigint"


def norm(v):
    """Comparable form of a value: floats to 9 places, lists to tuples, aware times to naive."""
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, list | tuple):
        return tuple(norm(x) for x in v)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(rows) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def raw_frame(spark, rows: list[dict]):
    """Raw snapshots from dicts of text columns; missing columns are null, event_seq numbers the rows."""
    full = []
    for i, r in enumerate(rows):
        full.append(tuple(r.get(c) for c in RAW_TEXT_COLUMNS) + (r.get("event_seq", i),))
    return spark.createDataFrame(full, RAW_SCHEMA)
