"""Comparison of a Spark result with an independently computed pandas frame."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import pandas as pd


def _norm_value(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(frame: pd.DataFrame) -> list[tuple]:
    cols = list(frame.columns)
    out = []
    for rec in frame.astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm_value(x) for x in rec))
    return out, cols


def _sort_key(row):
    return tuple((x is None, str(type(x).__name__), x if x is not None else 0) for x in row)


def _close(a, b, rel, abs_tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, dt.date) and isinstance(b, dt.date):
        if isinstance(a, dt.datetime) != isinstance(b, dt.datetime):
            a = a.date() if isinstance(a, dt.datetime) else a
            b = b.date() if isinstance(b, dt.datetime) else b
        return a == b
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9,
                     abs_tol: float = 1e-6, ordered: bool = False) -> None:
    got, gcols = rows_of(actual)
    want, wcols = rows_of(expected)
    assert gcols == wcols, f"columns differ: {gcols} != {wcols}"
    assert len(got) == len(want), f"row counts differ: {len(got)} != {len(want)}"
    if not ordered:
        got = sorted(got, key=_sort_key)
        want = sorted(want, key=_sort_key)
    for i, (g, w) in enumerate(zip(got, want)):
        for c, a, b in zip(gcols, g, w):
            assert _close(a, b, rel, abs_tol), f"row {i} column {c}: {a!r} != {b!r}\n{g}\n{w}"


def spark_rows(df) -> pd.DataFrame:
    return df.toPandas()
