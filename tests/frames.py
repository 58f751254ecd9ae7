"""Order-insensitive comparison of query results with reference results."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        return pd.Timestamp(v).to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.date):
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row: tuple) -> tuple:
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, f"{v:.6e}"))
        else:
            key.append((1, str(v)))
    return tuple(key)


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    if isinstance(a, dt.datetime) or isinstance(b, dt.datetime):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def frame_diff(got: pd.DataFrame, want: pd.DataFrame, rel: float = 1e-9, abs_: float = 1e-9,
               keys: list[str] | None = None) -> str | None:
    """None when the two frames hold the same rows in any order, else a description."""
    if list(got.columns) != list(want.columns):
        return f"columns differ: {list(got.columns)} != {list(want.columns)}"
    if len(got) != len(want):
        return f"row counts differ: {len(got)} != {len(want)}"
    cols = list(got.columns)
    sort_cols = keys or cols
    idx = [cols.index(c) for c in sort_cols]

    def order(rows):
        return sorted(rows, key=lambda r: _sort_key(tuple(r[i] for i in idx)))

    g, w = order(_rows(got, cols)), order(_rows(want, cols))
    for rg, rw in zip(g, w):
        for c, a, b in zip(cols, rg, rw):
            if not _close(a, b, rel, abs_):
                return f"value differs in {c}: {a!r} != {b!r}; rows {rg} vs {rw}"
    return None
