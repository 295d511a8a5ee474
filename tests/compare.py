"""Row-by-row comparison of a Spark result with a reference result."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.ndarray, list, tuple)):
        return [_norm(x) for x in list(v)]
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None and hasattr(v, "astimezone"):
        import datetime as dt
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, np.generic):
        return v.item()
    return v


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) or isinstance(b, list):
        return (isinstance(a, list) and isinstance(b, list) and len(a) == len(b)
                and all(_close(x, y, rel, abs_) for x, y in zip(a, b)))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:10] == str(b)[:10] if (len(str(a)) == 10 or len(str(b)) == 10) else a == b
    return a == b


def rows_of(pdf: pd.DataFrame, columns) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in pdf[list(columns)].itertuples(index=False)]


def _sort_key(row):
    return tuple((v is None, str(v)) for v in row)


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame, key=None,
                     rel: float = 1e-9, abs_: float = 1e-9, ordered: bool = False) -> None:
    """Same column names, same number of rows, equal values (floats within
    tolerance), after sorting by ``key`` (or by all columns)."""
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    cols = list(expected.columns)
    g, e = rows_of(got, cols), rows_of(expected, cols)
    if not ordered:
        if key:
            idx = [cols.index(k) for k in key]
            g.sort(key=lambda r: _sort_key([r[i] for i in idx]))
            e.sort(key=lambda r: _sort_key([r[i] for i in idx]))
        else:
            g.sort(key=_sort_key)
            e.sort(key=_sort_key)
    bad = []
    for gr, er in zip(g, e):
        for c, a, b in zip(cols, gr, er):
            if not _close(a, b, rel, abs_):
                bad.append((c, a, b, gr[:3]))
    assert not bad, f"{len(bad)} mismatches, first: {bad[:5]}"
