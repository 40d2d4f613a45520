"""Order-insensitive comparison of a Spark result with a pandas frame."""

from __future__ import annotations

import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if hasattr(v, "asDict"):
        return str(v.asDict(recursive=True))
    if isinstance(v, dict):
        return str(v)
    return v


def rows_of(df) -> list[tuple]:
    if isinstance(df, pd.DataFrame):
        recs = df.astype(object).where(df.notna(), None).itertuples(index=False, name=None)
        return [tuple(_norm(v) for v in r) for r in recs]
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def _key(row):
    return tuple((v is None, str(round(v, 6)) if isinstance(v, float) else str(v)) for v in row)


def assert_same_rows(actual, expected, rel: float = 1e-9, abs_tol: float = 1e-9, columns=None):
    a = sorted(rows_of(actual), key=_key)
    e = sorted(rows_of(expected), key=_key)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for i, (x, y) in enumerate(zip(ra, re_)):
            if isinstance(x, float) and isinstance(y, (float, int)) and not isinstance(y, bool):
                assert math.isclose(x, float(y), rel_tol=rel, abs_tol=abs_tol), f"col {i}: {x} != {y} in {ra} vs {re_}"
            elif isinstance(y, float) and isinstance(x, int) and not isinstance(x, bool):
                assert math.isclose(float(x), y, rel_tol=rel, abs_tol=abs_tol), f"col {i}: {x} != {y}"
            else:
                assert x == y, f"col {i}: {x!r} != {y!r} in {ra} vs {re_}"
