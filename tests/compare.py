"""Row-set comparison of Spark results with expected rows, tolerant on doubles."""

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
    if isinstance(v, Decimal):
        return v
    if isinstance(v, bool) or v is None or isinstance(v, (int, str, bytes, dt.date)):
        return v
    if isinstance(v, float):
        return v
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else f"{v:.6g}"))
        elif v is None:
            out.append((0, ""))
        else:
            out.append((1, repr(v)))
    return out


def _close(a, b, rel):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, Decimal) or isinstance(b, Decimal):
        return a is not None and b is not None and Decimal(a) == Decimal(b)
    return a == b


def rows_of(df_or_rows):
    rows = df_or_rows.collect() if hasattr(df_or_rows, "collect") else df_or_rows
    return [tuple(_norm(v) for v in r) for r in rows]


def assert_same_rows(actual, expected, rel: float = 1e-9, key_columns: int | None = None):
    """Multiset equality; doubles compared with ``rel`` relative tolerance.

    With ``key_columns`` rows are matched on their first columns (exact),
    which keeps the comparison independent of float formatting.
    """
    a, e = rows_of(actual), rows_of(expected)
    assert len(a) == len(e), f"row counts differ: {len(a)} != {len(e)}"
    if key_columns:
        ea = {r[:key_columns]: r for r in e}
        assert len(ea) == len(e), "expected keys are not unique"
        for r in a:
            k = r[:key_columns]
            assert k in ea, f"unexpected row {r}"
            assert _close(r, ea[k], rel), f"row differs:\n  got  {r}\n  want {ea[k]}"
        return
    a, e = sorted(a, key=_sort_key), sorted(e, key=_sort_key)
    for x, y in zip(a, e):
        assert _close(x, y, rel), f"row differs:\n  got  {x}\n  want {y}"
