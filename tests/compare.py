"""Compare two results as sets of rows, ignoring row order.

Rows are matched on their non-float columns; float columns must agree within
a relative or absolute tolerance, because engines sum and multiply in
different orders.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, tuple):
        return list(v)
    return v


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        a, b = float(a), float(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= max(abs_, rel * max(abs(a), abs(b)))
    return a == b


def assert_same_rows(cols_got, rows_got, cols_want, rows_want, rel=1e-9, abs_=1e-9) -> None:
    assert list(cols_got) == list(cols_want), (list(cols_got), list(cols_want))
    got = [[_norm(v) for v in r] for r in rows_got]
    want = [[_norm(v) for v in r] for r in rows_want]
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    sample = want or got
    exact = [i for i in range(len(cols_want)) if not any(isinstance(r[i], float) for r in sample)]

    def key(r):
        return tuple((r[i] is None, str(r[i])) for i in exact)

    got.sort(key=key)
    want.sort(key=key)
    bad = []
    for g, w in zip(got, want):
        for i, c in enumerate(cols_want):
            if not _close(g[i], w[i], rel, abs_):
                bad.append((c, [w[j] for j in exact][:4], g[i], w[i]))
                break
    assert not bad, f"{len(bad)} differing rows, e.g. {bad[:4]}"
