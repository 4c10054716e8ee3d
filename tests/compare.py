"""Order-insensitive comparison of job output with expected rows."""

from __future__ import annotations

import datetime as dt
import math


def _key(v):
    """Coarse sort key: floats rounded so near-equal values sort together."""
    if isinstance(v, dt.datetime):
        return _norm(v)
    if isinstance(v, (float, int)) and not isinstance(v, bool):
        return ("f", round(float(v), 2)) if not (isinstance(v, float) and math.isnan(v)) else ("nan",)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_key(x) for x in v))
    return _norm(v)


def _close(a, b):
    if a[0] == "f" and b[0] == "f":
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-6)
    if a[0] == "l" and b[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(x, y) for x, y in zip(a[1], b[1]))
    return a == b


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if isinstance(v, int) and not isinstance(v, bool):
        return ("f", float(v))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("d", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    if v is None:
        return ("n",)
    return ("s", str(v))


def rows_of(df):
    return [r.asDict(recursive=True) for r in df.collect()]


def assert_same_rows(got, want, columns=None):
    """Multiset equality of row dicts over ``columns`` (all of ``want``'s keys by default)."""
    if want and columns is None:
        columns = list(want[0].keys())
    columns = columns or (list(got[0].keys()) if got else [])
    g = [x for _, x in sorted(((tuple(_key(r.get(c)) for c in columns), tuple(_norm(r.get(c)) for c in columns)) for r in got), key=lambda p: p[0])]
    w = [x for _, x in sorted(((tuple(_key(r.get(c)) for c in columns), tuple(_norm(r.get(c)) for c in columns)) for r in want), key=lambda p: p[0])]
    same = len(g) == len(w) and all(all(_close(a, b) for a, b in zip(x, y)) for x, y in zip(g, w))
    if not same:
        gs, ws = set(g), set(w)
        extra = [x for x in g if x not in ws][:5]
        missing = [x for x in w if x not in gs][:5]
        raise AssertionError(
            f"{len(g)} rows vs {len(w)} expected; columns {columns}\nunexpected: {extra}\nmissing: {missing}"
        )
