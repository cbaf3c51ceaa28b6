"""Compare a Spark result with the rows its SQL statement gives, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

REL_TOL = 1e-9
ABS_TOL = 1e-9


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.date().isoformat() if v.time() == dt.time(0) else v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, Decimal):
        return float(v)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, bool):
            out.append((1, str(v)))
        elif isinstance(v, (int, float)):
            out.append((2, float(f"{v:.6g}") if math.isfinite(v) else v))
        else:
            out.append((3, str(v)))
    return out


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=REL_TOL, abs_tol=ABS_TOL)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def normalize(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_sort_key)


def diff_rows(spark_rows, ref_rows, limit: int = 5) -> list[str]:
    """Differences between two row multisets (empty when they match)."""
    a, b = normalize(spark_rows), normalize(ref_rows)
    problems = []
    if len(a) != len(b):
        problems.append(f"row counts differ: spark {len(a)} vs expected {len(b)}")
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(_close(p, q) for p, q in zip(x, y)):
            problems.append(f"spark {x}\n  sql {y}")
            if len(problems) >= limit:
                break
    return problems
