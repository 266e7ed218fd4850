"""Result comparison used by the tests: multisets of rows with normalized values."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("n", v.normalize() if v == v else v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", decimal.Decimal(v).normalize())
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    return ("o", v)


def _close(a, b, rel):
    if a[0] == "f" and b[0] in ("f", "n"):
        return math.isclose(a[1], float(b[1]), rel_tol=rel, abs_tol=rel)
    if b[0] == "f" and a[0] == "n":
        return math.isclose(float(a[1]), b[1], rel_tol=rel, abs_tol=rel)
    return a == b


def rows_of(result) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in result]


def diff(spark_rows, oracle_rows, rel: float = 0.0, limit: int = 5) -> list[str]:
    """Differences between two row multisets; empty when they match.

    Doubles compare exactly unless ``rel`` is given.
    """
    a = rows_of(spark_rows)
    b = rows_of(oracle_rows)
    problems = []
    if len(a) != len(b):
        problems.append(f"row counts differ: {len(a)} vs {len(b)}")
    if rel == 0.0:
        ca, cb = Counter(a), Counter(b)
        only_a = list((ca - cb).elements())
        only_b = list((cb - ca).elements())
        for r in only_a[:limit]:
            problems.append(f"only in result: {r}")
        for r in only_b[:limit]:
            problems.append(f"only in oracle: {r}")
        return problems
    def key(r):
        return tuple(repr(x[1]) if x[0] != "f" else "" for x in r)

    a_sorted, b_sorted = sorted(a, key=key), sorted(b, key=key)
    for ra, rb in zip(a_sorted, b_sorted):
        if len(ra) != len(rb) or not all(_close(x, y, rel) for x, y in zip(ra, rb)):
            problems.append(f"rows differ: {ra} vs {rb}")
            if len(problems) > limit:
                break
    return problems
