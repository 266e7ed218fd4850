"""The cleaning stage against a plain-Python implementation of its rules, on generated odd rows."""

from __future__ import annotations

import datetime as dt
import math
import random
import re
from decimal import Decimal

from tickwise.operators import clean
from tickwise.schemas import RAW_BARS

from compare import diff


def generated_rows(n: int, seed: int = 11):
    """Made-up raw bars: mostly valid, with NULLs, bad symbols and dates, broken prices and repeated keys."""
    rng = random.Random(seed)
    symbols = ["ABC", "XYZ", "abc", " ABC", "BRK.B", "ABCDEF", None]
    dates = ["2024-01-0%d" % d for d in range(1, 10)] + ["2024/01/03", "2024-02-30", "2024-01-05 ", None]
    base = dt.datetime(2024, 3, 1)
    rows = []
    for _ in range(n):
        close = Decimal(rng.choice(["10.0000", "10.5000", "11.2500", "0.0000", "-1.0000"])) if rng.random() < 0.97 \
            else None
        low = Decimal(rng.choice(["9.0000", "9.5000", "0.0000"]))
        high = Decimal(rng.choice(["12.0000", "11.0000", "10.2500"]))
        open_ = Decimal(rng.choice(["10.0000", "10.2500", "11.0000"])) if rng.random() < 0.95 else None
        volume = rng.choice([100, 0, None, -1, 5000])
        symbol = rng.choice(symbols) if rng.random() < 0.3 else "ABC"
        rows.append((rng.choice([1, 2, 3]), symbol, rng.choice(dates), open_, high, low, close, volume,
                     base + dt.timedelta(hours=rng.choice([0, 1, 2, 2, 5]))))
    return rows


def z(x):
    return x if x is not None else 0


def is_valid(r):
    _, symbol, date, o, h, lo, c, v, _ = r
    if symbol is None or not re.fullmatch(r"[A-Z]{1,5}", symbol):
        return False
    if not (z(o) > 0 and z(h) > 0 and z(lo) > 0 and z(c) > 0):
        return False
    if not (z(h) >= z(lo) and z(h) >= z(o) and z(h) >= z(c) and z(lo) <= z(o) and z(lo) <= z(c)):
        return False
    if z(v) < 0 or date is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", date):
        return False
    try:
        dt.date.fromisoformat(date)
    except ValueError:
        return False
    return c is not None and c > 0


def r4(x):
    return math.floor(x * 10000.0 + 0.5) / 10000.0


def expected_clean(rows):
    best = {}
    for r in rows:
        if not is_valid(r):
            continue
        key = (r[0], dt.date.fromisoformat(r[2]))
        order = (r[8], r[6], r[3], r[4], r[5], r[7] is not None, r[7] if r[7] is not None else 0, r[1])
        if key not in best or order < best[key][0]:
            best[key] = (order, r)
    out, prev = [], {}
    for (sid, day), (_, r) in sorted(best.items()):
        o, h, lo, c = (float(x) for x in (r[3], r[4], r[5], r[6]))
        p = prev.get(sid)
        ret = r4((c - p) / p * 100) if p is not None and p > 0 else 0.0
        out.append((sid, r[1], day, o, h, lo, c, r[7], r4(c - o), r4((c - o) / o * 100), ret, r[8]))
        prev[sid] = c
    return out


def test_clean_matches_plain_python(spark):
    rows = generated_rows(3000)
    df = spark.createDataFrame(rows, RAW_BARS).repartition(4)
    valid, rejected = clean.split_valid(df)
    assert valid.count() + rejected.count() == len(rows)
    assert rejected.count() == sum(1 for r in rows if not is_valid(r))
    assert not diff(clean.clean_bars(df).collect(), expected_clean(rows))
