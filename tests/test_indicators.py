"""Indicator values: golden series, a direct recomputation, invariants and warm-up lengths."""

from __future__ import annotations

import datetime as dt
import math
from functools import reduce
from itertools import accumulate, pairwise
from operator import add

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickwise.operators import indicators
from tickwise.sources.tables import read_table

START = dt.date(2020, 1, 1)


def series_df(spark, closes, stock_id=7):
    rows = [(stock_id, START + dt.timedelta(days=i), float(c)) for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, "stock_id long, price_date date, close_price double")


def by_bar(df):
    return {i + 1: r.asDict() for i, r in enumerate(df.orderBy("price_date").collect())}


ZIGZAG = [95 + (7 * i) % 11 + i // 4 for i in range(40)]


def test_zigzag_golden_values(spark):
    bars = by_bar(indicators.with_indicators(series_df(spark, ZIGZAG)))
    expected = {
        15: dict(close_price=108, sma_10=101.9, ema_12=102.2651, ema_26=None, macd_line=None, rsi=58.9),
        20: dict(close_price=100, sma_10=102.9, ema_12=102.7931, rsi=51.38, bb_middle=101.9, bb_upper=108.9114,
                 bb_lower=94.8886),
        26: dict(sma_10=104.7, ema_12=104.8585, ema_26=102.7692, macd_line=2.0893, macd_signal=None, rsi=57.51,
                 bb_middle=103.6, bb_upper=110.7944, bb_lower=96.4056),
        34: dict(sma_10=106.6, ema_12=105.8206, ema_26=104.3882, macd_line=1.4324, macd_signal=1.8928,
                 macd_histogram=-0.4604, rsi=49.74, bb_middle=105.5, bb_upper=112.0879, bb_lower=98.9121),
        40: dict(close_price=113, sma_10=108.2, ema_12=108.4642, ema_26=106.4289, macd_line=2.0353,
                 macd_signal=1.8784, macd_histogram=0.1569, rsi=55.4, bb_middle=107.2, bb_upper=114.4277,
                 bb_lower=99.9723),
    }
    for bar, values in expected.items():
        for col, want in values.items():
            assert bars[bar][col] == want, (bar, col, bars[bar][col], want)


def test_ramp_and_flat_series(spark):
    ramp = by_bar(indicators.with_indicators(series_df(spark, range(1, 41))))
    assert ramp[10]["sma_10"] == 5.5
    assert ramp[12]["ema_12"] == 6.5
    assert ramp[26]["ema_26"] == 13.5
    assert ramp[15]["rsi"] == 100.0
    assert (ramp[20]["bb_middle"], ramp[20]["bb_upper"], ramp[20]["bb_lower"]) == (10.5, 22.0326, -1.0326)
    assert ramp[20]["bb_width"] == 23.0651

    flat = by_bar(indicators.with_indicators(series_df(spark, [100] * 200)))
    last = flat[200]
    assert last["rsi"] == 100.0 and last["rsi_signal"] == "OVERBOUGHT"
    assert last["bb_position"] == "ABOVE_UPPER"
    assert last["trend_signal"] == "NEUTRAL"
    assert last["macd_signal_interpretation"] is None
    assert last["cross_signal"] is None


def test_first_non_null_bar(spark):
    bars = by_bar(indicators.with_indicators(series_df(spark, [100 + math.sin(i) * 5 for i in range(220)])))
    first = {"sma_10": 10, "sma_20": 20, "sma_50": 50, "sma_200": 200, "ema_12": 12, "ema_26": 26, "rsi": 15,
             "bb_middle": 20, "bb_upper": 20, "bb_lower": 20, "bb_width": 20, "macd_line": 26, "macd_signal": 34,
             "macd_histogram": 34}
    for col, n in first.items():
        assert bars[n - 1][col] is None and bars[n][col] is not None, col


def r(x, places):
    s = 10.0 ** places
    return math.floor(x * s + 0.5) / s


def seeded(values, n, step):
    """The plain mean of the first ``n`` values, then one step per later value; None before there are ``n``."""
    means = accumulate(values[n:], step, initial=reduce(add, values[:n]) / n) if len(values) >= n else []
    return [None] * min(n - 1, len(values)) + list(means)


def rounded(values, places=4):
    return [None if v is None else r(v, places) for v in values]


def direct(closes):
    """The indicators as whole series, each from its definition."""
    towards = lambda n: lambda mean, x: (x - mean) * (2 / (n + 1)) + mean
    out = {f"sma_{n}": [None if i < n else r(reduce(add, closes[i - n:i]) / n, 4) for i in range(1, len(closes) + 1)]
           for n in (10, 20, 50, 200)}
    out |= {f"ema_{n}": rounded(seeded(closes, n, towards(n))) for n in (12, 26)}
    line = [r(a - b, 4) for a, b in zip(out["ema_12"], out["ema_26"]) if b is not None]
    signal = rounded(seeded(line, 9, towards(9)))
    late = lambda values: [None] * (len(closes) - len(values)) + values
    out |= {"macd_line": late(line), "macd_signal": late(signal),
            "macd_histogram": late([None if s is None else r(x - s, 4) for x, s in zip(line, signal)])}
    moves = [b - a for a, b in pairwise(closes)]
    up, down = (seeded([max(sign * m, 0.0) for m in moves], 14, lambda mean, x: (mean * 13 + x) / 14) for sign in (1, -1))
    strength = [None if d is None else 100.0 if d == 0 else r(100 - 100 / (1 + u / d), 2) for u, d in zip(up, down)]
    return [dict(zip(out, row)) for row in zip(*out.values())], late(strength)


def test_matches_direct_recomputation_on_stored_prices(spark, sf01):
    series = indicators.series_from_daily_bars(read_table(spark, sf01, "daily_bars"))
    got = indicators.with_indicators(series).orderBy("stock_id", "price_date").collect()
    by_stock = {}
    for row in got:
        by_stock.setdefault(row.stock_id, []).append(row)
    cols = ["sma_10", "sma_20", "sma_50", "sma_200", "ema_12", "ema_26", "macd_line", "macd_signal",
            "macd_histogram", "rsi"]
    checked = 0
    for rows in by_stock.values():
        for row, want, rsi in zip(rows, *direct([x.close_price for x in rows])):
            want["rsi"] = rsi
            for c in cols:
                assert row[c] == want[c], (row.stock_id, row.price_date, c, row[c], want[c])
                checked += 1
    assert checked > 10_000


def test_independent_of_row_order_and_partitioning(spark, sf01):
    series = indicators.series_from_daily_bars(read_table(spark, sf01, "daily_bars"))
    a = indicators.with_indicators(series).collect()
    shuffled = series.orderBy(F.rand(3)).repartition(5)
    b = indicators.with_indicators(shuffled).collect()
    assert sorted(a) == sorted(b)


@pytest.mark.parametrize("cut", [30, 120])
def test_appending_bars_never_changes_earlier_values(spark, cut):
    closes = [100 + ((i * 37) % 23) - i * 0.1 for i in range(150)]
    full = by_bar(indicators.with_indicators(series_df(spark, closes)))
    prefix = by_bar(indicators.with_indicators(series_df(spark, closes[:cut])))
    for bar in range(1, cut + 1):
        assert prefix[bar] == full[bar]
