"""Correlations of returns, on closes made up for the tests."""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pytest

from tables import day
from tickwise.operators.correlations import return_correlations


def correlated(spark, closes: dict, **options):
    """``closes``: per stock the closes by day of January."""
    rows = [(stock, day(d), float(close)) for stock, series in closes.items() for d, close in series.items()]
    found = return_correlations(spark.createDataFrame(rows, "stock_id long, price_date date, close_price double"), **options)
    return {(r.stock_a, r.stock_b): (r.common_days, r.correlation) for r in found.collect()}


def test_opposite_flat_and_interrupted_stocks(spark):
    closes = {
        1: {1: 100, 2: 110, 3: 99, 4: 108.9},
        2: {1: 50, 2: 45, 3: 49.5, 4: 44.55},                 # falls when stock 1 rises, by the same share
        3: {1: 7, 2: 7, 3: 7, 4: 7},                          # never moves
        4: {1: 10, 3: 11, 4: 12},                             # no bar on the 2nd, so its first return spans two days
        5: {1: 20, 3: 30, 4: 20},
        6: {1: 10, 2: 0, 3: 10, 4: 11},                       # a close of 0 gives no return, nor does the next bar
        7: {1: 5},
    }
    found = correlated(spark, closes)
    assert found.keys() == {(1, 2), (1, 3), (2, 3), (4, 5)}
    assert found[1, 2] == (3, pytest.approx(-1)) and found[4, 5] == (2, pytest.approx(1))
    assert found[1, 3] == found[2, 3] == (3, None)


def test_a_small_change_among_large_equal_returns(spark):
    """Sums of squares alone would lose the difference between such returns."""
    grow = lambda *rates: dict(enumerate(np.cumprod([1.0, *rates]), 1))
    closes = {1: grow(9, *[2] * 5, 2 + 1e-9), 2: {d: c for d, c in grow(1, 3, 4, 3, 4, 3, 5).items() if d > 1}}
    (n, found), = correlated(spark, closes).values()
    returns = [[s[d + 1] / s[d] - 1 for d in range(2, 8)] for s in closes.values()]
    assert n == 6 and found == pytest.approx(np.corrcoef(returns)[0, 1], abs=1e-6)


@pytest.mark.parametrize("block_stocks", [3, 100])
def test_every_pair_in_any_blocks(spark, block_stocks):
    draw = np.random.default_rng(5)
    closes = {s: {d: 50 + 20 * draw.random() for d in range(1, 29) if draw.random() < 0.8} for s in range(1, 16)}
    returns = {s: {(a, b): own[b] / own[a] - 1 for a, b in zip(list(own), list(own)[1:])} for s, own in closes.items()}
    expected = {}
    for a, b in combinations(returns, 2):
        common = sorted(returns[a].keys() & returns[b].keys())
        if len(common) >= 2:
            expected[a, b] = len(common), np.corrcoef([[returns[s][d] for d in common] for s in (a, b)])[0, 1]
    found = correlated(spark, closes, block_stocks=block_stocks)
    assert found.keys() == expected.keys()
    for pair, (n, value) in expected.items():
        assert found[pair][0] == n and math.isclose(found[pair][1], value, abs_tol=1e-9)


def test_no_bars(spark):
    assert correlated(spark, {}) == {}
