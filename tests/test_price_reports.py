"""Price reports over small tables, with expected rows written by hand: ties, repeated keys, NULLs and half-way rounding."""

from __future__ import annotations

import pytest

from tables import day, table, values
from tickwise.operators import prices


@pytest.fixture
def listings(spark):
    return table(spark, "listings", "stock_id symbol is_active", (1, "AAA", True), (2, "BBB", True), (3, "CCC", None), (4, "DDD", True))


def test_newest_bars(spark, listings):
    bars = table(spark, "daily_bars", "price_id stock_id price_date close_price daily_return",
                 (1, 1, day(1), 5, None), (2, 1, day(3), 6, 20), (4, 1, day(3), 7, 1), (3, 1, day(2), 8, None), (5, 3, day(9), 9, None))
    assert values(prices.latest_price(listings, bars, "AAA")) == [("AAA", day(3), 7, 1)]  # the larger id of a repeated day
    assert values(prices.latest_price(listings, bars, "CCC")) == [("CCC", day(9), 9, None)]
    assert values(prices.latest_price(listings, bars, "DDD")) == values(prices.latest_price(listings, bars, "ZZZ")) == []
    newest = prices.latest_prices(listings, bars).select("symbol", "price_date", "close_price")
    assert values(newest) == [("AAA", day(3), 6), ("AAA", day(3), 7)]
    ranked = prices.latest_n_per_stock(listings, bars, ["AAA", "CCC"], 3).select("symbol", "recency_rank", "close_price")
    assert sorted(values(ranked)) == [("AAA", 1, 7), ("AAA", 2, 6), ("AAA", 3, 8), ("CCC", 1, 9)]
    first = prices.recent_prices(listings, bars, ["CCC", "AAA"], limit=3).select("symbol", "close_price")
    assert values(first) == [("AAA", 7), ("AAA", 6), ("AAA", 8)]


def test_stock_performance(spark, listings):
    bars = table(spark, "daily_bars", "price_id stock_id price_date close_price volume",
                 (1, 1, day(1), 1, 1), (2, 1, day(2), 2, None), (3, 1, day(2), 6, 2), (4, 3, day(1), 1, 1))
    found = prices.stock_performance(listings, bars).orderBy("symbol")
    assert values(found.select("symbol", "trading_days", "last_date", "avg_price", "avg_volume", "avg_daily_return")) == [
        ("AAA", 3, day(2), 3, 1.5, None), ("BBB", 0, None, None, None, None), ("DDD", 0, None, None, None, None)]


def test_recent_returns(spark, listings):
    bars = table(spark, "daily_bars", "price_id stock_id price_date close_price",
                 (1, 1, day(4), 1), (2, 1, day(5), 80), (3, 1, day(6), 80.1), (4, 1, day(7), 0), (5, 1, day(8), 5))
    found = prices.recent_returns(listings, bars, ["AAA"], day(10), days=5)
    assert values(found.drop("symbol")) == [  # the bar before the window is no previous close; 0.125 rounds up
        (day(8), 5, 0, None), (day(7), 0, 80.1, -100), (day(6), 80.1, 80, 0.13), (day(5), 80, None, None)]


def test_top_volume(spark, listings):
    bars = table(spark, "daily_bars", "price_id stock_id price_date close_price volume",
                 (1, 2, day(20), 1, 2), (2, 1, day(20), 1, 1), (3, 1, day(21), 1.01, 2), (4, 3, day(20), 3, None), (5, 4, day(5), 3, 999))
    found = prices.top_volume(listings, bars, day(40), days=30, k=3).drop("company_name")
    assert values(found) == [("CCC", 1, None, 3), ("AAA", 2, 2, 1.01), ("BBB", 1, 2, 1)]


def test_volatility(spark, listings):
    bars = table(spark, "daily_bars", "price_id stock_id price_date close_price daily_return",
                 (1, 1, day(20), 1, 1), (2, 1, day(21), 1, 3), (3, 1, day(22), 1, None), (4, 1, day(2), 1, 50), (5, 2, day(20), 1, 5),
                 (6, 3, day(20), 1, None))
    found = prices.volatility(listings, bars, day(100), days=90).drop("company_name")
    assert values(found) == [("BBB", 1, 5, None, 5, 5), ("AAA", 2, 2, 1.4142, 1, 3)]


def test_trend_compares_unrounded_means(spark, listings):
    flat = [(stock * 100 + d, stock, day(d), 1) for stock in (1, 2, 4) for d in range(1, 11)]
    bars = table(spark, "daily_bars", "price_id stock_id price_date close_price", *flat,
                 (1, 1, day(20), 2), (2, 2, day(20), 0.5), (3, 4, day(20), 1))
    assert values(prices.sma_trend(listings, bars, day(45), days=30)) == [
        ("AAA", day(20), 2, 1.1, 1.09, "Bullish"), ("BBB", day(20), 0.5, 0.95, 0.95, "Bearish"), ("DDD", day(20), 1, 1, 1, "Neutral")]
