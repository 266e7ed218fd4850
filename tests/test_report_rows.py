"""Reports over small tables, with expected rows written by hand: ties, repeated keys, NULLs and half-way rounding."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tables import day, table, values
from tickwise.operators import dashboard, prices, quality
from tickwise.schemas import TABLES


def listings(spark):
    return table(spark, "listings", "stock_id symbol company_name is_active", (1, "AAA", "Aa", True), (2, "BBB", "Bb", True),
                 (3, "CCC", "Cc", None), (4, "DDD", None, True), (5, "EEE", "Ee", False))


def test_stock_comparison(spark):
    bars = table(spark, "daily_bars", "price_id stock_id price_date close_price volume",
                 (1, 1, day(1), 5, 1), (2, 1, day(2), 6, None), (3, 1, day(2), 6, None), (4, 1, day(2), 7, None),
                 (5, 2, day(9), 8, 2), (6, 3, day(9), 9, 2), (7, 5, day(9), 9, 2))
    rsi = table(spark, "indicator_values", "indicator_id stock_id indicator_date indicator_type indicator_value",
                (1, 1, day(1), "rsi", 40), (2, 1, day(2), "RSI", 50), (3, 1, day(2), "Rsi", 60), (4, 1, day(3), "SMA", 70),
                (5, 5, day(3), "RSI", 80))
    found = dashboard.stock_comparison(listings(spark), bars, rsi).select("symbol", "close_price", "volume", "rsi_value", "price_date")
    assert values(found) == [("AAA", 6, None, 60, day(2)), ("AAA", 7, None, 60, day(2)), ("BBB", 8, 2, None, day(9))]
    assert values(dashboard.latest_rsi(listings(spark), rsi)) == [("AAA", 60, day(2))]


def test_ytd_performance(spark):
    last_year = dt.date(2025, 6, 1)
    bars = table(spark, "daily_bars", "price_id stock_id price_date close_price",
                 (1, 1, last_year, 1), (2, 1, day(5), 8), (3, 1, day(5), 16), (4, 1, day(9), 9), (5, 1, day(9), 10),
                 (6, 2, last_year, 3), (7, 3, day(7), 80), (8, 3, day(8), 80.1), (9, 4, day(7), 800), (10, 4, day(8), 799.96),
                 (11, 5, day(3), 4), (12, 5, dt.date(2027, 2, 1), 5))
    found = prices.ytd_performance(listings(spark), bars, day(365))
    pairs = [("AAA", 8, 9, 12.5), ("AAA", 8, 10, 25), ("AAA", 16, 9, -43.75), ("AAA", 16, 10, -37.5)]
    others = [("CCC", 80, 80.1, 0.13), ("DDD", 800, 799.96, -0.01), ("EEE", 4, 5, 25)]  # 0.125 and -0.005 round away from zero
    got = values(found.select("symbol", "ytd_open", "current_price", "ytd_return_pct"))
    assert sorted(got) == sorted(pairs + others) and [r[3] for r in got] == sorted((r[3] for r in got), reverse=True)
    assert {(r.symbol, r.ytd_start_date, r.last_date) for r in found.collect()} == {
        ("AAA", day(5), day(9)), ("CCC", day(7), day(8)), ("DDD", day(7), day(8)), ("EEE", day(3), dt.date(2027, 2, 1))}


def test_moving_average_as_of(spark):
    bars = table(spark, "daily_bars", "price_id stock_id price_date close_price",
                 (1, 1, day(1), 1), (2, 1, day(3), 2), (9, 1, day(3), 4), (3, 1, day(5), 100), (4, 2, day(1), 7))
    snapshots = table(spark, "fundamentals", "overview_id stock_id overview_date",
                      (1, 1, day(3)), (2, 1, day(3)), (3, 1, day(4)), (4, 3, day(4)), (5, 2, dt.date(2025, 1, 1)))
    found = {(r.overview_id, r.time_period): r.moving_average for r in prices.moving_average_as_of(snapshots, bars, (1, 2, 50)).collect()}
    own = {1: 4.0, 2: 3.0, 50: 7 / 3}  # the larger id of a repeated day is the newer bar
    assert found == {(i, n): own[n] if i < 4 else None for i in range(1, 6) for n in own}


def test_sma_crossovers(spark):
    rows = [(1, 1, 10, 20), (1, 2, 21, 20), (1, 3, 20, 20), (1, 4, 19, 20), (1, 5, 21, 20), (1, 6, 19, 20), (1, 7, None, 20), (1, 8, 30, 20)]
    long = [(i * 10 + k, s, day(d), kind, n, v) for i, (s, d, a, b) in enumerate(rows)
            for k, (kind, n, v) in enumerate([("SMA", 50, a), ("sma", 200, b), ("SMA", 50, a and a - 5)]) if v is not None]
    table_ = table(spark, "indicator_values", "indicator_id stock_id indicator_date indicator_type time_period indicator_value", *long)
    found = dashboard.sma_crossovers(listings(spark), table_, day(6), days=4)
    golden, death, none = "Golden Cross (Bullish)", "Death Cross (Bearish)", "No Cross"
    assert values(found.select("symbol", "indicator_date", "crossover_signal")) == [
        ("AAA", day(6), death), ("AAA", day(5), golden), ("AAA", day(4), none), ("AAA", day(3), none), ("AAA", day(2), golden)]


def test_key_violations(spark):
    tables = {name: table(spark, name, "") for name in TABLES}
    tables["daily_bars"] = table(spark, "daily_bars", "price_id stock_id price_date", (1, 1, day(1)), (2, 1, day(1)), (2, 1, day(1)),
                                 (3, 1, day(2)), (3, 2, day(1)), (3, 2, None), (None, 2, None))
    tables["listings"] = table(spark, "listings", "stock_id symbol", (1, "A"), (2, "a"), (3, "A"), (4, "A "))
    tables["indicator_values"] = table(spark, "indicator_values", "indicator_id stock_id indicator_date indicator_type time_period series_type",
                                       (1, 1, day(1), "MACD", None, "line"), (2, 1, day(1), "MACD", None, "line"),
                                       (3, 1, day(1), "SMA", 10, "close"), (4, 1, day(1), "SMA", 10, "close"))
    found = quality.key_violations(tables)
    assert found.count() == 10
    assert values(found.filter(F.col("excess_rows") > 0)) == [
        ("listings", "symbol", 1, 1), ("daily_bars", "price_id", 2, 3), ("daily_bars", "stock_id,price_date", 1, 2),
        ("indicator_values", "stock_id,indicator_date,indicator_type,time_period,series_type", 1, 1)]
