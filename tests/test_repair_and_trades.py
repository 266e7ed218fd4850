"""Request plans, recovered bars, reconciliation, indicator migration, trades and sector indices, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from tables import day, table, values
from tickwise.operators import clean, indicators, reconcile, strategies
from tickwise.sources.tables import read_table

WHEN = dt.datetime(2026, 2, 1)


def test_recovered_bars(spark):
    listings = table(spark, "listings", "stock_id symbol", (1, "ABCD.B"), (2, "GOOD"))
    bar = lambda stock, symbol, date, close, hour=1: (stock, symbol, date, close, close, close, close, 5, WHEN.replace(hour=hour))
    raw = table(spark, "raw_bars", "stock_id symbol price_date open_price high_price low_price close_price volume extraction_timestamp",
                bar(1, "ABCD.B", "2026-01-02", 10), bar(1, "ABCD.B", " 2026/01/05 ", 11, 2), bar(1, "ABCD.B", "2026-01-05", 12, 3),
                bar(2, "GOOD", "2026-01-02", 20), bar(2, "good", "2026-01-02", 21), bar(2, None, "2026/01/05", 30), bar(2, "GOOD", "2026-01-06", 15),
                bar(2, "good", "2026-02-31", 9), bar(2, "good", "2026-01-07", -9), bar(3, "x", "2026-01-07", 9))
    kept, rejected = reconcile.recover_rejected(clean.with_validation(raw), listings)
    found = kept.orderBy("stock_id", "price_date").select("stock_id", "symbol", "price_date", "close_price", "daily_return", "recovered")
    assert values(found) == [(1, "ABCD.B", day(2), 10, 0, True), (1, "ABCD.B", day(5), 11, 10, True), (2, "GOOD", day(2), 20, 0, False),
                             (2, "GOOD", day(5), 30, 50, True), (2, "GOOD", day(6), 15, -50, False)]
    assert sorted((r.stock_id, r.symbol, r.price_date) for r in rejected.collect()) == [
        (2, "good", "2026-01-07"), (2, "good", "2026-02-31"), (3, "x", "2026-01-07")]


def test_reconciled_bars(spark):
    raw = table(spark, "raw_bars", "stock_id symbol price_date open_price high_price low_price close_price volume extraction_timestamp",
                *[(1, "AAA", str(day(d)), 5, 6, 4, 5, None, WHEN) for d in range(1, 6)])
    fields = "price_id stock_id price_date open_price high_price low_price close_price volume"
    stored = table(spark, "daily_bars", fields, (1, 1, day(1), 5, 6, 4, 5, None), (2, 1, day(1), 5, 6, 4, 5, None), (3, 1, day(2), 5, 6, 4, 5, 7),
                   (4, 1, day(3), 5, 6, 4, 5, None), (5, 1, day(3), None, 6, 4, 5.0001, None), (6, 1, day(9), 5, 6, 4, 5, None))
    found = reconcile.reconcile_bars(clean.clean_bars(raw), stored).orderBy("price_date")
    assert values(found) == [(1, day(2), "different", "volume", 1), (1, day(3), "different", "open_price,close_price", 2),
                             (1, day(4), "missing", None, 0), (1, day(5), "missing", None, 0), (1, day(9), "extra", None, 1)]


def test_migrated_indicators(spark):
    fields = "indicator_id stock_id indicator_date indicator_type indicator_value time_period series_type created_at"
    old = lambda i, kind, value, period=None, series="close", stock=1, hour=1: (
        i, stock, day(1), kind, value, period, series, WHEN.replace(hour=hour))
    rows = [old(1, "sma", 5, 10), old(2, "SMA", 6, 10, None), old(3, "SMA", 7, 10, hour=0), old(4, "rsi", 50), old(5, "rsi", 50),
            old(6, "bb", 3), old(7, "bb", 1), old(8, "bb", 2), old(9, "bb", 2), old(10, "macd", 1), old(11, "MACD", 1, None, None),
            old(12, "MACD", 1, None, "line"), old(13, "bb", 1, stock=2), old(14, "bb", 2, stock=2), old(15, "BOLLINGER", 2, 20, None, 2)]
    stored = table(spark, "indicator_values", fields, *rows)
    kept, unknown = reconcile.migrate_indicators(stored)
    expected = [(2, "SMA", 6, 10, "close"), (5, "RSI", 50, 14, "close"), (6, "BOLLINGER", 3, 20, "upper"),
                (7, "BOLLINGER", 1, 20, "lower"), (9, "BOLLINGER", 2, 20, "middle"), (12, "MACD", 1, None, "line")]
    columns = ["indicator_id", "indicator_type", "indicator_value", "time_period", "series_type"]
    assert sorted(values(kept.select(*columns))) == expected
    assert sorted(r.indicator_id for r in unknown.collect()) == [10, 11, 13, 14, 15]
    again, none = reconcile.migrate_indicators(kept)
    assert sorted(values(again.select(*columns))) == expected and none.count() == 0


def test_signal_trades_follow_the_labels(spark, sf01):
    """A walk over each stock's labelled bars, with one position at a time."""
    series = indicators.series_from_daily_bars(read_table(spark, sf01, "daily_bars"))
    stocks: dict = {}
    for r in indicators.with_indicators(series).orderBy("stock_id", "price_date").collect():
        stocks.setdefault(r.stock_id, []).append(r)
    expected = []
    for stock, bars in stocks.items():
        for name, (buy, sell) in strategies.TRADES.items():
            trades, entry = [], None
            for i, bar in enumerate(bars):
                if entry is None and bar[name] == buy:
                    entry = i
                elif entry is not None and bar[name] == sell:
                    trades.append((entry, i, bar))
                    entry = None
            if entry is not None:
                trades.append((entry, len(bars) - 1, None))
            for start, stop, sold in trades:
                paid, got = bars[start].close_price, bars[stop].close_price
                expected.append((stock, name, bars[start].price_date, paid, sold and sold.price_date, sold and sold.close_price,
                                 stop - start, (got - paid) / paid * 100 if paid > 0 else None))
    found = values(strategies.signal_trades(series))
    key = lambda r: r[:3]
    assert sorted(found, key=key) == sorted(expected, key=key) and len(expected) > 100


def test_sector_index(spark):
    listings = table(spark, "listings", "stock_id symbol sector", (1, "A", "Tech"), (2, "B", "Tech"), (3, "C", None), (4, "D", "tech"))
    closes = {1: [10, 11, 22, 0, 5], 2: [10, 9, 9], 3: [1, 2], 4: [4, 5]}
    series = spark.createDataFrame([(s, day(d), float(c)) for s, own in closes.items() for d, c in enumerate(own, 1)],
                                   "stock_id long, price_date date, close_price double")
    caps = table(spark, "fundamentals", "overview_id stock_id overview_date market_cap created_at",
                 (1, 1, day(1), 100, WHEN), (2, 2, day(1), 300, WHEN), (3, 2, day(1), 900, WHEN.replace(year=2025)), (4, 1, day(3), 7, WHEN),
                 (5, 1, day(2), 0, WHEN), (6, 2, day(2), None, WHEN), (7, 4, day(2), 5, WHEN), (8, 3, day(1), 5, WHEN))
    found = values(strategies.sector_index(series, caps, listings).orderBy("price_date"))
    second, third = (0.1 * 100 - 0.1 * 300) / 400 * 100, (1 * 100 + 0 * 300) / 400 * 100
    assert [r[:3] for r in found] == [("Tech", day(2), 2), ("Tech", day(3), 2)]
    assert [x for r in found for x in r[3:]] == pytest.approx([second, 100 + second, third, (100 + second) * (1 + third / 100)])
