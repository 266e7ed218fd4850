"""Upkeep of the stored tables, revised bars and signal outcomes, on small tables with the expected rows written out."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql.types import StructField, StructType

from tickwise.operators import clean, fundamentals, indicators, prices, quality, revisions
from tickwise.plans import jobs
from tickwise.schemas import SIGNAL_COLUMNS, TABLES

NOW = dt.datetime(2025, 2, 1)
day = dt.date.fromisoformat


def rows(spark, table, *values):
    """Rows of a stored table from some of its columns; the others are NULL."""
    schema = StructType([StructField(f.name, f.dataType) for f in TABLES[table]])
    return spark.createDataFrame([tuple(v.get(name) for name in schema.names) for v in values], schema)


def bar(number, date, open_, high, low, close, created=1, stock=1, volume=10, **more):
    price = lambda x: None if x is None else Decimal(str(x))
    return {"price_id": number, "stock_id": stock, "price_date": day(date), "open_price": price(open_), "high_price": price(high),
            "low_price": price(low), "close_price": price(close), "volume": volume,
            "created_at": dt.datetime(2025, 1, created)} | more


def test_repair_keeps_one_valid_bar_a_day(spark):
    unchanged = {"price_change": Decimal(0), "price_change_pct": Decimal(0), "daily_return": Decimal(0)}
    stored = rows(spark, "daily_bars",
                  bar(1, "2025-01-02", 10, 10, 10, 10, **unchanged),
                  bar(2, "2025-01-03", 10, 13, 10, 12), bar(3, "2025-01-03", 10, 12, 10, 11, created=2),  # 3 was loaded later
                  bar(4, "2025-01-06", 10, 9, 8, 9, created=9),                                         # high below open
                  bar(5, "2025-01-06", None, 22, 20, 22), bar(6, "2025-01-06", None, 22, 20, 21),          # a tie
                  bar(7, "2025-01-07", 5, 5, 5, 5, volume=-1))
    judged = revisions.judged_bars(stored)
    assert {r.price_id: r.reason for r in judged.collect()} == {
        1: None, 2: "replaced by a later load", 3: None, 4: "chk_high_is_highest", 5: "replaced by a later load", 6: None,
        7: "chk_positive_volume"}
    repaired = revisions.recomputed(judged.filter("reason is null"), NOW)
    assert sorted((r.price_id, r.price_change, r.price_change_pct, r.daily_return, r.updated_at, r.does_not_fit)
                  for r in repaired.collect()) == [
        (1, Decimal(0), Decimal(0), Decimal(0), None, False), (3, Decimal(1), Decimal(10), Decimal(10), NOW, False),
        (6, None, None, Decimal("90.9091"), NOW, False)]
    again = revisions.judged_bars(repaired)
    assert again.filter("reason is not null").count() == 0
    later = revisions.recomputed(again, dt.datetime(2026, 1, 1)).collect()
    assert sorted(map(tuple, later)) == sorted(map(tuple, repaired.collect()))


def test_repair_reports_values_that_do_not_fit(spark):
    stored = rows(spark, "daily_bars", bar(1, "2025-01-02", 1, 1, 1, 1), bar(2, "2025-01-03", 900, 900, 900, 900))
    assert [r.does_not_fit for r in revisions.recomputed(stored, NOW).orderBy("price_id").collect()] == [False, True]


def test_repair_job_accounts_for_every_row(spark, sf001):
    repaired = jobs.repair_stored_bars(spark, sf001)
    keys = spark.read.parquet(f"{sf001}/daily_bars.parquet")
    assert repaired.count() == repaired.select("stock_id", "price_date").distinct().count()
    assert repaired.count() + revisions.judged_bars(keys).filter("reason is not null").count() == keys.count()
    assert repaired.filter(quality.price_rule_violations(repaired)).count() == 0


def test_snapshots_keep_their_id_and_take_the_last_values(spark):
    def snapshot(number, created, pe, date="2024-12-31"):
        return {"overview_id": number, "stock_id": 1, "overview_date": day(date), "pe_ratio": pe and Decimal(pe),
                "created_at": dt.datetime(2025, 1, created)}
    deliveries = rows(spark, "fundamentals", snapshot(8, 1, "1"), snapshot(2, 3, None), snapshot(1, 2, "3"),
                      snapshot(5, 1, "4", "2024-09-30"))
    merged = fundamentals.merge_snapshots(deliveries, NOW)
    got = lambda df: sorted((r.overview_id, r.pe_ratio, r.created_at.day, r.updated_at) for r in df.collect())
    assert got(merged) == [(5, Decimal(4), 1, None), (8, None, 1, NOW)]
    assert got(fundamentals.merge_snapshots(deliveries, NOW, merged)) == [(5, Decimal(4), 1, NOW), (8, None, 1, NOW)]


def test_revisions_compare_first_and_last_extract(spark):
    def extract(date, hour, close, volume=5):
        return {"stock_id": 1, "symbol": "AAA", "price_date": date, "open_price": Decimal(1), "high_price": Decimal(9),
                "low_price": Decimal(1), "close_price": Decimal(close), "volume": volume,
                "extraction_timestamp": dt.datetime(2025, 1, 9, hour)}
    raw = rows(spark, "raw_bars", extract("2025-01-02", 1, 2), extract("2025-01-02", 2, 3), extract("2025-01-02", 3, 2),  # undone
               extract("2025-01-03", 1, 4), extract("2025-01-03", 1, 3), extract("2025-01-03", 5, 7), extract("2025-01-03", 5, 6),
               extract("2025-01-06", 1, 2, None), extract("2025-01-06", 2, 2, 0), extract("2025-01-07", 1, 2, None),
               extract("2025-01-07", 2, 2, None), extract("2025-01-08", 1, 2), extract("2025-01-08", 2, 0))             # invalid
    found = revisions.bar_revisions(clean.valid_rows(clean.with_validation(raw)))
    assert sorted((r.price_date, r.first_close, r.last_close, r.first_volume, r.last_volume) for r in found.collect()) == [
        (day("2025-01-03"), 3, 6, 5, 5), (day("2025-01-06"), 2, 2, None, 0)]


def test_period_bars_span_years_and_skip_nulls(spark):
    bars = rows(spark, "daily_bars", bar(1, "2024-12-30", None, 5, 2, 3), bar(2, "2025-01-03", 3, None, 1, 4, volume=None),
                bar(4, "2025-01-03", 9, 9, 9, 9), bar(3, "2025-01-06", 4, 4, 4, 4))
    assert sorted((r.period, r.period_start, r.open_price, r.high_price, r.low_price, r.close_price, r.volume, r.trading_days)
                  for r in prices.period_bars(bars).filter("not (period = 'month' and period_start < '2025-01-01')").collect()) == [
        ("month", day("2025-01-01"), 3, 4, 1, 4, 10, 2), ("week", day("2024-12-30"), None, 5, 1, 4, 10, 2),
        ("week", day("2025-01-06"), 4, 4, 4, 4, 10, 1)]


def test_column_rules_count_characters_and_repeats(spark):
    tables = {name: rows(spark, name) for name in quality.STORED_TABLES}
    long = {"stock_id": 1, "symbol": "é" * 11, "currency": "€€€"}
    tables["listings"] = rows(spark, "listings", long, long, {"stock_id": 2, "currency": "EURO"})
    found = quality.column_rules(tables).collect()
    assert len(found) == 36 and {(r.column_name, r.rule): r.violations for r in found if r.violations} == {
        ("symbol", "too long"): 2, ("symbol", "not null"): 1, ("currency", "too long"): 1}


def test_outcomes_match_a_walk_over_each_stock(spark, sf001):
    series = indicators.series_from_daily_bars(spark.read.parquet(f"{sf001}/daily_bars.parquet"))
    labelled = indicators.with_indicators(series).orderBy("stock_id", "price_date").collect()
    expected = defaultdict(list)
    for h in (1, 7):
        for now, then in zip(labelled, labelled[h:]):
            if now.stock_id == then.stock_id and now.close_price > 0:
                for name in SIGNAL_COLUMNS:
                    if now[name] is not None:
                        expected[name, now[name], h].append((now.close_price, then.close_price))
    found = indicators.signal_outcomes(series, (1, 7)).collect()
    assert {(r.signal_name, r.signal_value, r.horizon) for r in found} == set(expected)
    for r in found:
        moves = expected[r.signal_name, r.signal_value, r.horizon]
        assert r.bars == len(moves) and r.rise_share == pytest.approx(sum(b > a for a, b in moves) / len(moves))
        assert r.mean_return_pct == pytest.approx(sum((b - a) / a * 100 for a, b in moves) / len(moves))
