"""Missing trading days and company snapshots, on small tables with the expected rows written out."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tickwise.operators import fundamentals, quality
from tickwise.schemas import TABLES
from tickwise.sources import stage_csv


def rows(spark, table, *values):
    """Rows of a stored table from some of its columns; the others are NULL."""
    schema = StructType([StructField(f.name, f.dataType) for f in TABLES[table]])
    return spark.createDataFrame([tuple(v.get(name) for name in schema.names) for v in values], schema)


def bar(stock, day, high=None, low=None):
    price = lambda x: None if x is None else Decimal(x)
    return {"stock_id": stock, "price_date": dt.date.fromisoformat(day), "high_price": price(high), "low_price": price(low)}


def test_gaps_span_weekends_and_holidays(spark):
    listings = rows(spark, "listings", {"stock_id": 1, "symbol": "AAA"})
    bars = rows(spark, "daily_bars",
                bar(1, "2024-12-19"), bar(1, "2024-12-19"),       # repeated
                bar(1, "2024-12-22"),                             # a Sunday: does not split the gap
                bar(1, "2024-12-27"), bar(1, "2024-12-30"),       # only a weekend between
                bar(1, "2024-12-31"), bar(1, "2025-01-02"),       # only a holiday between
                bar(1, "2025-01-06"),
                bar(2, "2025-01-06"), bar(2, "2025-01-08"),       # not listed
                bar(3, "2025-01-06"))                             # a single bar
    got = sorted(tuple(r) for r in quality.price_gaps(listings, bars).collect())
    day = dt.date.fromisoformat
    assert got == [(1, "AAA", day("2024-12-20"), day("2024-12-26"), 4),
                   (1, "AAA", day("2025-01-03"), day("2025-01-03"), 1),
                   (2, None, day("2025-01-07"), day("2025-01-07"), 1)]


def snapshot(number, stock, day, high=None, low=None, pe=None, created="2025-01-01"):
    number_of = lambda x: None if x is None else Decimal(x)
    return {"overview_id": number, "stock_id": stock, "overview_date": dt.date.fromisoformat(day),
            "week_52_high": number_of(high), "week_52_low": number_of(low), "pe_ratio": number_of(pe),
            "created_at": dt.datetime.fromisoformat(created)}


def test_newest_snapshot_and_its_range(spark):
    listings = rows(spark, "listings", {"stock_id": 1, "symbol": "AAA"}, {"stock_id": 2, "symbol": "BBB"})
    snapshots = rows(spark, "fundamentals",
                     snapshot(9, 1, "2024-12-30", "1", "1"), snapshot(5, 1, "2024-12-31", "1", "1"),
                     snapshot(3, 1, "2024-12-31", "20", "5", created="2025-01-02"),
                     snapshot(4, 2, "2024-12-31", "21", None), snapshot(6, 3, "2024-12-31", "21", "4"))
    bars = rows(spark, "daily_bars",
                bar(1, "2024-01-02", "99", "1"),                  # 364 days before: outside
                bar(1, "2024-01-03", "20", "6"), bar(1, "2024-12-31", None, "5"), bar(1, "2024-06-03", "7", "0"),
                bar(1, "2025-01-02", "99", "1"),                  # after the snapshot
                bar(2, "2024-06-03", "20", "5"))
    got = fundamentals.latest_with_range_check(listings, snapshots, bars).select(
        "overview_id", "symbol", "bars_high", "bars_low", "high_difference", "low_difference", "range_matches")
    assert sorted(tuple(r) for r in got.collect()) == [
        (3, "AAA", Decimal(20), Decimal(5), Decimal(0), Decimal(0), True),
        (4, "BBB", Decimal(20), Decimal(5), Decimal(1), None, None),
        (6, None, None, None, None, None, None)]


def test_snapshot_faults(spark):
    snapshots = rows(spark, "fundamentals",
                     snapshot(1, 1, "2024-12-31", "2", "3", "-1"), snapshot(2, 1, "2024-12-31", "2", "3"),
                     snapshot(3, 1, "2024-12-31", None, "3", "0"), snapshot(4, 1, "2024-12-30", "3", "3", "5"),
                     snapshot(5, 2, "2024-12-31"))
    assert sorted(tuple(r) for r in fundamentals.snapshot_faults(snapshots).collect()) == [(1, 4, 2, 1, 2), (2, 1, 0, 0, 0)]


def test_stage_numbers_have_no_exponent(spark, tmp_path):
    numbers = [1e-7, -0.0005, 12345678.25, 1e10, 0.1, 3.0, -0.00012345678901234567, None]
    spec = {"x": ("double", ",")}
    df = spark.createDataFrame([(x,) for x in numbers], "x double")
    stage_csv.write_stage_csv(df, str(tmp_path / "numbers"), spec)
    text = [r.value for r in spark.read.text(str(tmp_path / "numbers")).filter(F.col("value") != "x").collect()]
    assert not any("E" in t for t in text) and "-0,0005" in text and "10000000000" in text
    back = stage_csv.read_stage_csv(spark, str(tmp_path / "numbers"), spec, df.schema)
    assert sorted(r.x for r in back.collect() if r.x is not None) == sorted(x for x in numbers if x is not None)
