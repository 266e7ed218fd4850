"""Validation, rejection reasons and deduplication of raw bars."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tickwise.operators import clean
from tickwise.schemas import RAW_BARS
from tickwise.sources.tables import read_table

TS = dt.datetime(2025, 1, 4, 12, 0, 0)


def raw_row(**changes):
    """A valid made-up bar (ABC 10/12/9/11, volume 100) with one thing changed."""
    row = dict(stock_id=1, symbol="ABC", price_date="2025-01-03", open_price=Decimal("10"),
               high_price=Decimal("12"), low_price=Decimal("9"), close_price=Decimal("11"), volume=100,
               extraction_timestamp=TS)
    row.update(changes)
    return row


def outcome(spark, **changes):
    df = spark.createDataFrame([tuple(raw_row(**changes)[f.name] for f in RAW_BARS.fields)], RAW_BARS)
    r = clean.with_validation(df).collect()[0]
    return r.is_valid_row, r.validation_message


def test_dirty_rows_route_with_reasons(spark):
    cases = [
        (dict(symbol="abc"), "Invalid symbol format; "),
        (dict(symbol="BRK.B"), "Invalid symbol format; "),
        (dict(symbol="ABCDEF"), "Invalid symbol format; "),
        (dict(symbol="ABC\n"), "Invalid symbol format; "),
        (dict(symbol=None), "Invalid symbol format; "),
        (dict(low_price=Decimal("0")), "Negative/zero prices; "),
        (dict(high_price=Decimal("10.5")), "Invalid OHLC relationship; "),
        (dict(open_price=None), "Negative/zero prices; Invalid OHLC relationship; "),
        (dict(volume=-1), "Invalid volume; "),
        (dict(price_date="2025/01/03"), "Invalid date format; "),
        (dict(price_date="2025-02-30"), "Invalid date format; "),
        (dict(price_date="2025-01-03 "), "Invalid date format; "),
        (dict(price_date=None), "Invalid date format; "),
        (dict(close_price=None), "Negative/zero prices; Invalid OHLC relationship; Invalid price format; "),
        (dict(close_price=Decimal("-1")),
         "Negative/zero prices; Invalid OHLC relationship; Invalid price format; "),
    ]
    for change, message in cases:
        assert outcome(spark, **change) == (False, message), change
    for change in [dict(volume=0), dict(volume=None), dict(price_date="2019-12-31"), {}]:
        assert outcome(spark, **change) == (True, None), change


def test_date_range_rule_is_optional(spark):
    df = spark.createDataFrame([tuple(raw_row(price_date="2019-12-31")[f.name] for f in RAW_BARS.fields)], RAW_BARS)
    r = clean.with_validation(df, date_range=(2020, 2026)).collect()[0]
    assert (r.is_valid_row, r.validation_message) == (False, "Date out of range; ")


def test_dedup_keeps_earliest_extraction_and_first_return_is_zero(spark):
    rows = [
        raw_row(price_date="2025-01-02", close_price=Decimal("10"), open_price=Decimal("10"), low_price=Decimal("9")),
        raw_row(extraction_timestamp=TS + dt.timedelta(days=3), close_price=Decimal("11.5")),
        raw_row(price_date="2025-01-06"),
        raw_row(extraction_timestamp=TS - dt.timedelta(days=1), close_price=Decimal("11")),
        raw_row(extraction_timestamp=TS - dt.timedelta(days=1), close_price=Decimal("11"), volume=None),
    ]
    df = spark.createDataFrame([tuple(r[f.name] for f in RAW_BARS.fields) for r in rows], RAW_BARS)
    out = {r.price_date.isoformat(): r for r in clean.clean_bars(df).collect()}
    assert len(out) == 3
    kept = out["2025-01-03"]
    assert kept.close_price == 11.0 and kept.volume is None
    assert out["2025-01-02"].daily_return == 0.0
    assert kept.daily_return == 10.0
    assert kept.price_change == 1.0 and kept.price_change_pct == 10.0


def test_valid_plus_rejected_equals_input(spark):
    import os
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    raw = read_table(spark, odd, "raw_bars")
    validated = clean.with_validation(raw)
    counts = validated.agg(F.count_if("is_valid_row").alias("v"), F.count_if(~F.col("is_valid_row")).alias("r"),
                           F.count(F.lit(1)).alias("n")).first()
    assert counts.v + counts.r == counts.n
    assert validated.filter(F.col("is_valid_row").isNull()).count() == 0
    cleaned = clean.clean_bars(raw)
    assert cleaned.count() == cleaned.select("stock_id", "price_date").distinct().count()


def test_intraday_range(spark):
    df = spark.createDataFrame([(1, 10.0, 12.5, 9.0, 11.0)], "stock_id long, open_price double, high_price double, "
                                                             "low_price double, close_price double")
    r = clean.intraday_range(df).first()
    assert (r.intraday_range, r.intraday_range_pct) == (3.5, 35.0)
