"""Loaders, ids, merges and the stage CSV dialect."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from tickwise.operators import clean, indicators
from tickwise.schemas import CLEAN_BARS
from tickwise.session import new_run_dir
from tickwise.sources import stage_csv
from tickwise.sources.tables import read_table

from compare import diff

RUN_TS = dt.datetime(2025, 10, 19, 8, 0, 0)


def eleven_stocks(spark):
    """11 made-up stocks of 100 valid bars each, as clean rows."""
    rows = []
    for s in range(11):
        for i in range(100):
            close = 50.0 + s + ((i * 7) % 13) * 0.25 + i * 0.01
            rows.append((s + 1, "S" + chr(65 + s), dt.date(2025, 1, 1) + dt.timedelta(days=i), close - 0.1,
                         close + 0.5, close - 0.5, close, 1000 + i, 0.1, 0.2, 0.0, RUN_TS))
    return spark.createDataFrame(rows, CLEAN_BARS)


def bars_beyond_packed_ids(spark):
    """Made-up bars of stocks with very large or negative ids, and of a day far ahead."""
    price = ", ".join(f"2D {c}" for c in ("open_price", "high_price", "low_price", "close_price"))
    return spark.sql("select * from values (7L, date'2026-01-02'), (5000000000001L, date'2026-01-02'), (-3L, date'2026-01-02'),"
                     " (7L, date'9999-12-31') as t(stock_id, price_date)").selectExpr(
        "*", *price.split(", "), "5L volume", "0D daily_return", "0D price_change", "0D price_change_pct").repartition(3)


def ids_by_key(table):
    return {(r.stock_id, r.price_date): r.price_id for r in table.collect()}


def test_stage_csv_round_trip_keeps_text_and_values(spark, sf01):
    out = new_run_dir(spark, "csv-test")
    bars = clean.clean_bars(read_table(spark, sf01, "raw_bars"))
    # made-up symbols with separators and quotes, to check quoting
    odd = spark.createDataFrame([(99, 'A;"B"', dt.date(2025, 1, 2), 1.5, 2.0, 1.0, 1.25, None, -0.0001, 0.0, 1e-7,
                                  dt.datetime(2025, 1, 3, 4, 5, 6, 789123))], CLEAN_BARS)
    data = bars.unionByName(odd)
    stage_csv.write_stage_csv(data, f"{out}/{uuid.uuid4().hex}")
    back = stage_csv.read_stage_csv(spark, f"{out}/*")
    want = data.withColumn("extraction_timestamp", stage_csv.truncate_to_millis(F.col("extraction_timestamp")))
    assert not diff(back.collect(), want.collect())


def test_raw_and_wide_stage_files_round_trip(spark, sf01):
    out = new_run_dir(spark, "stage-csv-test")
    raw = read_table(spark, sf01, "raw_bars")
    stage_csv.write_stage(raw, f"{out}/raw", "raw")
    back_raw = stage_csv.read_stage(spark, f"{out}/raw", "raw")
    want_raw = raw.withColumn("extraction_timestamp", stage_csv.truncate_to_millis(F.col("extraction_timestamp")))
    assert not diff(back_raw.collect(), want_raw.collect())

    wide = indicators.with_indicators(clean.clean_bars(raw))
    stage_csv.write_stage(wide, f"{out}/wide", "wide")
    text = spark.read.text(f"{out}/wide").filter(F.col("value").startswith("stock_id")).first().value
    assert text.split(";")[12:14] == ["sma_10", "sma_20"]
    back = stage_csv.read_stage(spark, f"{out}/wide", "wide")
    want = wide.withColumn("extraction_timestamp", stage_csv.truncate_to_millis(F.col("extraction_timestamp")))
    assert not diff(back.collect(), want.collect())
