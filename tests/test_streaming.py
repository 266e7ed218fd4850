"""Streams equal their batch computations, across micro-batch boundaries and a restart."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickwise.operators import clean, indicators, monitoring
from tickwise.plans import jobs
from tickwise.session import new_run_dir
from tickwise.sources.tables import read_table
from tickwise.streaming import clean_stream, indicator_stream, run_stats

from compare import diff
from tables import day, table


def land(df, folder, parts, cols):
    """Split a table into several landing files, so that a stream reads it in several micro-batches."""
    h = F.abs(F.xxhash64(*cols)) % parts
    for i in range(parts):
        df.filter(h == i).coalesce(1).write.parquet(f"{folder}/part{i}")


@pytest.fixture(scope="module")
def raw(spark, sf01):
    return read_table(spark, sf01, "raw_bars")


def test_indicator_stream_equals_batch_across_restart(spark, raw):
    base = new_run_dir(spark, "stream-test")
    land(raw, f"{base}/land", 4, ["stock_id", "price_date", "extraction_timestamp", "close_price"])
    out = f"{base}/out"
    indicator_stream.indicator_stream(spark, f"{base}/land/part[01]", out)
    indicator_stream.indicator_stream(spark, f"{base}/land/part[0-3]", out)
    got = indicator_stream.current_indicators(spark, out).select(*indicator_stream.OUTPUT_COLUMNS)
    want = indicators.with_indicators(clean.clean_bars(raw)).select(*indicator_stream.OUTPUT_COLUMNS)
    assert not diff(got.collect(), want.collect())
    assert indicator_stream.late_bars(spark, out).count() > 0


def test_many_small_batches(spark, raw, monkeypatch):
    """Merged folders give the same rows, and few are read; late bars reach back over restart points."""
    monkeypatch.setattr(indicator_stream, "FAN_IN", 2)
    few = raw.filter("stock_id % 5 = 1")
    base = new_run_dir(spark, "small-batches-test")
    land(few, f"{base}/land", 7, ["price_date", "extraction_timestamp"])
    indicator_stream.indicator_stream(spark, f"{base}/land/*", f"{base}/out")
    got = indicator_stream.current_indicators(spark, f"{base}/out").select(*indicator_stream.OUTPUT_COLUMNS)
    want = indicators.with_indicators(clean.clean_bars(few)).select(*indicator_stream.OUTPUT_COLUMNS)
    assert not diff(got.collect(), want.collect()) and want.count() > 500
    assert len(indicator_stream.row_folders(spark, f"{base}/out", 0, 7)) == 3  # of 4, 2 and 1 batches
    assert not any("level" in f for f in indicator_stream.row_folders(spark, f"{base}/out", 6, 7))


def test_clean_stream_equals_batch(spark, raw):
    base = new_run_dir(spark, "clean-stream-test")
    land(raw, f"{base}/land", 3, ["stock_id", "extraction_timestamp", "close_price"])
    clean_stream.clean_stream(spark, f"{base}/land/*", f"{base}/out")
    assert not diff(clean_stream.cleaned(spark, f"{base}/out").collect(), clean.clean_bars(raw).collect())
    assert not diff(clean_stream.rejects(spark, f"{base}/out").collect(), clean.split_valid(raw)[1].collect())


def test_run_stats_stream_equals_batch(spark, sf01):
    runs = read_table(spark, sf01, "etl_runs")
    base = new_run_dir(spark, "stats-stream-test")
    land(runs, f"{base}/land", 3, ["execution_id"])
    run_stats.run_stats_stream(spark, f"{base}/land/part[01]", f"{base}/out")
    run_stats.run_stats_stream(spark, f"{base}/land/*", f"{base}/out")
    want = monitoring.finish_day_stats(monitoring.run_day_partials(runs))
    assert not diff(run_stats.current_stats(spark, f"{base}/out").collect(), want.collect())


def test_late_earlier_extraction_repairs_the_stock(spark):
    import datetime as dt
    from decimal import Decimal

    from tickwise.schemas import RAW_BARS

    def bar(day, close, extracted):
        c = Decimal(str(close))
        return (5, "LATE", (dt.date(2024, 1, 1) + dt.timedelta(days=day)).isoformat(), c, c + 1, c - 1, c, 100,
                dt.datetime(2024, 6, 1) + dt.timedelta(days=extracted))

    # made-up bars: 40 days extracted on day 10, then a re-extraction (no change) and an earlier revised bar
    first = [bar(d, 100 + (d * 7) % 11, 10) for d in range(40)]
    again = [bar(d, 100 + (d * 7) % 11, 20) for d in range(5, 15)]
    revised = [bar(12, 150, 5)]
    base = new_run_dir(spark, "late-test")
    for i, rows in enumerate([first, again, revised]):
        spark.createDataFrame(rows, RAW_BARS).coalesce(1).write.parquet(f"{base}/land/part{i}")
    out = f"{base}/out"
    for upto in ("0", "01", "012"):
        indicator_stream.indicator_stream(spark, f"{base}/land/part[{upto}]", out)
    all_rows = spark.createDataFrame(first + again + revised, RAW_BARS)
    want = indicators.with_indicators(clean.clean_bars(all_rows)).select(*indicator_stream.OUTPUT_COLUMNS)
    got = indicator_stream.current_indicators(spark, out).select(*indicator_stream.OUTPUT_COLUMNS)
    assert not diff(got.collect(), want.collect())
    assert indicator_stream.late_bars(spark, out).count() == len(again) + len(revised)


@pytest.mark.parametrize("job", [jobs.streaming_daily_run_stats, jobs.indicator_stream, jobs.snapshot_refresh,
                                 jobs.streaming_clean_bars, jobs.streaming_quote_extract])
def test_small_files_share_a_batch(spark, monkeypatch, job):
    """Many small files that wait for a job are one micro-batch, not one each."""
    base = new_run_dir(spark, "small-files-test")
    monkeypatch.setattr(jobs, "new_run_dir", lambda *_: f"{base}/out")
    stamp = dt.datetime(2026, 1, 20, 6)
    prices = "open_price high_price low_price close_price"
    for name, fields, *rows in [
        ("etl_runs", "execution_id job_name status start_time", *[(i, "load", "SUCCESS", stamp) for i in range(6)]),
        ("quote_payloads", "payload_id stock_id symbol extraction_timestamp json_response",  # a reply made up for the test
         *[(i, 1, "ONE", stamp, '{"Time Series (Daily)": {"2026-01-02": {"4. close": "10"}}}') for i in range(6)]),
        ("listings", "stock_id symbol is_active created_at", (1, "ONE", True, stamp)),
        ("raw_bars", f"stock_id symbol price_date {prices} volume extraction_timestamp",
         *[(1, "ONE", day(i).isoformat(), 10, 10, 10, 10, 5, stamp) for i in range(1, 7)]),
    ]:
        table(spark, name, fields, *rows).repartition(6).write.parquet(f"{base}/{name}.parquet")
    assert job(spark, base).count() > 0
    assert spark.read.format("binaryFile").load(f"{base}/out/_checkpoint/commits").count() == 1
