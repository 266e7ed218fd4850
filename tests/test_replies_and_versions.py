"""Odd quote replies, table versions and ids, with expected rows written by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from tickwise.session import new_run_dir
from tickwise.sources import store

BAR = '{"1. open": "1.5", "2. high": "2", "3. low": "1", "4. close": "None", "5. volume": "70"}'
SERIES = '"Time Series (Daily)"'


def test_a_write_that_stopped_leaves_the_table_before(spark):
    table = new_run_dir(spark, "versions")
    assert store.current_version(spark, table) is None
    first = store.publish(spark.range(3), table)
    spark.range(5).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{table}/v999999999999998-stopped")
    assert store.current_version(spark, table) == first and store.read_current(spark, table).count() == 3
    store.publish(spark.range(4), table)
    assert store.read_current(spark, table).count() == 4
