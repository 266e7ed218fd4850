"""Plan shape: shuffles, Python boundaries and pushed-down filters."""

from __future__ import annotations

import datetime as dt
import re

from tickwise.operators import clean, indicators, prices
from tickwise.sources.tables import read_table


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_indicator_plan_has_one_exchange_per_key_and_no_row_udf(spark, sf01):
    raw = read_table(spark, sf01, "raw_bars")
    wide = indicators.with_indicators(clean.clean_bars(raw))
    plan = plan_text(wide)
    by_stock = re.findall(r"Exchange hashpartitioning\(stock_id#\d+L, \d+\)", plan)
    by_key = re.findall(r"Exchange hashpartitioning\(stock_id#\d+L, price_date#\d+, \d+\)", plan)
    assert (len(by_key), len(by_stock)) == (1, 1)
    assert "SinglePartition" not in plan
    assert "BatchEvalPython" not in plan
    assert "MapInArrow" in plan and "MapInPandas" not in plan
    assert "partial_min" in plan


def test_report_filters_reach_the_scan(spark, sf01):
    listings, bars = read_table(spark, sf01, "listings"), read_table(spark, sf01, "daily_bars")
    plan = plan_text(prices.price_history(listings, bars, "1week", dt.date(2026, 12, 1)))
    assert "PushedFilters: [IsNotNull(price_date), GreaterThanOrEqual(price_date," in plan
    assert "ReadSchema: struct<price_id:bigint,stock_id:bigint,price_date:date,close_price:decimal(15,4)>" in plan


REPORT_JOBS = [
    "active_stocks", "unusable_payloads", "sma_columns", "ema_macd_columns", "rsi_columns", "bollinger_columns",
    "signal_labels", "latest_signals", "crossovers_from_prices", "latest_prices", "stock_performance", "latest_price",
    "moving_average_as_of", "recent_prices", "latest_n_per_stock", "price_history", "price_series", "top_volume",
    "recent_returns", "sma_trend", "volatility", "ytd_performance", "recent_indicators", "sma_comparison",
    "sma_crossovers", "latest_rsi", "stock_comparison", "rsi_zones", "format_comparison", "search_comparison",
    "table_counts", "duplicate_bars", "date_coverage", "null_counts", "nonpositive_prices", "invalid_ohlc",
    "quality_summary", "check_violations", "key_violations", "orphan_rows", "execution_summary", "latest_runs",
    "success_rate", "failed_runs", "daily_run_stats", "quality_issues",
]


def test_report_plans_avoid_pairs_row_udfs_and_global_windows(spark, sf001):
    from tickwise.plans import jobs

    for name in REPORT_JOBS:
        plan = plan_text(getattr(jobs, name)(spark, sf001))
        for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
            assert bad not in plan, (name, bad)
        for window in re.findall(r"Window \[[^\n]*", plan):
            if not partitioned(window):
                assert "_part" in window, (name, window)


def partitioned(window_line: str) -> bool:
    """Whether a printed Window operator has partition columns (its last two lists are partition and order)."""
    m = re.search(r"\], \[([^\[\]]*)\], \[([^\[\]]*)\]$", window_line)
    return bool(m) and "ASC" not in m.group(1) and "DESC" not in m.group(1)


def test_partitioned_window_detection():
    assert partitioned("Window [x#1 AS a#2], [stock_id#3L], [price_date#4 ASC NULLS FIRST]")
    assert not partitioned("Window [sum(n#1) windowspecdefinition(_part#2 ASC NULLS FIRST) AS o#3], "
                           "[_part#2 ASC NULLS FIRST]")
