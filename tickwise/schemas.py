"""Declared schemas of the stored tables and of the pipeline stages.

Schemas are never inferred: every reader passes one of these, so a changed
file fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql.types import (BooleanType, DateType, DecimalType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampNTZType)

PRICE = DecimalType(15, 4)
RETURN = DecimalType(10, 6)
PCT = DecimalType(10, 4)
RATIO = DecimalType(10, 4)
FRACTION = DecimalType(10, 6)
FAILURE_PCT = DecimalType(5, 2)
TS = TimestampNTZType()


def _schema(*fields: tuple[str, object, bool]) -> StructType:
    return StructType([StructField(n, t, nullable) for n, t, nullable in fields])


LISTINGS = _schema(
    ("stock_id", LongType(), False), ("symbol", StringType(), False), ("company_name", StringType(), True),
    ("sector", StringType(), True), ("industry", StringType(), True), ("exchange", StringType(), True),
    ("currency", StringType(), True), ("is_active", BooleanType(), True), ("created_at", TS, True),
    ("updated_at", TS, True))

QUOTE_PAYLOADS = _schema(
    ("payload_id", LongType(), False), ("stock_id", LongType(), False), ("symbol", StringType(), False),
    ("extraction_timestamp", TS, False), ("json_response", StringType(), True),
    ("http_status_code", IntegerType(), True), ("response_time_ms", LongType(), True))

RAW_BARS = _schema(
    ("stock_id", LongType(), False), ("symbol", StringType(), True), ("price_date", StringType(), True),
    ("open_price", PRICE, True), ("high_price", PRICE, True), ("low_price", PRICE, True),
    ("close_price", PRICE, True), ("volume", LongType(), True), ("extraction_timestamp", TS, False))

# Raw stage as the extract lands it: the raw bar columns plus the reply they came from.
EXTRACTED_BARS = _schema(
    ("payload_id", LongType(), False), ("stock_id", LongType(), False), ("symbol", StringType(), True),
    ("price_date", StringType(), True), ("open_price", PRICE, True), ("high_price", PRICE, True),
    ("low_price", PRICE, True), ("close_price", PRICE, True), ("volume", LongType(), True),
    ("extraction_timestamp", TS, False))

DAILY_BARS = _schema(
    ("price_id", LongType(), False), ("stock_id", LongType(), False), ("price_date", DateType(), False),
    ("open_price", PRICE, True), ("high_price", PRICE, True), ("low_price", PRICE, True),
    ("close_price", PRICE, False), ("adjusted_close", PRICE, True), ("volume", LongType(), True),
    ("daily_return", RETURN, True), ("price_change", PRICE, True), ("price_change_pct", PCT, True),
    ("created_at", TS, True), ("updated_at", TS, True))

INDICATOR_VALUES = _schema(
    ("indicator_id", LongType(), False), ("stock_id", LongType(), False), ("indicator_date", DateType(), False),
    ("indicator_type", StringType(), False), ("indicator_value", PRICE, False), ("time_period", IntegerType(), True),
    ("series_type", StringType(), True), ("created_at", TS, True))

FUNDAMENTALS = _schema(
    ("overview_id", LongType(), False), ("stock_id", LongType(), False), ("overview_date", DateType(), False),
    ("market_cap", LongType(), True), ("pe_ratio", RATIO, True), ("peg_ratio", RATIO, True),
    ("book_value", PRICE, True), ("dividend_per_share", RATIO, True), ("dividend_yield", FRACTION, True),
    ("eps", RATIO, True), ("revenue_per_share", PRICE, True), ("profit_margin", FRACTION, True),
    ("week_52_high", PRICE, True), ("week_52_low", PRICE, True), ("moving_avg_50", PRICE, True),
    ("moving_avg_200", PRICE, True), ("shares_outstanding", LongType(), True), ("created_at", TS, True),
    ("updated_at", TS, True))

ETL_RUNS = _schema(
    ("execution_id", LongType(), False), ("job_name", StringType(), False),
    ("transformation_name", StringType(), True), ("execution_type", StringType(), True),
    ("start_time", TS, False), ("end_time", TS, True), ("duration_seconds", IntegerType(), True),
    ("status", StringType(), False), ("records_read", LongType(), True), ("records_processed", LongType(), True),
    ("records_inserted", LongType(), True), ("records_updated", LongType(), True),
    ("records_rejected", LongType(), True), ("error_message", StringType(), True),
    ("error_stacktrace", StringType(), True), ("server_name", StringType(), True), ("created_at", TS, True))

QUALITY_CHECKS = _schema(
    ("quality_id", LongType(), False), ("execution_id", LongType(), True), ("table_name", StringType(), False),
    ("check_type", StringType(), False), ("check_description", StringType(), True),
    ("records_checked", LongType(), True), ("records_passed", LongType(), True),
    ("records_failed", LongType(), True), ("failure_percentage", FAILURE_PCT, True),
    ("error_details", StringType(), True), ("check_timestamp", TS, True))

TABLES: dict[str, StructType] = {
    "listings": LISTINGS,
    "quote_payloads": QUOTE_PAYLOADS,
    "raw_bars": RAW_BARS,
    "daily_bars": DAILY_BARS,
    "indicator_values": INDICATOR_VALUES,
    "fundamentals": FUNDAMENTALS,
    "etl_runs": ETL_RUNS,
    "quality_checks": QUALITY_CHECKS,
}

CLEAN_BARS = _schema(
    ("stock_id", LongType(), False), ("symbol", StringType(), True), ("price_date", DateType(), True),
    ("open_price", DoubleType(), True), ("high_price", DoubleType(), True), ("low_price", DoubleType(), True),
    ("close_price", DoubleType(), True), ("volume", LongType(), True), ("price_change", DoubleType(), True),
    ("price_change_pct", DoubleType(), True), ("daily_return", DoubleType(), True),
    ("extraction_timestamp", TS, True))

CLEAN_COLUMNS = [f.name for f in CLEAN_BARS.fields]

REJECTED_BARS = _schema(
    ("stock_id", LongType(), False), ("symbol", StringType(), True), ("price_date", StringType(), True),
    ("close_price", PRICE, True), ("validation_message", StringType(), True))

INDICATOR_COLUMNS = [
    "sma_10", "sma_20", "sma_50", "sma_200", "trend_signal", "cross_signal", "ema_12", "ema_26", "macd_line",
    "macd_signal", "macd_histogram", "macd_signal_interpretation", "rsi", "rsi_signal", "bb_middle", "bb_upper",
    "bb_lower", "bb_width", "bb_position",
]
SIGNAL_COLUMNS = ["trend_signal", "cross_signal", "macd_signal_interpretation", "rsi_signal", "bb_position"]

WIDE_BARS = StructType(CLEAN_BARS.fields + [
    StructField(c, StringType() if c in SIGNAL_COLUMNS else DoubleType(), True) for c in INDICATOR_COLUMNS])

STORED_INDICATOR_COLUMNS = [f.name for f in INDICATOR_VALUES.fields]
STORED_PRICE_COLUMNS = [f.name for f in DAILY_BARS.fields]
