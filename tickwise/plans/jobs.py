"""Runnable jobs: each takes a session and the folder holding the stored tables.

These are the entry points a scheduler calls. Parameters that a report needs
take their defaults from the data itself: "as of" is the newest loaded day,
a run timestamp is the newest extraction, and symbol lists are every listed
symbol (as a semi join, never collected). Jobs that write put their tables
under a fresh folder inside the session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.operators import (clean, correlations, dashboard, dimension, fundamentals, indicators, monitoring, prices, quality, reconcile,
                                request_plan, reshape, revisions, strategies)
from tickwise.operators.common import active
from tickwise.plans import incremental, load
from tickwise.plans.pipeline import RunPaths
from tickwise.plans.pipeline import daily_etl_run as run_pipeline
from tickwise.schemas import CLEAN_BARS, CLEAN_COLUMNS, INDICATOR_VALUES, WIDE_BARS
from tickwise.session import new_run_dir
from tickwise.sources import grouped, quotes, stage_csv, store
from tickwise.sources.tables import read_table, table_path
from tickwise.streaming import clean_stream, quote_extract, run_stats
from tickwise.streaming import indicator_stream as stream
from tickwise.streaming.snapshots import snapshot_hook

STORED = ["listings", "daily_bars", "indicator_values", "fundamentals", "etl_runs", "quality_checks"]


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def newest_price_day(daily_bars: DataFrame):
    return daily_bars.agg(F.max("price_date")).scalar()


def newest_indicator_day(indicator_values: DataFrame):
    return indicator_values.agg(F.max("indicator_date")).scalar()


def newest_run_day(etl_runs: DataFrame):
    return etl_runs.agg(F.max(F.to_date("start_time"))).scalar()


def newest_extraction(raw_bars: DataFrame):
    return raw_bars.agg(F.max("extraction_timestamp")).scalar()


def _symbols(listings: DataFrame) -> DataFrame:
    return listings.select("symbol")


# Indicators over the stored daily closes ------------------------------------------------------

def _stored_series(spark, base_dir):
    return indicators.series_from_daily_bars(_t(spark, base_dir, "daily_bars"))


def sma_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Simple moving averages of 10, 20, 50 and 200 bars per stock."""
    cols = ["sma_10", "sma_20", "sma_50", "sma_200"]
    out = indicators.with_frame_indicators(_stored_series(spark, base_dir))
    return out.select("stock_id", "price_date", "close_price", *cols)


def ema_macd_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean-seeded EMA 12 and 26 and the MACD line, signal and histogram per stock."""
    cols = ["ema_12", "ema_26", "macd_line", "macd_signal", "macd_histogram"]
    return indicators.indicator_subset(_stored_series(spark, base_dir), cols)


def rsi_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wilder's 14-bar RSI per stock."""
    return indicators.indicator_subset(_stored_series(spark, base_dir), ["rsi"])


def bollinger_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Twenty-bar Bollinger bands and band width per stock."""
    return indicators.indicator_subset(_stored_series(spark, base_dir),
                                       ["bb_middle", "bb_upper", "bb_lower", "bb_width"])


def signal_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five per-bar text signals."""
    return indicators.indicator_subset(_stored_series(spark, base_dir),
                                       ["trend_signal", "cross_signal", "macd_signal_interpretation",
                                        "rsi_signal", "bb_position"])


def latest_signals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each active stock's newest bar with its rounded indicators and all five signals."""
    listings = _t(spark, base_dir, "listings")
    wide = indicators.with_indicators(_stored_series(spark, base_dir))
    cols = ["close_price", "sma_50", "sma_200", "rsi", "trend_signal", "cross_signal",
            "macd_signal_interpretation", "rsi_signal", "bb_position"]
    newest = wide.groupBy("stock_id").agg(F.max(F.struct("price_date", *cols)).alias("r"))
    return (active(listings).select("stock_id", "symbol").join(newest, "stock_id")
            .select("stock_id", "symbol", "r.price_date", *[F.col("r." + c).alias(c) for c in cols]))


def crossovers_from_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Golden and death crossing events of SMA 50 and SMA 200 over each stock's stored history."""
    listings = _t(spark, base_dir, "listings")
    smas = indicators.with_frame_indicators(_stored_series(spark, base_dir), sma_periods=(50, 200))
    w = Window.partitionBy("stock_id").orderBy("price_date")
    lagged = smas.select("stock_id", "price_date", "sma_50", "sma_200",
                         F.lag("sma_50").over(w).alias("prev_sma_50"), F.lag("sma_200").over(w).alias("prev_sma_200"))
    golden = (F.col("prev_sma_50") < F.col("prev_sma_200")) & (F.col("sma_50") > F.col("sma_200"))
    death = (F.col("prev_sma_50") > F.col("prev_sma_200")) & (F.col("sma_50") < F.col("sma_200"))
    events = lagged.filter(golden | death).select(
        "*", F.when(golden, "Golden Cross (Bullish)").otherwise("Death Cross (Bearish)").alias("crossover_type"))
    return (events.join(listings.select("stock_id", "symbol"), "stock_id")
            .select("stock_id", "symbol", "price_date", "sma_50", "sma_200", "prev_sma_50", "prev_sma_200",
                    "crossover_type"))


# Cleaning, indicators and loading from raw bars -----------------------------------------------

def clean_stage(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> tuple[DataFrame, DataFrame, str]:
    """Run the cleaning stage from raw bars: write the clean stage and append the reject log.

    Returns (clean stage, rejects of this run, run folder), both read back from what was written.
    """
    out = out_dir or new_run_dir(spark, "clean")
    raw = _t(spark, base_dir, "raw_bars")
    validated = clean.store_validated(clean.with_validation(raw), f"{out}/validated")
    clean.rejected_rows(validated).write.mode("append").parquet(f"{out}/rejected_bars")
    clean.enrich(clean.dedupe_bars(clean.valid_rows(validated))).write.mode("overwrite").parquet(f"{out}/clean")
    return (spark.read.schema(CLEAN_BARS).parquet(f"{out}/clean"), spark.read.parquet(f"{out}/rejected_bars"), out)


def clean_raw_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 12-column clean stage of the raw bars."""
    return clean_stage(spark, base_dir)[0]


def rejected_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every invalid raw row with its ordered reasons, as appended to the reject log."""
    return clean_stage(spark, base_dir)[1]


def wide_stage(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> tuple[DataFrame, str]:
    """Clean the raw bars and write the wide indicator stage; returns (wide stage, run folder)."""
    bars, _, out = clean_stage(spark, base_dir, out_dir)
    indicators.with_indicators(bars).write.mode("overwrite").parquet(f"{out}/wide")
    return spark.read.schema(WIDE_BARS).parquet(f"{out}/wide"), out


def bar_indicators(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each clean bar with its 19 indicator and signal columns."""
    return wide_stage(spark, base_dir)[0]


def intraday_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each clean bar's key and close with its high-low range and that range as a percent of the open."""
    bars = clean_stage(spark, base_dir)[0]
    return clean.intraday_range(bars).select("stock_id", "price_date", "close_price", "intraday_range",
                                             "intraday_range_pct")


def stage_csv_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean stage written in the interchange CSV dialect and read back."""
    bars, _, out = clean_stage(spark, base_dir)
    stage_csv.write_stage_csv(bars, f"{out}/clean_csv")
    return stage_csv.read_stage_csv(spark, f"{out}/clean_csv")


def wide_stage_csv_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """The wide indicator stage written in the interchange CSV dialect and read back."""
    bars, out = wide_stage(spark, base_dir)
    stage_csv.write_stage(bars, f"{out}/wide_csv", "wide")
    return stage_csv.read_stage(spark, f"{out}/wide_csv", "wide")


def load_daily_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replace the stored price table with the clean stage's bars; it stores no indicators, so none are computed."""
    bars, _, out = clean_stage(spark, base_dir)
    run_ts = newest_extraction(_t(spark, base_dir, "raw_bars"))
    return load.load_daily_prices(bars, run_ts, f"{out}/daily_prices").table


def load_indicator_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replace the stored indicator table with the long rows; NULL candidates go to a side file."""
    wide, out = wide_stage(spark, base_dir)
    return load.load_indicator_rows(wide, f"{out}/technical_indicators", f"{out}/null_indicators").table


def indicator_rows_as_stored(spark: SparkSession, base_dir: str) -> DataFrame:
    """The older loader's long rows, reproduced exactly."""
    wide, out = wide_stage(spark, base_dir)
    return load.load_indicator_rows(wide, f"{out}/technical_indicators_as_stored", f"{out}/null_indicators",
                                    as_stored=True).table


def assign_row_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """A stable 64-bit id per clean bar, packed from its natural key."""
    return dimension.assign_row_ids(clean_stage(spark, base_dir)[0])


def upsert_daily_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored price table after merging the newly cleaned bars, rewritten atomically."""
    bars, _, out = clean_stage(spark, base_dir)
    raw = _t(spark, base_dir, "raw_bars")
    run_ts = newest_extraction(raw)
    load.check_price_rows(bars)
    new_rows = reshape.price_rows(bars, run_ts)
    merged = dimension.upsert_daily_prices(_t(spark, base_dir, "daily_bars"), new_rows, run_ts)
    folder = store.publish(merged, f"{out}/daily_prices")
    return spark.read.parquet(folder)


# Extract ------------------------------------------------------------------------------------------

def extract_quote_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed raw bars, one per daily-series entry of each reply, written as the raw stage."""
    out = new_run_dir(spark, "extract")
    bars = quotes.extract_bars(_t(spark, base_dir, "quote_payloads"))
    bars.write.mode("overwrite").parquet(f"{out}/raw")
    return spark.read.parquet(f"{out}/raw")


def unusable_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replies that yield no bars, with the reason and the service's message."""
    return quotes.unusable_payloads(_t(spark, base_dir, "quote_payloads"))


def quote_value_faults(spark: SparkSession, base_dir: str) -> DataFrame:
    """Values in quote replies that the stored price columns cannot hold exactly."""
    return quotes.value_faults(_t(spark, base_dir, "quote_payloads"))


def active_stocks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Id, symbol and name of the listings the extract requests."""
    return prices.active_stocks(_t(spark, base_dir, "listings"))


def quote_requests(spark: SparkSession, base_dir: str, base_url: str = "https://quotes.example.invalid/query",
                   output_size: str = "compact") -> DataFrame:
    """One daily-series request per active stock, stamped with the newest listing update as run time."""
    listings = _t(spark, base_dir, "listings")
    run_ts = listings.agg(F.max(F.coalesce("updated_at", "created_at"))).scalar()
    return quotes.quote_requests(listings, base_url, output_size, run_ts)


def register_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Register every listing into an empty dimension, twice, and return the written dimension."""
    out = new_run_dir(spark, "dimension")
    incoming = _t(spark, base_dir, "listings")
    first = store.publish(dimension.register_listings(None, incoming), f"{out}/stocks")
    again = dimension.register_listings(spark.read.parquet(first), incoming)
    return spark.read.parquet(store.publish(again, f"{out}/stocks"))


def delete_stocks(spark: SparkSession, base_dir: str, stock_ids: DataFrame | None = None) -> DataFrame:
    """Delete stocks (by default the inactive listings) and cascade to prices, indicators and fundamentals.

    Each table is rewritten without the deleted stocks; the result counts the
    rows that went and stayed, one row per table, from one flagged pass each.
    """
    out = new_run_dir(spark, "delete")
    listings = _t(spark, base_dir, "listings")
    ids = (stock_ids if stock_ids is not None else dimension.inactive_stock_ids(listings)).select(
        "stock_id").distinct().withColumn("_deleted", F.lit(True))
    rows = []
    for i, name in enumerate(["listings", "daily_bars", "indicator_values", "fundamentals"]):
        df = listings if name == "listings" else _t(spark, base_dir, name)
        kept, _ = dimension.split_by_stocks(df, ids)
        store.publish(kept, f"{out}/{name}")
        flagged = df.select("stock_id").join(ids, "stock_id", "left")
        rows.append(flagged.agg(F.count_if(F.col("_deleted").isNotNull()).alias("rows_deleted"),
                                F.count_if(F.col("_deleted").isNull()).alias("rows_kept"))
                    .select(F.lit(i).alias("_ord"), F.lit(name).alias("table_name"), "rows_deleted", "rows_kept"))
    return reduce(DataFrame.unionByName, rows).orderBy("_ord").select("table_name", "rows_deleted", "rows_kept")


# Price reports -----------------------------------------------------------------------------------

def _lb(spark, base_dir):
    return _t(spark, base_dir, "listings"), _t(spark, base_dir, "daily_bars")


def latest_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    return prices.latest_prices(*_lb(spark, base_dir))


def stock_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    return prices.stock_performance(*_lb(spark, base_dir))


def latest_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """The table function run for every listed symbol."""
    listings, bars = _lb(spark, base_dir)
    return prices.latest_price(listings, bars, _symbols(listings))


def moving_average_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    return prices.moving_average_as_of(_t(spark, base_dir, "fundamentals"), _t(spark, base_dir, "daily_bars"))


def recent_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    listings, bars = _lb(spark, base_dir)
    return prices.recent_prices(listings, bars, _symbols(listings), limit=30)


def latest_n_per_stock(spark: SparkSession, base_dir: str) -> DataFrame:
    listings, bars = _lb(spark, base_dir)
    return prices.latest_n_per_stock(listings, bars, _symbols(listings), n=10)


def price_history(spark: SparkSession, base_dir: str, period: str | None = None) -> DataFrame:
    listings, bars = _lb(spark, base_dir)
    return prices.price_history(listings, bars, period, newest_price_day(bars))


def price_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return prices.price_series(price_history(spark, base_dir))


def top_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    listings, bars = _lb(spark, base_dir)
    return prices.top_volume(listings, bars, newest_price_day(bars), days=30, k=10)


def recent_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    listings, bars = _lb(spark, base_dir)
    return prices.recent_returns(listings, bars, _symbols(listings), newest_price_day(bars), days=5)


def sma_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    listings, bars = _lb(spark, base_dir)
    return prices.sma_trend(listings, bars, newest_price_day(bars), days=30)


def volatility(spark: SparkSession, base_dir: str) -> DataFrame:
    listings, bars = _lb(spark, base_dir)
    return prices.volatility(listings, bars, newest_price_day(bars), days=90)


def ytd_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    listings, bars = _lb(spark, base_dir)
    return prices.ytd_performance(listings, bars, newest_price_day(bars))


# Stored-indicator reports and dashboard tables ----------------------------------------------------

def _li(spark, base_dir):
    return _t(spark, base_dir, "listings"), _t(spark, base_dir, "indicator_values")


def recent_indicators(spark: SparkSession, base_dir: str, symbol: str | None = None) -> DataFrame:
    """Stored indicator rows of the last 30 days, of one symbol or else of all."""
    listings, ind = _li(spark, base_dir)
    return dashboard.recent_indicators(listings, ind, symbol or _symbols(listings), newest_indicator_day(ind), days=30)


def sma_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    listings, ind = _li(spark, base_dir)
    return dashboard.sma_comparison(listings, ind, _symbols(listings), newest_indicator_day(ind), days=30)


def sma_crossovers(spark: SparkSession, base_dir: str) -> DataFrame:
    listings, ind = _li(spark, base_dir)
    return dashboard.sma_crossovers(listings, ind, newest_indicator_day(ind), days=90)


def latest_rsi(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.latest_rsi(*_li(spark, base_dir))


def stock_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    listings, bars = _lb(spark, base_dir)
    return dashboard.stock_comparison(listings, bars, _t(spark, base_dir, "indicator_values"))


def rsi_zones(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.rsi_zones(latest_rsi(spark, base_dir))


def format_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.format_comparison(stock_comparison(spark, base_dir))


def search_comparison(spark: SparkSession, base_dir: str, text: str = "", sort_key: str = "symbol",
                      descending: bool = False) -> DataFrame:
    return dashboard.search_comparison(stock_comparison(spark, base_dir), text, sort_key, descending)


def export_comparison_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """The formatted comparison exported as one comma-separated file, read back as text columns."""
    out = new_run_dir(spark, "export")
    shown = format_comparison(spark, base_dir).select(*dashboard.DISPLAY_COLUMNS)
    stage_csv.write_export_csv(shown, f"{out}/comparison_csv", dashboard.EXPORT_HEADER)
    return stage_csv.read_export_csv(spark, f"{out}/comparison_csv", dashboard.DISPLAY_COLUMNS)


# Quality and constraints ------------------------------------------------------------------------

def _all(spark, base_dir):
    return {name: _t(spark, base_dir, name) for name in STORED}


def table_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.table_counts(_all(spark, base_dir))


def duplicate_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.duplicate_bars(_t(spark, base_dir, "daily_bars"))


def date_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.date_coverage(*_lb(spark, base_dir))


def null_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.null_counts(_t(spark, base_dir, "daily_bars"))


def nonpositive_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.nonpositive_prices(*_lb(spark, base_dir))


def invalid_ohlc(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.invalid_ohlc(*_lb(spark, base_dir))


def quality_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.quality_summary(*_lb(spark, base_dir))


def quality_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality-log rows for the stored bars, appended to a quality log; stamped with the newest run."""
    runs = _t(spark, base_dir, "etl_runs")
    out = new_run_dir(spark, "quality")
    rows = quality.quality_log(_t(spark, base_dir, "daily_bars"), runs.agg(F.max("execution_id")).scalar(),
                               runs.agg(F.max("start_time")).scalar())
    store.append(rows, f"{out}/data_quality_log")
    return spark.read.parquet(f"{out}/data_quality_log")


def check_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.check_violations(_t(spark, base_dir, "daily_bars"), _t(spark, base_dir, "etl_runs"))


def conform_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Violations after defaults; the conformed listing and run-log tables are written alongside."""
    out = new_run_dir(spark, "conform")
    found = []
    for name in ["listings", "etl_runs"]:
        conformed, violations = quality.conform(_t(spark, base_dir, name), name)
        store.publish(conformed, f"{out}/{name}")
        found.append(violations)
    return found[0].unionByName(found[1])


def key_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.key_violations(_all(spark, base_dir))


def orphan_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.orphan_rows(_all(spark, base_dir))


# Run monitoring ------------------------------------------------------------------------------------

def execution_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return monitoring.execution_summary(_t(spark, base_dir, "etl_runs"))


def latest_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return monitoring.latest_runs(_t(spark, base_dir, "etl_runs"), k=20)


def success_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return monitoring.success_rate(_t(spark, base_dir, "etl_runs"))


def failed_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return monitoring.failed_runs(_t(spark, base_dir, "etl_runs"), k=10)


def daily_run_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    runs = _t(spark, base_dir, "etl_runs")
    return monitoring.daily_run_stats(runs, newest_run_day(runs), days=30)


def quality_issues(spark: SparkSession, base_dir: str) -> DataFrame:
    return monitoring.quality_issues(_t(spark, base_dir, "quality_checks"))


# Gaps and company snapshots ----------------------------------------------------------------------

def price_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of trading days for which a stock has no stored bar."""
    return quality.price_gaps(_t(spark, base_dir, "listings"), _t(spark, base_dir, "daily_bars"))


def fundamentals_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each stock's newest company snapshot, its 52-week range checked against the stored bars."""
    return fundamentals.latest_with_range_check(_t(spark, base_dir, "listings"), _t(spark, base_dir, "fundamentals"),
                                                _t(spark, base_dir, "daily_bars"))


def fundamentals_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Faults of the stored company snapshots, counted per stock."""
    return fundamentals.snapshot_faults(_t(spark, base_dir, "fundamentals"))


def upsert_fundamentals(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fundamentals table after merging all delivered snapshots, stamped with the newest delivery."""
    deliveries = _t(spark, base_dir, "fundamentals")
    merged = fundamentals.merge_snapshots(deliveries, deliveries.agg(F.max("created_at")).scalar())
    return spark.read.parquet(store.publish(merged, f"{new_run_dir(spark, 'fundamentals')}/fundamentals"))


# Upkeep of the stored tables ---------------------------------------------------------------------

def period_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly and monthly bars of the stored daily ones."""
    return prices.period_bars(_t(spark, base_dir, "daily_bars"))


def bar_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bars that the quote service revised after their first extract."""
    return revisions.bar_revisions(clean.valid_rows(clean.with_validation(_t(spark, base_dir, "raw_bars"))))


def signal_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """How closes moved 5 and 20 bars after each signal."""
    return indicators.signal_outcomes(_stored_series(spark, base_dir))


def column_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Violations of the NOT NULL and length rules of all stored tables."""
    return quality.column_rules(_all(spark, base_dir))


def refresh_listing_status(spark: SparkSession, base_dir: str, days: int = 30) -> DataFrame:
    """The listings table with active flags that match the stored bars, stamped with the newest load."""
    listings, bars = _lb(spark, base_dir)
    refreshed = dimension.refresh_status(listings, bars, newest_price_day(bars), bars.agg(F.max("created_at")).scalar(), days)
    return spark.read.parquet(store.publish(refreshed, f"{new_run_dir(spark, 'listings')}/listings"))


def repair_stored_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored price table with one valid bar per stock and day; removed rows go to a quarantine table.

    Changed rows are stamped with the newest load. Nothing is published when a recomputed value does not fit its type.
    """
    out = new_run_dir(spark, "repair")
    bars = _t(spark, base_dir, "daily_bars")
    revisions.judged_bars(bars).write.parquet(f"{out}/judged")
    judged = spark.read.parquet(f"{out}/judged")
    repaired = revisions.recomputed(judged.filter("reason is null"), bars.agg(F.max("created_at")).scalar())
    if misfits := repaired.filter("does_not_fit").count():
        raise load.LoadCheckError(f"{misfits} rows do not fit the stored types; nothing was written")
    judged.filter("reason is not null").write.parquet(f"{out}/quarantined_bars")
    return spark.read.parquet(store.publish(repaired.drop("does_not_fit"), f"{out}/daily_prices"))


def plan_quote_requests(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Active stocks that need a new quote request, and how long a reply."""
    listings, bars = _lb(spark, base_dir)
    until = as_of or bars.agg(F.max("price_date")).first()[0]
    return request_plan.plan_requests(listings, bars, _t(spark, base_dir, "quote_payloads"), until)


def recover_rejected_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean stage with bars that were rejected only for how their symbol or date was written."""
    out = new_run_dir(spark, "recovered")
    validated = clean.store_validated(clean.with_validation(_t(spark, base_dir, "raw_bars")), f"{out}/validated")
    bars, rejected = reconcile.recover_rejected(validated, _t(spark, base_dir, "listings"))
    rejected.write.mode("append").parquet(f"{out}/rejected_bars")
    bars.write.parquet(f"{out}/clean")
    return spark.read.parquet(f"{out}/clean")


def reconcile_stored_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days on which the stored price table and the clean stage disagree."""
    return reconcile.reconcile_bars(clean_stage(spark, base_dir)[0], _t(spark, base_dir, "daily_bars"))


def migrate_indicator_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored indicator table in its intended form; rows that can't be identified go to a quarantine table."""
    out = new_run_dir(spark, "migrate")
    kept, unknown = reconcile.migrate_indicators(_t(spark, base_dir, "indicator_values"))
    unknown.write.parquet(f"{out}/quarantined_indicators")
    return spark.read.parquet(store.publish(kept, f"{out}/technical_indicators"))


def signal_trades(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every trade that following one of the five signals would have made."""
    return strategies.signal_trades(_stored_series(spark, base_dir))


def return_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """How closely the daily returns of every two stocks move together."""
    return correlations.return_correlations(_stored_series(spark, base_dir))


def sector_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily index of each sector, weighted by market capitalization."""
    return strategies.sector_index(_stored_series(spark, base_dir), _t(spark, base_dir, "fundamentals"),
                                   _t(spark, base_dir, "listings"))


# Streams and the daily pipeline ---------------------------------------------------------------------

def _table_file(base_dir: str, name: str) -> str:
    return table_path(base_dir, name)


def indicator_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Indicators kept current from a stream of raw bars; the result after all input has arrived."""
    out = new_run_dir(spark, "indicator-stream")
    stream.indicator_stream(spark, _table_file(base_dir, "raw_bars"), out, files_per_trigger=None)
    return stream.current_indicators(spark, out).select(*stream.OUTPUT_COLUMNS)


def streaming_clean_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean stage maintained from a stream of raw bars, with rejects appended as they arrive."""
    out = new_run_dir(spark, "clean-stream")
    clean_stream.clean_stream(spark, _table_file(base_dir, "raw_bars"), out, files_per_trigger=None)
    return clean_stream.cleaned(spark, out).select(*CLEAN_COLUMNS)


def streaming_quote_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw bars landed exactly once from a stream of quote replies."""
    out = new_run_dir(spark, "quote-stream")
    quote_extract.land_quotes(spark, _table_file(base_dir, "quote_payloads"), out, files_per_trigger=None)
    return quote_extract.landed_bars(spark, out)


def streaming_daily_run_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-day run statistics over all dates, maintained from a stream of run-log rows."""
    out = new_run_dir(spark, "run-stats-stream")
    run_stats.run_stats_stream(spark, _table_file(base_dir, "etl_runs"), out, files_per_trigger=None)
    return run_stats.current_stats(spark, out)


def snapshot_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stock-comparison snapshot after the indicator stream has applied every raw bar."""
    out = new_run_dir(spark, "snapshot-stream")
    listings = _t(spark, base_dir, "listings")
    run_ts = newest_extraction(_t(spark, base_dir, "raw_bars"))
    stream.indicator_stream(spark, _table_file(base_dir, "raw_bars"), out, files_per_trigger=None,
                            on_batch=snapshot_hook(out, listings, f"{out}/snapshots", run_ts))
    return store.read_current(spark, f"{out}/snapshots/stock_comparison")


def incremental_etl_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored indicator table after the landed replies were merged into the stored prices.

    The tables are put into the form that incremental runs keep up first; a regular run finds them there.
    """
    paths = RunPaths(new_run_dir(spark, "incremental-etl"))
    payloads = _t(spark, base_dir, "quote_payloads")
    incremental.create_tables(_t(spark, base_dir, "daily_bars"), _t(spark, base_dir, "indicator_values"), paths)
    stages = incremental.incremental_etl_run(spark, payloads, _run_time(), paths).collect()
    if stages[-1].status != "SUCCESS":
        raise RuntimeError(f"stage {stages[-1].transformation_name} failed; see the run log in {paths.run_log}")
    return grouped.read(spark, paths.indicators, INDICATOR_VALUES)


def _run_time() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def daily_etl_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Extract, clean, indicators and load from the landed quote replies, one logged row per stage."""
    out = new_run_dir(spark, "daily-etl")
    return run_pipeline(spark, _t(spark, base_dir, "quote_payloads"), _run_time(), RunPaths(out))
