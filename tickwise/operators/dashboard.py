"""Reports over the stored indicator rows, and the dashboard tables built on them.

Indicator types are matched ignoring case, because older loads stored them in
lower case. "Latest" always means the newest indicator_date, ties by the
largest indicator_id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.formatting import day_first_date, fixed, grouped_integer
from tickwise.operators.common import active, is_type, select_symbols, since, with_position
from tickwise.operators.prices import _newest_rows

SMA_PERIODS = (10, 20, 50, 200)

# Dashboard columns: output name, and the typed value a sort on it uses.
SORT_KEYS = {
    "symbol": "symbol", "company": "company_name", "price": "close_price", "open": "open_price",
    "high": "high_price", "low": "low_price", "change": "price_change_pct", "rsi": "rsi_value",
    "volume": "volume",
}
EXPORT_HEADER = ["Symbol", "Company", "Price", "Open", "High", "Low", "Change %", "Daily Return", "RSI", "Volume",
                 "Date"]
DISPLAY_COLUMNS = ["symbol", "company", "price", "open", "high", "low", "change", "daily_return", "rsi", "volume",
                   "display_date"]


def recent_indicators(listings: DataFrame, indicator_values: DataFrame, symbol=None, as_of=None,
                      days: int = 30) -> DataFrame:
    """Stored indicator rows of the chosen symbol(s) from ``as_of`` minus ``days`` on, newest first."""
    rows = (select_symbols(listings, symbol).select("stock_id", "symbol")
            .join(indicator_values.filter(since("indicator_date", as_of, days)), "stock_id"))
    return (rows.orderBy(F.col("indicator_date").desc(), F.col("indicator_type").asc_nulls_last(),
                         F.col("time_period").asc_nulls_last(), F.col("series_type").asc_nulls_last(),
                         F.col("symbol"), F.col("indicator_id"))
            .select("symbol", "indicator_date", "indicator_type", "indicator_value", "time_period",
                    "series_type"))


def _sma_pivot(indicator_values: DataFrame, periods) -> DataFrame:
    """Largest stored SMA value per (stock_id, indicator_date) and period, as columns.

    A grouped ``max(CASE ...)`` rather than ``pivot``: the period list is
    fixed, so no extra job discovers the pivot values.
    """
    sma = indicator_values.filter(is_type("indicator_type", "sma") & F.col("time_period").isin(list(periods)))
    return sma.groupBy("stock_id", "indicator_date").agg(
        *[F.max(F.when(F.col("time_period") == n, F.col("indicator_value"))).alias(f"sma_{n}") for n in periods])


def sma_comparison(listings: DataFrame, indicator_values: DataFrame, symbols=None, as_of=None,
                   days: int = 30) -> DataFrame:
    """Stored SMA 10, 20, 50 and 200 side by side per chosen symbol and date."""
    chosen = select_symbols(listings, symbols).select("stock_id", "symbol")
    recent = indicator_values.filter(since("indicator_date", as_of, days) & is_type("indicator_type", "sma"))
    rows = recent.join(chosen.select("stock_id"), "stock_id", "left_semi")
    pivot = rows.groupBy("stock_id", "indicator_date").agg(
        *[F.max(F.when(F.col("time_period") == n, F.col("indicator_value"))).alias(f"sma_{n}")
          for n in SMA_PERIODS])
    return (chosen.join(pivot, "stock_id")
            .orderBy(F.col("symbol"), F.col("indicator_date").desc())
            .select("symbol", "indicator_date", *[f"sma_{n}" for n in SMA_PERIODS]))


def sma_crossovers(listings: DataFrame, indicator_values: DataFrame, as_of=None, days: int = 90) -> DataFrame:
    """Golden and death crosses of stored SMA 50 against SMA 200 over the last ``days``.

    The previous values come from the stock's previous date over the whole
    table; the date filter runs after the lag.
    """
    pivot = _sma_pivot(indicator_values, (50, 200))
    w = Window.partitionBy("stock_id").orderBy("indicator_date")
    lagged = pivot.select("*", F.lag("sma_50").over(w).alias("prev_50"), F.lag("sma_200").over(w).alias("prev_200"))
    complete = (F.col("sma_50").isNotNull() & F.col("sma_200").isNotNull() & F.col("prev_50").isNotNull()
                & F.col("prev_200").isNotNull())
    kept = lagged.filter(complete & since("indicator_date", as_of, days))
    signal = (F.when((F.col("prev_50") < F.col("prev_200")) & (F.col("sma_50") > F.col("sma_200")),
                     "Golden Cross (Bullish)")
              .when((F.col("prev_50") > F.col("prev_200")) & (F.col("sma_50") < F.col("sma_200")),
                    "Death Cross (Bearish)")
              .otherwise("No Cross"))
    return (listings.select("stock_id", "symbol").join(kept, "stock_id")
            .orderBy(F.col("indicator_date").desc(), F.col("symbol"))
            .select("symbol", "indicator_date", "sma_50", "sma_200", signal.alias("crossover_signal")))


def newest_rsi_per_stock(indicator_values: DataFrame) -> DataFrame:
    """(stock_id, rsi, indicator_date) of each stock's newest RSI row; a map-side-combined aggregate."""
    best = (indicator_values.filter(is_type("indicator_type", "rsi"))
            .groupBy("stock_id")
            .agg(F.max(F.struct("indicator_date", "indicator_id", "indicator_value")).alias("r")))
    return best.select("stock_id", F.col("r.indicator_value").alias("rsi"), F.col("r.indicator_date")
                       .alias("indicator_date"))


def latest_rsi(listings: DataFrame, indicator_values: DataFrame) -> DataFrame:
    """Newest stored RSI and its date for each active stock that has one."""
    return (active(listings).select("stock_id", "symbol").join(newest_rsi_per_stock(indicator_values), "stock_id")
            .orderBy("symbol")
            .select("symbol", "rsi", "indicator_date"))


def stock_comparison(listings: DataFrame, daily_bars: DataFrame, indicator_values: DataFrame) -> DataFrame:
    """Per active stock its newest bar's prices, volume, change and return, and its newest RSI or NULL."""
    bars = _newest_rows(daily_bars)
    rsi = newest_rsi_per_stock(indicator_values).select("stock_id", F.col("rsi").alias("rsi_value"))
    rows = (active(listings).select("stock_id", "symbol", "company_name").join(bars, "stock_id")
            .join(rsi, "stock_id", "left"))
    return (rows.select("symbol", "company_name", "close_price", "open_price", "high_price", "low_price", "volume",
                        "price_change_pct", "daily_return", "rsi_value", "price_date")
            .distinct()
            .orderBy("symbol", "price_date", "close_price", "open_price", "high_price", "low_price", "volume"))


def rsi_zones(latest: DataFrame) -> DataFrame:
    """Each stock's newest RSI to one place, labelled with strict bounds on the stored value."""
    rsi = F.col("rsi")
    zone = F.when(rsi < 30, "Oversold").when(rsi > 70, "Overbought").otherwise("Neutral")
    return latest.select("symbol", "rsi", fixed(rsi, 1).alias("rsi_display"), zone.alias("zone"))


def _display_exprs() -> list[Column]:
    """The display fields, in dashboard order, from the typed comparison columns."""
    pct = F.col("price_change_pct")
    return [F.col("symbol"), F.col("company_name"), fixed(F.col("close_price"), 2), fixed(F.col("open_price"), 2),
            fixed(F.col("high_price"), 2), fixed(F.col("low_price"), 2), fixed(pct, 2),
            fixed(F.col("daily_return"), 2), fixed(F.col("rsi_value"), 1), grouped_integer(F.col("volume")),
            day_first_date(F.col("price_date")), F.when(pct >= 0, "up").when(pct < 0, "down")]


DISPLAY_FIELDS = DISPLAY_COLUMNS + ["change_direction"]


def format_comparison(comparison: DataFrame) -> DataFrame:
    """The comparison as display text: two-place prices and percents, one-place RSI, grouped volume,
    day-first date and the direction of the change. Any NULL number shows as N/A."""
    return comparison.select(*[e.alias(n) for e, n in zip(_display_exprs(), DISPLAY_FIELDS)])


def _contains(c: Column, needle: str) -> Column:
    return F.coalesce(F.lower(c).contains(needle.lower()), F.lit(False))


def search_comparison(comparison: DataFrame, text: str = "", sort_key: str = "symbol",
                      descending: bool = False) -> DataFrame:
    """Substring search over every display field, ignoring case, sorted on a column's typed value.

    ``comparison`` is the typed comparison (the rows behind the display text),
    so numbers sort as numbers rather than as formatted strings. NULL values
    sort last in either direction, ties by symbol; ``position`` numbers the
    result from 1.
    """
    typed_key = SORT_KEYS.get(sort_key, "symbol")
    both = comparison.select("*", *[e.alias("_d_" + n) for e, n in zip(_display_exprs(), DISPLAY_FIELDS)])
    if text:
        keep = None
        for name in DISPLAY_FIELDS:
            cond = _contains(F.col("_d_" + name), text)
            keep = cond if keep is None else keep | cond
        both = both.filter(keep)
    key = F.col(typed_key)
    order = [key.desc_nulls_last() if descending else key.asc_nulls_last(), F.col("symbol").asc(),
             F.col("price_date"), F.col("close_price"), F.col("volume")]
    numbered = with_position(both, order)
    return numbered.select("position", *[F.col("_d_" + n).alias(n) for n in DISPLAY_FIELDS])
