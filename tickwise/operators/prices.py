"""Reports over the stored daily prices: latest bars, summaries, look-backs, returns and trends.

Every report aggregates or filters the large price table first and joins the
small listing dimension afterwards, so the join sees one row per stock (or a
filtered slice) and the planner can broadcast the listing side when its
measured size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.formatting import epoch_millis
from tickwise.functions.rounding import exact_mean, rounded_mean
from tickwise.operators.common import active, as_date, select_symbols, since

# Look-back periods of the price chart, in days; anything else means 14.
PERIOD_DAYS = {"1day": 1, "1week": 7, "2weeks": 14, "1month": 30, "3months": 90, "6months": 180, "1year": 365}
DEFAULT_PERIOD_DAYS = 14


def active_stocks(listings: DataFrame) -> DataFrame:
    """Id, symbol and name of the active listings, by symbol: what the extract requests."""
    return active(listings).select("stock_id", "symbol", "company_name").orderBy("symbol", "stock_id")


def _newest_rows(daily_bars: DataFrame) -> DataFrame:
    """Every stored row at its stock's newest price_date (repeated copies included).

    The per-stock maximum is a map-side-combined aggregate with one row per
    stock; joining it back keeps the price table unshuffled when that small
    side is broadcast.
    """
    newest = daily_bars.groupBy("stock_id").agg(F.max("price_date").alias("price_date"))
    return daily_bars.join(newest, ["stock_id", "price_date"], "left_semi")


def latest_prices(listings: DataFrame, daily_bars: DataFrame) -> DataFrame:
    """Newest stored bar of each active stock with name, sector, close, volume, return and change percent."""
    bars = _newest_rows(daily_bars)
    return (active(listings).join(bars, "stock_id")
            .orderBy("symbol", "price_id")
            .select("symbol", "company_name", "sector", "price_date", "close_price", "volume", "daily_return",
                    "price_change_pct"))


def stock_performance(listings: DataFrame, daily_bars: DataFrame) -> DataFrame:
    """Bar count, date range, mean close, extremes, mean volume and mean return per active stock.

    Stocks without bars keep a row with a count of 0. Means are exact.
    """
    stats = daily_bars.groupBy("stock_id").agg(
        F.count(F.lit(1)).alias("trading_days"),
        F.min("price_date").alias("first_date"),
        F.max("price_date").alias("last_date"),
        exact_mean(F.col("close_price")).cast("double").alias("avg_price"),
        F.min("low_price").alias("period_low"),
        F.max("high_price").alias("period_high"),
        exact_mean(F.col("volume"), integral=True).cast("double").alias("avg_volume"),
        exact_mean(F.col("daily_return")).cast("double").alias("avg_daily_return"))
    return (active(listings).join(stats, "stock_id", "left")
            .select("stock_id", "symbol", "company_name",
                    F.coalesce("trading_days", F.lit(0)).alias("trading_days"),
                    "first_date", "last_date", "avg_price", "period_low", "period_high", "avg_volume",
                    "avg_daily_return"))


def newest_price_per_stock(listings: DataFrame, daily_bars: DataFrame) -> DataFrame:
    """For every listing with bars, its newest bar (ties by the largest price_id)."""
    best = daily_bars.groupBy("stock_id").agg(
        F.max(F.struct("price_date", "price_id", "close_price", "daily_return")).alias("b"))
    return (listings.join(best, "stock_id")
            .select("symbol", "b.price_date", "b.close_price", "b.daily_return"))


def latest_price(listings: DataFrame, daily_bars: DataFrame, symbol=None) -> DataFrame:
    """Newest close and return of one symbol (exact match, active or not); no row if unknown or without bars.

    ``symbol`` may also be a list or a DataFrame of symbols, giving one row per
    symbol with bars.
    """
    return newest_price_per_stock(select_symbols(listings, symbol), daily_bars)


def moving_average_as_of(fundamentals: DataFrame, daily_bars: DataFrame, periods=(50, 200)) -> DataFrame:
    """Unrounded mean of up to N closes at or before each fundamentals snapshot date.

    An as-of lookup without a range join: requests are unioned into their
    stock's bar sequence, after the bars of the same date. A running count
    gives every row the index of the last bar at or before it, and a running
    exact sum gives the prefix sum of closes up to that bar. The mean of the
    last N bars is then (prefix now - prefix N bars earlier) / min(N, index),
    where the earlier prefix comes from a RANGE frame on the bar index. Every
    step is O(1) per row, both windows share one partitioning on
    ``stock_id``, and requests are never paired with bars.
    """
    bars = daily_bars.select("stock_id", F.col("price_date").alias("d"), F.lit(0).alias("kind"),
                             "price_id", "close_price", F.lit(None).cast("long").alias("overview_id"))
    requests = fundamentals.select("stock_id", F.col("overview_date").alias("d"), F.lit(1).alias("kind"),
                                   F.lit(None).cast("long").alias("price_id"),
                                   F.lit(None).cast("decimal(15,4)").alias("close_price"), "overview_id")
    seq = (Window.partitionBy("stock_id").orderBy("d", "kind", "price_id", "overview_id")
           .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    indexed = bars.unionByName(requests).select(
        "*", F.sum(1 - F.col("kind")).over(seq).alias("bar_idx"),
        F.coalesce(F.sum("close_price").over(seq), F.lit(0).cast("decimal(25,4)")).alias("prefix"))
    by_idx = Window.partitionBy("stock_id").orderBy("bar_idx")
    means = []
    for n in periods:
        earlier = F.coalesce(F.first("prefix").over(by_idx.rangeBetween(-n, -n)), F.lit(0).cast("decimal(25,4)"))
        count = F.least(F.col("bar_idx"), F.lit(n)).cast("decimal(20,0)")
        means.append(F.when(F.col("bar_idx") > 0, F.try_divide(F.col("prefix") - earlier, count))
                     .cast("double").alias(f"m{n}"))
    looked_up = indexed.select("*", *means).filter(F.col("kind") == 1)
    return looked_up.select(
        "overview_id", "stock_id", F.col("d").alias("overview_date"),
        F.explode(F.array(*[F.struct(F.lit(n).alias("time_period"), F.col(f"m{n}").alias("moving_average"))
                            for n in periods])).alias("r")
    ).select("overview_id", "stock_id", "overview_date", "r.time_period", "r.moving_average")


def recent_prices(listings: DataFrame, daily_bars: DataFrame, symbols=None, limit: int = 30) -> DataFrame:
    """The first ``limit`` bars of the chosen symbols by symbol, then newest first: one overall limit."""
    rows = select_symbols(listings, symbols).select("stock_id", "symbol").join(daily_bars, "stock_id")
    return (rows.orderBy(F.col("symbol"), F.col("price_date").desc(), F.col("price_id").desc())
            .limit(limit)
            .select("symbol", "price_date", "open_price", "close_price", "volume", "daily_return"))


def latest_n_per_stock(listings: DataFrame, daily_bars: DataFrame, symbols=None, n: int = 10) -> DataFrame:
    """The ``n`` newest bars of each chosen symbol, with their recency rank (1 is newest).

    ``row_number() <= n`` per stock is planned as a per-partition group limit
    before the shuffle, so only n rows per stock cross the network.
    """
    rows = select_symbols(listings, symbols).select("stock_id", "symbol").join(daily_bars, "stock_id")
    w = Window.partitionBy("stock_id").orderBy(F.col("price_date").desc(), F.col("price_id").desc())
    return (rows.select("*", F.row_number().over(w).alias("recency_rank"))
            .filter(F.col("recency_rank") <= n)
            .select("symbol", "recency_rank", "price_date", "open_price", "close_price", "volume",
                    "daily_return"))


def period_days(period) -> int:
    return PERIOD_DAYS.get(period, DEFAULT_PERIOD_DAYS) if isinstance(period, str) else DEFAULT_PERIOD_DAYS


def price_history(listings: DataFrame, daily_bars: DataFrame, period=None, as_of=None) -> DataFrame:
    """Closes of active stocks from ``as_of`` minus the named period on (no upper bound), by symbol and date."""
    days = period_days(period)
    bars = daily_bars.filter(since("price_date", as_of, days))
    return (active(listings).select("stock_id", "symbol").join(bars, "stock_id")
            .orderBy("symbol", "price_date", "price_id")
            .select("symbol", "price_date", "close_price"))


def price_series(history: DataFrame) -> DataFrame:
    """Chart points (symbol, epoch milliseconds of the bar date, close as double) from a price history."""
    return history.select("symbol", epoch_millis(F.col("price_date")).alias("timestamp_ms"),
                          F.col("close_price").cast("double").alias("close"))


def top_volume(listings: DataFrame, daily_bars: DataFrame, as_of=None, days: int = 30, k: int = 10) -> DataFrame:
    """The ``k`` stocks with the highest mean volume over the last ``days``, with bar count and mean close."""
    stats = (daily_bars.filter(since("price_date", as_of, days)).groupBy("stock_id")
             .agg(F.count(F.lit(1)).alias("trading_days"),
                  rounded_mean(F.col("volume"), 0, integral=True).alias("avg_volume"),
                  rounded_mean(F.col("close_price"), 2).alias("avg_price")))
    return (listings.join(stats, "stock_id")
            .orderBy(F.col("avg_volume").desc_nulls_first(), F.col("symbol").asc())
            .limit(k)
            .select("symbol", "company_name", "trading_days", "avg_volume", "avg_price"))


def recent_returns(listings: DataFrame, daily_bars: DataFrame, symbols=None, as_of=None,
                   days: int = 5) -> DataFrame:
    """Previous close and percent return inside the last ``days``: the date filter runs before the lag."""
    rows = (select_symbols(listings, symbols).select("stock_id", "symbol")
            .join(daily_bars.filter(since("price_date", as_of, days)), "stock_id"))
    w = Window.partitionBy("stock_id").orderBy("price_date", "price_id")
    prev = F.lag("close_price").over(w)
    lagged = rows.select("*", prev.alias("prev_close"))
    pct = F.round(F.try_divide(F.col("close_price") - F.col("prev_close"), F.col("prev_close")) * 100, 2)
    return (lagged.select("symbol", "price_date", "price_id", "close_price", "prev_close",
                          pct.cast("decimal(38,2)").alias("daily_return_pct"))
            .orderBy(F.col("symbol"), F.col("price_date").desc(), F.col("price_id").desc())
            .drop("price_id"))


def sma_trend(listings: DataFrame, daily_bars: DataFrame, as_of=None, days: int = 30) -> DataFrame:
    """Recent closes of active stocks with trailing 10- and 50-row means and a trend label.

    The means use partial frames at the start of a history and are computed
    over the whole history before the date filter. Each is an exact decimal
    difference of running sums, (prefix now - prefix n rows back) / min(n,
    row), so a row costs O(1) whatever the frame length; the label compares
    the exact means by cross-multiplication.
    """
    rows = active(listings).select("stock_id", "symbol").join(daily_bars, "stock_id")
    w = Window.partitionBy("stock_id").orderBy("price_date", "price_id")
    running = rows.select("stock_id", "symbol", "price_date", "price_id", "close_price",
                          F.row_number().over(w).alias("_row"),
                          F.sum("close_price").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_prefix"))
    zero = F.lit(0).cast("decimal(25,4)")

    def window_sum(n: int):
        return F.col("_prefix") - F.coalesce(F.lag("_prefix", n).over(w), zero)

    sums = running.select("*", window_sum(10).alias("_s10"), window_sum(50).alias("_s50"),
                          F.least(F.col("_row"), F.lit(10)).alias("_n10"), F.least(F.col("_row"), F.lit(50)).alias("_n50"))
    recent = sums.filter(since("price_date", as_of, days))
    left, right = F.col("_s10") * F.col("_n50"), F.col("_s50") * F.col("_n10")
    trend = F.when(left > right, "Bullish").when(left < right, "Bearish").otherwise("Neutral")

    def mean(total: str, count: str):
        return F.round(F.try_divide(F.col(total), F.col(count).cast("decimal(20,0)")), 2).cast("decimal(38,2)")

    return (recent.orderBy("symbol", "price_date", "price_id")
            .select("symbol", "price_date",
                    F.round("close_price", 2).cast("decimal(38,2)").alias("close_price"),
                    mean("_s10", "_n10").alias("sma_10"), mean("_s50", "_n50").alias("sma_50"),
                    trend.alias("trend_signal")))


def volatility(listings: DataFrame, daily_bars: DataFrame, as_of=None, days: int = 90) -> DataFrame:
    """Count, mean, sample deviation, worst and best of recent non-NULL returns, most volatile first."""
    stats = (daily_bars.filter(since("price_date", as_of, days) & F.col("daily_return").isNotNull())
             .groupBy("stock_id")
             .agg(F.count(F.lit(1)).alias("trading_days"),
                  F.round(exact_mean(F.col("daily_return")), 4).cast("double").alias("avg_return"),
                  F.round(F.stddev_samp("daily_return"), 4).alias("volatility"),
                  F.round(F.min("daily_return"), 4).cast("double").alias("worst_day"),
                  F.round(F.max("daily_return"), 4).cast("double").alias("best_day")))
    return (listings.join(stats, "stock_id")
            .orderBy(F.col("volatility").desc_nulls_first(), F.col("symbol"))
            .select("symbol", "company_name", "trading_days", "avg_return", "volatility", "worst_day",
                    "best_day"))


def ytd_performance(listings: DataFrame, daily_bars: DataFrame, as_of=None) -> DataFrame:
    """Return from each stock's first close of ``as_of``'s year to its newest close.

    Stocks without a bar in that year drop out. Repeated rows on either date pair with each other, so every copy shows up.
    The price table is read once, from the start of the year on: the newest bar of a stock with one in the year is there.
    """
    year = F.year(as_date(as_of))
    days = daily_bars.filter(F.col("price_date") >= F.make_date(year, F.lit(1), F.lit(1))).groupBy("stock_id", "price_date").agg(
        F.collect_list("close_price").alias("closes"))
    day = F.struct("price_date", "closes")
    ends = (days.groupBy("stock_id").agg(F.min(F.when(F.year("price_date") == year, day)).alias("first"), F.max(day).alias("last"))
            .filter("first is not null")
            .select("stock_id", F.col("first.price_date").alias("ytd_start_date"), F.col("last.price_date").alias("last_date"),
                    F.explode("first.closes").alias("ytd_open"), "last.closes")
            .select("*", F.explode("closes").alias("current_price")))
    pct = F.round(F.try_divide(F.col("current_price") - F.col("ytd_open"), F.col("ytd_open")) * 100, 2)
    return (listings.join(ends, "stock_id")
            .select("symbol", "company_name", "ytd_open", "current_price",
                    pct.cast("decimal(38,2)").alias("ytd_return_pct"), "ytd_start_date", "last_date")
            .orderBy(F.col("ytd_return_pct").desc(), F.col("symbol")))


def period_bars(daily_bars: DataFrame) -> DataFrame:
    """Weekly (from Monday) and monthly bars; of repeated daily bars the one with the smallest price_id counts."""
    values = ["open_price", "high_price", "low_price", "close_price", "volume"]
    daily = daily_bars.groupBy("stock_id", "price_date").agg(F.min(F.struct("price_id", *values)).alias("bar"))
    periods = F.array(*[F.struct(F.lit(p).alias("period"), F.trunc("price_date", p).alias("period_start"))
                        for p in ("week", "month")])
    return (daily.select("stock_id", "price_date", "bar.*", F.inline(periods)).groupBy("stock_id", "period", "period_start")
            .agg(F.min_by("open_price", "price_date").alias("open_price"), F.max("high_price").alias("high_price"),
                 F.min("low_price").alias("low_price"), F.max_by("close_price", "price_date").alias("close_price"),
                 F.sum("volume").alias("volume"), F.count("*").alias("trading_days")))
