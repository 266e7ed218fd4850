"""What following the indicators would have earned, and how sectors did."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.operators.indicators import with_indicators

#: The labels on which each signal buys and sells.
TRADES = {"trend_signal": ("BULLISH", "BEARISH"), "cross_signal": ("GOLDEN_CROSS", "DEATH_CROSS"),
          "macd_signal_interpretation": ("BULLISH", "BEARISH"), "rsi_signal": ("OVERSOLD", "OVERBOUGHT"),
          "bb_position": ("BELOW_LOWER", "ABOVE_UPPER")}


def signal_trades(series: DataFrame) -> DataFrame:
    """Every purchase that following a signal would have made in a stock, with its sale and return.

    Of a signal's buying and selling bars, those count at which the action changes: the first purchase, the sale after it,
    and so on. A position that is still open is valued at the stock's last bar. All windows work on the partitioning by
    stock that the indicators need anyway.
    """
    by_stock = Window.partitionBy("stock_id").orderBy("price_date")
    whole = by_stock.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    bars = with_indicators(series).withColumns({
        "bar": F.row_number().over(by_stock), "last_bar": F.count("*").over(whole), "last_close": F.last("close_price").over(whole)})
    actions = F.array(*[F.struct(F.lit(name).alias("signal_name"), F.when(F.col(name) == buy, True).when(
        F.col(name) == sell, False).alias("buys")) for name, (buy, sell) in TRADES.items()])
    order = Window.partitionBy("stock_id", "signal_name").orderBy("price_date")
    turns = (bars.select("stock_id", "price_date", "close_price", "bar", "last_bar", "last_close", F.inline(actions))
             .filter("buys is not null").withColumn("before", F.coalesce(F.lag("buys").over(order), F.lit(False)))
             .filter("buys != before"))
    sold = F.lead(F.struct("price_date", "close_price", "bar")).over(order)
    price, end = F.col("close_price"), F.coalesce(F.col("sold.close_price"), F.col("last_close"))
    return turns.withColumn("sold", sold).filter("buys").select(
        "stock_id", "signal_name", F.col("price_date").alias("entry_date"), price.alias("entry_price"),
        F.col("sold.price_date").alias("exit_date"), F.col("sold.close_price").alias("exit_price"),
        (F.coalesce(F.col("sold.bar"), F.col("last_bar")) - F.col("bar")).cast("long").alias("bars_held"),
        F.when(price > 0, (end - price) / price * 100).alias("return_pct"))


def sector_index(series: DataFrame, fundamentals: DataFrame, listings: DataFrame) -> DataFrame:
    """Daily return and index level of each sector, its stocks weighted by their latest earlier market capitalization.

    Company snapshots and bars of a stock are put in one order, where a snapshot comes after the bars of its own day; the
    last one before a bar gives its weight. The running product has one row per sector and day.
    """
    price = F.col("close_price")
    before = F.lag("close_price").over(Window.partitionBy("stock_id").orderBy("price_date"))
    returns = series.withColumn("before", before).select(
        "stock_id", F.col("price_date").alias("day"), F.lit(0).alias("snapshot"), F.lit(None).cast("long").alias("market_cap"),
        F.when((price > 0) & (F.col("before") > 0), price / F.col("before") - 1).alias("change"))
    caps = (fundamentals.filter("market_cap > 0").groupBy("stock_id", F.col("overview_date").alias("day"))
            .agg(F.max(F.struct("created_at", "overview_id", "market_cap"))["market_cap"].alias("market_cap"))
            .select("stock_id", "day", F.lit(1).alias("snapshot"), "market_cap", F.lit(None).cast("double").alias("change")))
    weight = F.last("market_cap", ignorenulls=True).over(Window.partitionBy("stock_id").orderBy("day", "snapshot"))
    weighted = (returns.unionByName(caps).withColumn("weight", weight.cast("double"))
                .filter("change is not null and weight is not null")
                .join(listings.filter("sector is not null").select("stock_id", "sector"), "stock_id"))
    days = weighted.groupBy("sector", F.col("day").alias("price_date")).agg(
        F.count("*").alias("stocks"), (F.sum(F.col("change") * F.col("weight")) / F.sum("weight") * 100).alias("return_pct"))
    level = F.product(1 + F.col("return_pct") / 100).over(Window.partitionBy("sector").orderBy("price_date"))
    return days.select("*", (100 * level).alias("index_level"))
