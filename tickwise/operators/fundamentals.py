"""Reports over the company snapshots: the newest per stock, and their faults."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.operators.common import as_timestamp

SNAPSHOT_COLUMNS = ["overview_date", "market_cap", "pe_ratio", "peg_ratio", "book_value", "dividend_per_share",
                    "dividend_yield", "eps", "revenue_per_share", "profit_margin", "week_52_high", "week_52_low",
                    "moving_avg_50", "moving_avg_200", "shares_outstanding"]


def newest_snapshots(fundamentals: DataFrame) -> DataFrame:
    """Each stock's row of the latest ``overview_date``; of equal dates the one created last, then the largest id."""
    order = F.struct("overview_date", "created_at", "overview_id")
    newest = fundamentals.groupBy("stock_id").agg(
        F.max_by(F.struct("overview_id", *SNAPSHOT_COLUMNS), order).alias("snapshot"))
    return newest.select("stock_id", "snapshot.*")


def latest_with_range_check(listings: DataFrame, fundamentals: DataFrame, daily_bars: DataFrame,
                            days: int = 364) -> DataFrame:
    """The newest snapshots with their 52-week range held against the bars of the ``days`` up to the snapshot.

    Bars meet one row per stock and are reduced to one high and low before the snapshot's own columns join. Prices that
    are NULL or not above 0 do not count; without any, the range cannot be checked and ``range_matches`` is NULL.
    """
    newest = newest_snapshots(fundamentals)
    window = newest.select("stock_id", "overview_date")
    high, low = F.col("high_price"), F.col("low_price")
    ranges = (daily_bars.select("stock_id", "price_date", "high_price", "low_price").join(window, "stock_id")
              .filter((F.col("price_date") <= F.col("overview_date"))
                      & (F.col("price_date") > F.date_sub("overview_date", days)))
              .groupBy("stock_id").agg(F.max(F.when(high > 0, high)).alias("bars_high"),
                                       F.min(F.when(low > 0, low)).alias("bars_low")))
    high_off, low_off = F.col("high_difference"), F.col("low_difference")
    return (newest.join(listings.select("stock_id", "symbol"), "stock_id", "left").join(ranges, "stock_id", "left")
            .withColumns({"high_difference": F.col("week_52_high") - F.col("bars_high"),
                          "low_difference": F.col("week_52_low") - F.col("bars_low")})
            .select("overview_id", "stock_id", "symbol", *SNAPSHOT_COLUMNS, "bars_high", "bars_low", "high_difference",
                    "low_difference", F.when(high_off.isNotNull() & low_off.isNotNull(), (high_off == 0) & (low_off == 0))
                    .alias("range_matches")))


def merge_snapshots(deliveries: DataFrame, run_ts, stored: DataFrame | None = None) -> DataFrame:
    """The fundamentals table after the deliveries took effect, in order of creation and id.

    The first row of a stock and day gives the id and creation time, the last one the values; ``updated_at`` becomes
    ``run_ts`` where a later row updated an earlier one. Rows already ``stored`` come before all deliveries.
    """
    columns = ["overview_id", "stock_id", *SNAPSHOT_COLUMNS, "created_at", "updated_at"]
    rows = deliveries.select(*columns, F.lit(1).alias("turn"))
    if stored is not None:
        rows = stored.select(*columns, F.lit(0).alias("turn")).unionByName(rows)
    order = F.struct("turn", "created_at", "overview_id")
    merged = rows.groupBy("stock_id", "overview_date").agg(
        F.min_by(F.struct("overview_id", "created_at", "updated_at"), order).alias("first"),
        F.max_by(F.struct(*SNAPSHOT_COLUMNS[1:]), order).alias("last"), F.count("*").alias("n"))
    return merged.select("first.overview_id", "stock_id", "overview_date", "last.*", "first.created_at",
                         F.when(F.col("n") > 1, as_timestamp(run_ts)).otherwise(F.col("first.updated_at")).alias("updated_at"))


def snapshot_faults(fundamentals: DataFrame) -> DataFrame:
    """Per stock its snapshots, and those that repeat a date, have a negative P/E or a 52-week low above the high."""
    return fundamentals.groupBy("stock_id").agg(
        F.count("*").alias("snapshots"),
        (F.count("overview_date") - F.count_distinct("overview_date")).alias("repeated_snapshots"),
        F.count_if(F.col("pe_ratio") < 0).alias("negative_pe"),
        F.count_if(F.col("week_52_low") > F.col("week_52_high")).alias("inverted_ranges"))
