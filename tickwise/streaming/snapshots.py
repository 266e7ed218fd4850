"""Dashboard snapshots kept current as the indicator stream advances.

After each micro-batch the latest-RSI and stock-comparison rows of the stocks that it touched are computed from the rows it
wrote: for each of its stocks these run to the newest bar. The rows of all other stocks carry over from the snapshot before.
Both tables are then replaced by a new version. No batch reads what earlier ones wrote, so its cost depends on its own bars
and on the number of stocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import clean, dashboard, reshape
from tickwise.plans.load import check_price_rows
from tickwise.sources import store
from tickwise.streaming.indicator_stream import batch_rows, current_indicators

SNAPSHOTS = ("latest_rsi", "stock_comparison")


def newest_bars(rows: DataFrame) -> DataFrame:
    """Each stock's newest bar with its indicators and its change columns.

    It also has the newest RSI: once a stock has one, every later bar does.
    """
    newest = rows.groupBy("stock_id").agg(F.max_by(F.struct(*[c for c in rows.columns if c != "stock_id"]), "price_date").alias("r"))
    change, percent, daily_return = clean.change_columns(F.col("open_price"), F.col("close_price"), F.col("previous_close"))
    return newest.select("stock_id", "r.*").withColumns(
        {"price_change": change, "price_change_pct": percent, "daily_return": daily_return})


def snapshot_rows(wide: DataFrame, listings: DataFrame, run_ts) -> dict[str, DataFrame]:
    """Both snapshots from bars with indicators; fails, as the price loader does, on values that can't be stored."""
    check_price_rows(wide)
    prices = reshape.price_rows(wide, run_ts)
    rows = reshape.stored_indicator_rows(reshape.indicator_candidates(wide))
    return {"latest_rsi": dashboard.latest_rsi(listings, rows),
            "stock_comparison": dashboard.stock_comparison(listings, prices, rows)}


def refresh_snapshots(spark: SparkSession, stream_dir: str, listings: DataFrame, snapshot_dir: str, run_ts,
                      batch_id: int | None = None) -> None:
    """Replace both snapshot tables; with ``batch_id``, recompute only the stocks that batch touched."""
    rows = current_indicators(spark, stream_dir) if batch_id is None else batch_rows(spark, stream_dir, batch_id)
    newest = newest_bars(rows)
    touched = listings if batch_id is None else listings.join(newest.select("stock_id"), "stock_id", "left_semi")
    fresh = snapshot_rows(newest, touched, run_ts)
    for name in SNAPSHOTS:
        table = f"{snapshot_dir}/{name}"
        if batch_id is None or store.current_version(spark, table) is None:
            merged = fresh[name]
        else:
            kept = store.read_current(spark, table).join(touched.select("symbol"), "symbol", "left_anti")
            merged = kept.unionByName(fresh[name])
        store.publish(merged, table)


def snapshot_hook(stream_dir: str, listings: DataFrame, snapshot_dir: str, run_ts):
    def on_batch(spark: SparkSession, batch_id: int) -> None:
        refresh_snapshots(spark, stream_dir, listings, snapshot_dir, run_ts, batch_id)
    return on_batch
