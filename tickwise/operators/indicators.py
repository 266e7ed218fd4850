"""Technical indicators per stock over a daily close series.

Plan shape: the series is hash-partitioned on ``stock_id`` once, by the first
window. The SMA and Bollinger columns are bounded-frame window aggregates in
the JVM; the EMA, MACD and RSI recurrences then run in one ``mapInArrow``
pass over the same partitions, already sorted by (stock_id, price_date), so
the whole indicator plan has a single exchange and no per-group
materialization. Periods are parameters; the defaults are the usual ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tickwise.functions.rounding import r4
from tickwise.operators.kernels import RECURRENCE_COLUMNS, recurrence_partitions
from tickwise.schemas import INDICATOR_COLUMNS, SIGNAL_COLUMNS

SMA_PERIODS = (10, 20, 50, 200)
BAND_COLUMNS = ["bb_middle", "bb_upper", "bb_lower", "bb_width"]


def _by_stock() -> Window:
    return Window.partitionBy("stock_id").orderBy("price_date")


def _trailing(n: int) -> Window:
    return _by_stock().rowsBetween(-(n - 1), Window.currentRow)


def series_from_daily_bars(daily_bars: DataFrame) -> DataFrame:
    """One close per (stock_id, price_date) from stored bars; a repeated key uses its smallest price_id.

    The ``min`` of a (price_id, close) struct is combined map-side, so repeated
    keys shrink before the shuffle.
    """
    best = (daily_bars
            .groupBy("stock_id", "price_date")
            .agg(F.min(F.struct("price_id", "close_price")).alias("k")))
    return best.select("stock_id", "price_date", F.col("k.close_price").cast("double").alias("close_price"))


def with_frame_indicators(series: DataFrame, close: str = "close_price", sma_periods=SMA_PERIODS,
                          bb_period: int = 20, bb_k: float = 2.0) -> DataFrame:
    """Add ``sma_N`` for each period and the four Bollinger columns.

    ``sma_N`` is the rounded mean of the last N closes from bar N on. The bands
    use the two-pass population deviation over the last ``bb_period`` closes;
    the width comes from the unrounded bands.
    """
    c = F.col(close)
    bar = F.row_number().over(_by_stock())
    cols = [F.when(bar >= n, r4(F.sum(c).over(_trailing(n)) / n)).alias(f"sma_{n}") for n in sma_periods]
    staged = series.select("*", bar.alias("_bar"), *cols,
                           (F.sum(c).over(_trailing(bb_period)) / bb_period).alias("_bb_mean"),
                           F.collect_list(c).over(_trailing(bb_period)).alias("_bb_window"))
    mean = F.col("_bb_mean")
    sq = F.aggregate("_bb_window", F.lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean))
    sd = F.sqrt(sq / bb_period)
    upper = mean + F.lit(bb_k) * sd
    lower = mean - F.lit(bb_k) * sd
    ready = F.col("_bar") >= bb_period
    return staged.select(
        *[n for n in staged.columns if not n.startswith("_")],
        F.when(ready, r4(mean)).alias("bb_middle"),
        F.when(ready, r4(upper)).alias("bb_upper"),
        F.when(ready, r4(lower)).alias("bb_lower"),
        F.when(ready, r4(upper - lower)).alias("bb_width"))


def _recurrence_pass(df: DataFrame, close: str, fast: int, slow: int, signal: int, rsi_period: int) -> DataFrame:
    out_schema = StructType(df.schema.fields + [StructField(n, DoubleType(), True) for n in RECURRENCE_COLUMNS])

    def run(batches):
        return recurrence_partitions(batches, close, fast=fast, slow=slow, signal=signal, rsi_period=rsi_period)

    return df.sortWithinPartitions("stock_id", "price_date").mapInArrow(run, out_schema)


def with_recurrences(df: DataFrame, close: str = "close_price", fast: int = 12, slow: int = 26,
                     signal: int = 9, rsi_period: int = 14, clustered: bool = False) -> DataFrame:
    """Add ``ema_12``, ``ema_26``, ``macd_line``, ``macd_signal``, ``macd_histogram`` and ``rsi``.

    Pass ``clustered=True`` when ``df`` is already hash-partitioned on
    ``stock_id`` (for example by an upstream window); otherwise it is
    repartitioned first. The sort within partitions is dropped by the
    optimizer when the child is already ordered by (stock_id, price_date).
    """
    source = df if clustered else df.repartition("stock_id")
    return _recurrence_pass(source, close, fast, slow, signal, rsi_period)


def signal_columns(close: str = "close_price") -> list[Column]:
    """The five text signals, from the rounded indicator columns."""
    s10, s50, s200 = F.col("sma_10"), F.col("sma_50"), F.col("sma_200")
    line, sig, rsi = F.col("macd_line"), F.col("macd_signal"), F.col("rsi")
    upper, lower, c = F.col("bb_upper"), F.col("bb_lower"), F.col(close)
    return [
        F.when(s10 > s50, "BULLISH").when(s10 < s50, "BEARISH").when(s10 == s50, "NEUTRAL").alias("trend_signal"),
        F.when(s50 > s200, "GOLDEN_CROSS").when(s50 < s200, "DEATH_CROSS").alias("cross_signal"),
        F.when(line > sig, "BULLISH").when(line < sig, "BEARISH").alias("macd_signal_interpretation"),
        F.when(rsi >= 70, "OVERBOUGHT").when(rsi <= 30, "OVERSOLD").when(rsi.isNotNull(), "NEUTRAL")
        .alias("rsi_signal"),
        F.when(upper.isNull() | lower.isNull(), None).when(c >= upper, "ABOVE_UPPER")
        .when(c <= lower, "BELOW_LOWER").otherwise("WITHIN_BANDS").alias("bb_position"),
    ]


def with_indicators(series: DataFrame, close: str = "close_price") -> DataFrame:
    """All 19 indicator and signal columns after the series' own columns, in the wide-stage order.

    The frame windows cluster the rows by ``stock_id`` (reusing the input's
    partitioning when it already has it), and the recurrence pass runs on
    those same partitions.
    """
    base = list(series.columns)
    framed = with_frame_indicators(series, close)
    full = with_recurrences(framed, close, clustered=True)
    labelled = full.select("*", *signal_columns(close))
    return labelled.select(*base, *INDICATOR_COLUMNS)


def indicator_subset(series: DataFrame, columns: list[str], close: str = "close_price") -> DataFrame:
    """Only the requested indicator columns, skipping the Python pass or the frame windows when none needs them."""
    if set(columns) <= set(RECURRENCE_COLUMNS):
        return with_recurrences(series, close).select("stock_id", "price_date", *columns)
    needs_recurrence = any(c in RECURRENCE_COLUMNS or c in SIGNAL_COLUMNS for c in columns)
    framed = with_frame_indicators(series, close)
    if not needs_recurrence:
        return framed.select("stock_id", "price_date", *columns)
    full = with_recurrences(framed, close, clustered=True).select("*", *signal_columns(close))
    return full.select("stock_id", "price_date", *columns)


def signal_outcomes(series: DataFrame, horizons: tuple[int, ...] = (5, 20), close: str = "close_price") -> DataFrame:
    """Per signal, label and horizon: how closes moved in the bars that followed, over all stocks.

    Later closes are looked up on the partitioning that the indicators need anyway; what is shuffled after that is one
    partial sum per task and label.
    """
    later = series.select("*", *[F.lead(close, h).over(_by_stock()).alias(f"close_after_{h}") for h in horizons])
    labelled = with_recurrences(with_frame_indicators(later, close), close, clustered=True).select("*", *signal_columns(close))
    signals = F.array(*[F.struct(F.lit(s).alias("signal_name"), F.col(s).alias("signal_value")) for s in SIGNAL_COLUMNS])
    moves = F.array(*[F.struct(F.lit(h).alias("horizon"), F.col(f"close_after_{h}").alias("later")) for h in horizons])
    rows = (labelled.filter(F.col(close) > 0).select(F.col(close).alias("now"), moves.alias("moves"), F.inline(signals))
            .filter("signal_value is not null").select("now", "signal_name", "signal_value", F.inline("moves"))
            .filter("later is not null"))
    return rows.groupBy("signal_name", "signal_value", "horizon").agg(
        F.count("*").alias("bars"), F.avg((F.col("later") - F.col("now")) / F.col("now") * 100).alias("mean_return_pct"),
        F.avg((F.col("later") > F.col("now")).cast("double")).alias("rise_share"))
