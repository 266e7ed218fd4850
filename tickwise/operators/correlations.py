"""How closely the daily returns of every two stocks move together.

The result has a row per pair of stocks, so the work is a matrix product, not a join of every bar with every other of its day:
stocks are dealt into blocks, each pair of blocks goes to one task, and the sums of all its pairs come from a few products of
whole matrices. A stock is sent once per block, as one row with all its returns, and a task holds the returns of two blocks of
stocks; what else it needs for the products is made for some days at a time.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Stocks in a block, on average.
BLOCK_STOCKS = 200
#: Spans of days that are multiplied at a time.
SPANS = 1024
#: Share of the sum of squares that must be left as variance; below it, sums have lost too many digits.
SAFE_SHARE = 1e-6


def daily_returns(series: DataFrame, close: str = "close_price") -> DataFrame:
    """``stock_id``, ``price_date``, ``previous_date`` and ``daily_return``, for bars where both closes are above 0."""
    by_stock = Window.partitionBy("stock_id").orderBy("price_date")
    before = series.select("stock_id", "price_date", F.col(close).alias("now"), F.lag(close).over(by_stock).alias("last"),
                           F.lag("price_date").over(by_stock).alias("previous_date"))
    return before.filter("now > 0 and last > 0").select(
        "stock_id", "price_date", "previous_date", (F.col("now") / F.col("last") - 1).alias("daily_return"))


def correlation(x: np.ndarray, y: np.ndarray) -> float:
    """Pearson's coefficient of two series, NaN if either has only equal values."""
    if x.min() == x.max() or y.min() == y.max():
        return np.nan
    x, y = x - x.mean(), y - y.mean()
    x, y = x / np.abs(x).max(), y / np.abs(y).max()
    return float(x @ y / np.sqrt((x @ x) * (y @ y)))


def _matrix(rows: pd.DataFrame, spans: np.ndarray) -> np.ndarray:
    """The returns of a block's stocks, with one row per span of days and one column per stock; NaN: none."""
    returns = np.full((len(spans), len(rows)), np.nan)
    for column, (own, values) in enumerate(zip(rows["spans"], rows["returns"])):
        returns[np.searchsorted(spans, own), column] = values
    return returns


def _sums(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Over the common days of each stock in ``a`` and each in ``b``: their number, and the sums of x, y, x*x, y*y and x*y."""
    # A stock's own mean is taken off first: coefficients stay the same, and the sums keep their digits.
    mean_a, mean_b = np.nanmean(a, axis=0), np.nanmean(b, axis=0)
    sums = np.zeros((6, a.shape[1], b.shape[1]))
    for start in range(0, len(a), SPANS):
        part_a, part_b = a[start:start + SPANS], b[start:start + SPANS]
        in_a, in_b = (~np.isnan(part_a)).astype(float), (~np.isnan(part_b)).astype(float)
        x, y = np.nan_to_num(part_a - mean_a), np.nan_to_num(part_b - mean_b)
        for i, (left, right) in enumerate([(in_a, in_b), (x, in_b), (in_a, y), (x * x, in_b), (in_a, y * y), (x, y)]):
            sums[i] += left.T @ right
    return sums


def block_correlations(min_days: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """For the returns of two blocks (or of one, paired with itself): a row per pair of stocks."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        left = rows["block"] == rows["block_a"]
        one = rows["block_a"].iat[0] == rows["block_b"].iat[0]
        rows_a, rows_b = rows[left], rows[left if one else ~left]
        if not len(rows_a) or not len(rows_b):
            return pd.DataFrame({"stock_a": [], "stock_b": [], "common_days": [], "correlation": []})

        stocks_a, stocks_b = rows_a["stock_id"].to_numpy(), rows_b["stock_id"].to_numpy()
        spans = np.unique(np.concatenate(rows["spans"].tolist()))
        a = _matrix(rows_a, spans)
        b = a if one else _matrix(rows_b, spans)
        days, sum_x, sum_y, squares_x, squares_y, products = _sums(a, b)
        with np.errstate(divide="ignore", invalid="ignore"):
            var_x, var_y = squares_x - sum_x * sum_x / days, squares_y - sum_y * sum_y / days
            found = (products - sum_x * sum_y / days) / np.sqrt(var_x * var_y)
        safe = (var_x > SAFE_SHARE * squares_x) & (var_y > SAFE_SHARE * squares_y) & np.isfinite(found)

        wanted = days >= min_days
        if one:
            wanted &= np.triu(np.ones_like(wanted), 1)
        for i, j in np.argwhere(wanted & ~safe):
            both = ~np.isnan(a[:, i] + b[:, j])
            found[i, j] = correlation(a[both, i], b[both, j])
        i, j = np.nonzero(wanted)
        return pd.DataFrame({"stock_a": np.minimum(stocks_a[i], stocks_b[j]), "stock_b": np.maximum(stocks_a[i], stocks_b[j]),
                             "common_days": days[i, j].astype(np.int64), "correlation": np.clip(found[i, j], -1.0, 1.0)})

    return run


def return_correlations(series: DataFrame, min_days: int = 2, block_stocks: int = BLOCK_STOCKS) -> DataFrame:
    """One row per pair of stocks with at least ``min_days`` common days: ``common_days`` and their ``correlation``.

    ``series`` has one close per ``stock_id`` and ``price_date``. On a common day both stocks have a return over the same span
    of days. The correlation is NULL if either stock's returns on these days are all equal.
    """
    returns = daily_returns(series)
    blocks = max(1, -(-series.select("stock_id").distinct().count() // block_stocks))
    block = F.pmod(F.xxhash64("stock_id"), F.lit(blocks)).cast("int")
    # The days that a return spans, as one number: its date and how many days lie between.
    span = F.shiftleft(F.unix_date("price_date").cast("long"), 20) + F.datediff("price_date", "previous_date")
    stocks = returns.groupBy("stock_id").agg(F.collect_list(F.struct(span.alias("span"), "daily_return")).alias("r"))
    sent = (stocks.select("stock_id", F.col("r.span").alias("spans"), F.col("r.daily_return").alias("returns"), block.alias("block"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
            .withColumn("block_a", F.least("block", "other")).withColumn("block_b", F.greatest("block", "other")).drop("other"))
    pairs = sent.groupBy("block_a", "block_b").applyInPandas(
        block_correlations(min_days), "stock_a long, stock_b long, common_days long, correlation double")
    return pairs.withColumn("correlation", F.nanvl("correlation", F.lit(None).cast("double")))
