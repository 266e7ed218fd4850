"""Small building blocks shared by the report operators."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def as_date(value) -> Column:
    """A date parameter as a Column: a ``date``, an ISO string, or a Column (for example a scalar subquery)."""
    if isinstance(value, Column):
        return value
    if isinstance(value, (dt.date, dt.datetime)):
        return F.lit(value.isoformat()[:10]).cast("date")
    return F.lit(str(value)).cast("date")


def as_timestamp(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
    return F.lit(str(value)).cast("timestamp_ntz")


def since(date_col: str, as_of, days: int) -> Column:
    """``date_col >= as_of - days``, with no upper bound."""
    return F.col(date_col) >= F.date_sub(as_date(as_of), days)


def active(listings: DataFrame) -> DataFrame:
    """Listings whose ``is_active`` is true; NULL is not true."""
    return listings.filter(F.coalesce(F.col("is_active"), F.lit(False)))


def select_symbols(listings: DataFrame, symbols) -> DataFrame:
    """Listings whose symbol is in ``symbols``, matched exactly.

    ``symbols`` is a string, a list of strings, ``None`` for every listing, or a
    DataFrame with a ``symbol`` column, which is applied as a semi join so that
    the symbol set never passes through the driver.
    """
    if symbols is None:
        return listings
    if isinstance(symbols, DataFrame):
        return listings.join(symbols.select("symbol").distinct(), "symbol", "left_semi")
    if isinstance(symbols, str):
        symbols = [symbols]
    return listings.filter(F.col("symbol").isin(list(symbols)))


def is_type(c: str, name: str) -> Column:
    """Indicator type test that ignores case."""
    return F.lower(F.col(c)) == F.lit(name.lower())


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Number the rows of ``df`` from 1 in ``order``, without a single-partition window.

    A global sort range-partitions the rows; each partition is numbered
    locally and shifted by the row counts of the partitions before it (one
    small aggregate, one row per partition). This is the DataFrame form of
    ``zipWithIndex``. ``order`` must end in a unique tie-breaker. The sorted,
    tagged rows are checkpointed to the session's checkpoint folder, so both
    passes see the same partitions even if an executor is lost in between.
    """
    ordered = df.orderBy(*order).select("*", F.spark_partition_id().alias("_part"),
                                        F.monotonically_increasing_id().alias("_mid"))
    ordered = ordered.checkpoint(eager=True)
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    offsets = counts.select("_part", "_first",
                            (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
                            .alias("_offset"))
    numbered = ordered.join(F.broadcast(offsets), "_part").select(
        "*", (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_mid") - F.col("_first") + 1).cast("int").alias(name))
    return numbered.orderBy(name).drop("_part", "_mid", "_first", "_offset")
