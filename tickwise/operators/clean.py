"""Cleaning stage: validate raw bars, route rejects, deduplicate and enrich.

Raw bars arrive with repeats: the same bar extracted by several runs, and one
heavily fetched fund may hold a large share of all rows. Deduplication is a
``groupBy`` on the natural key whose ``min`` over an ordering struct is
computed partially on the map side, so repeats collapse before the shuffle and
a hot stock never lands whole in one task. Only the deduplicated bars, at most
one per stock and day, are then clustered by stock for the windowed columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions import validation as v
from tickwise.functions.rounding import r4
from tickwise.schemas import CLEAN_COLUMNS

RAW_COLUMNS = ["stock_id", "symbol", "price_date", "open_price", "high_price", "low_price", "close_price",
               "volume", "extraction_timestamp"]
PRICE_COLUMNS = ["open_price", "high_price", "low_price", "close_price"]


def _reason(ok: Column, text: str) -> Column:
    return F.when(~ok, F.lit(text + "; ")).otherwise(F.lit(""))


def with_validation(raw: DataFrame, date_range: tuple[int, int] | None = None) -> DataFrame:
    """Add the rule flags, ``is_valid_row`` and ``validation_message`` to raw bars.

    ``validation_message`` joins the failing reasons in a fixed order, each
    followed by ``"; "``, and is NULL for a valid row. ``date_range`` turns on
    the optional year/month/day bound check.
    """
    symbol_ok = v.symbol_ok()
    prices_ok = v.prices_positive()
    ohlc_ok = v.ohlc_consistent()
    volume_ok = v.volume_ok()
    date_ok = v.date_ok()
    close_ok = v.close_ok()
    parts = [_reason(symbol_ok, v.REASON_SYMBOL), _reason(prices_ok, v.REASON_PRICES),
             _reason(ohlc_ok, v.REASON_OHLC), _reason(volume_ok, v.REASON_VOLUME),
             _reason(date_ok, v.REASON_DATE), _reason(close_ok, v.REASON_PRICE_FORMAT)]
    valid = symbol_ok & prices_ok & ohlc_ok & volume_ok & date_ok & close_ok
    if date_range is not None:
        range_ok = v.date_in_range(*date_range)
        parts.append(_reason(range_ok, v.REASON_DATE_RANGE))
        valid = valid & range_ok
    message = F.concat(*parts)
    return raw.select(*RAW_COLUMNS,
                      valid.alias("is_valid_row"),
                      F.when(message != "", message).alias("validation_message"))


def rejected_rows(validated: DataFrame) -> DataFrame:
    """The reject output: every invalid raw row with its reasons, repeated rows included."""
    return (validated.filter(~F.col("is_valid_row"))
            .select("stock_id", "symbol", "price_date", "close_price", "validation_message"))


def valid_rows(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("is_valid_row")).select(*RAW_COLUMNS)


def split_valid(raw: DataFrame, date_range: tuple[int, int] | None = None) -> tuple[DataFrame, DataFrame]:
    """Route raw bars into (valid, rejected). Both are filters over one validated plan."""
    validated = with_validation(raw, date_range)
    return valid_rows(validated), rejected_rows(validated)


def store_validated(validated: DataFrame, folder: str) -> DataFrame:
    """Write validated bars once, valid and invalid ones to folders of their own, and read them back.

    The raw bars are thus scanned and validated once, however much is done with either part, and ``valid_rows`` and
    ``rejected_rows`` of the result read only their own folder.
    """
    validated.write.mode("overwrite").partitionBy("is_valid_row").parquet(folder)
    return validated.sparkSession.read.schema(validated.schema).parquet(folder)


def dedupe_keys(valid: DataFrame) -> DataFrame:
    """Per (stock_id, price_date), the best row so far as one ordering struct ``k``.

    The struct orders by extraction time, then close, open, high, low, then
    volume with NULL first, so its ``min`` is the row to keep. Being a plain
    ``min``, it is computed partially before the shuffle, and partial results
    from separate batches merge with another ``min`` (see ``merge_keys``).
    """
    keyed = valid.select(
        "stock_id", v.parsed_date("price_date").alias("price_date"),
        F.struct(F.col("extraction_timestamp"), F.col("close_price"), F.col("open_price"),
                 F.col("high_price"), F.col("low_price"), F.col("volume").isNotNull().alias("has_volume"),
                 F.col("volume"), F.col("symbol")).alias("k"))
    return merge_keys(keyed)


def merge_keys(keyed: DataFrame) -> DataFrame:
    """Merge (stock_id, price_date, k) rows, keeping the smallest ``k`` per key."""
    return keyed.groupBy("stock_id", "price_date").agg(F.min("k").alias("k"))


def expand_keys(best: DataFrame) -> DataFrame:
    """The raw bar columns (with a ``date`` price_date) from (stock_id, price_date, k)."""
    return best.select("stock_id", "k.symbol", "price_date", *[F.col("k." + c).alias(c) for c in PRICE_COLUMNS],
                       "k.volume", "k.extraction_timestamp")


def dedupe_bars(valid: DataFrame) -> DataFrame:
    """One bar per (stock_id, price_date): the earliest extraction, ties by the smallest close,
    open, high, low, then volume with NULL first. ``price_date`` becomes a ``date``."""
    return expand_keys(dedupe_keys(valid))


def change_columns(open_price: Column, close: Column, previous: Column) -> tuple[Column, Column, Column]:
    """Price change, change percent and daily return of a bar of doubles; the return is 0 without a previous close."""
    return (r4(close - open_price), r4((close - open_price) / open_price * 100),
            F.coalesce(F.when(previous > 0, r4((close - previous) / previous * 100)), F.lit(0.0)))


def enrich(bars: DataFrame) -> DataFrame:
    """Add price change, change percent and daily return, and type prices as doubles.

    ``daily_return`` is the percent change from the previous kept bar of the
    same stock, 0 on its first bar.
    """
    w = Window.partitionBy("stock_id").orderBy("price_date")
    typed = bars.select("stock_id", "symbol", "price_date",
                        *[F.col(c).cast("double").alias(c) for c in PRICE_COLUMNS],
                        "volume", "extraction_timestamp")
    change, change_pct, daily_return = change_columns(F.col("open_price"), F.col("close_price"),
                                                      F.lag("close_price").over(w))
    return typed.select(
        "stock_id", "symbol", "price_date", "open_price", "high_price", "low_price", "close_price", "volume",
        change.alias("price_change"), change_pct.alias("price_change_pct"), daily_return.alias("daily_return"),
        "extraction_timestamp",
    ).select(*CLEAN_COLUMNS)


def intraday_range(bars: DataFrame) -> DataFrame:
    """Add the intraday range, high minus low, and that range as a percent of the open, both rounded.

    The cleaning step computes these but the clean stage does not store them.
    Prices must already be doubles, as in the clean stage.
    """
    h, lo, o = F.col("high_price"), F.col("low_price"), F.col("open_price")
    return bars.select("*", r4(h - lo).alias("intraday_range"), r4((h - lo) / o * 100).alias("intraday_range_pct"))


def clean_bars(raw: DataFrame, date_range: tuple[int, int] | None = None) -> DataFrame:
    """The 12-column clean stage from raw bars: validate, deduplicate, enrich."""
    valid, _ = split_valid(raw, date_range)
    return enrich(dedupe_bars(valid))


def clean_with_rejects(raw: DataFrame, date_range: tuple[int, int] | None = None) -> tuple[DataFrame, DataFrame]:
    """(clean stage, reject output) from one validated plan."""
    valid, rejected = split_valid(raw, date_range)
    return enrich(dedupe_bars(valid)), rejected
