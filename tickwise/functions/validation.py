"""Row validation rules for raw bars.

Each rule is a non-NULL boolean column. A NULL price or volume compares as 0,
so a NULL volume passes and a NULL price fails.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One to five capital letters, nothing else. ``\z`` anchors at the true end:
# Java's ``$`` would also accept a trailing newline.
SYMBOL_PATTERN = r"^[A-Z]{1,5}\z"
# Exactly yyyy-MM-dd in digits; calendar validity is checked by parsing.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Rejection reasons, in the order they are listed in a message.
REASON_SYMBOL = "Invalid symbol format"
REASON_PRICES = "Negative/zero prices"
REASON_OHLC = "Invalid OHLC relationship"
REASON_VOLUME = "Invalid volume"
REASON_DATE = "Invalid date format"
REASON_PRICE_FORMAT = "Invalid price format"
REASON_DATE_RANGE = "Date out of range"


def _z(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0))


def parsed_date(c: str = "price_date") -> Column:
    """The text date as a ``date`` when it is exactly yyyy-MM-dd and a real calendar day, else NULL."""
    text = F.col(c)
    return F.when(text.rlike(DATE_PATTERN),
                  F.try_to_timestamp(text, F.lit("yyyy-MM-dd")).cast("date"))


def symbol_ok(c: str = "symbol") -> Column:
    return F.coalesce(F.col(c).rlike(SYMBOL_PATTERN), F.lit(False))


def prices_positive() -> Column:
    return (_z("open_price") > 0) & (_z("high_price") > 0) & (_z("low_price") > 0) & (_z("close_price") > 0)


def ohlc_consistent() -> Column:
    o, h, lo, c = _z("open_price"), _z("high_price"), _z("low_price"), _z("close_price")
    return (h >= lo) & (h >= o) & (h >= c) & (lo <= o) & (lo <= c)


def volume_ok() -> Column:
    return _z("volume") >= 0


def date_ok(c: str = "price_date") -> Column:
    return parsed_date(c).isNotNull()


def close_ok() -> Column:
    return F.coalesce(F.col("close_price") > 0, F.lit(False))


def date_in_range(min_year: int, max_year: int, c: str = "price_date") -> Column:
    """Year, month and day bounds on the text date; an optional rule, off by default."""
    year = F.substring(F.col(c), 1, 4).try_cast("int")
    month = F.substring(F.col(c), 6, 2).try_cast("int")
    day = F.substring(F.col(c), 9, 2).try_cast("int")
    return F.coalesce(year.between(min_year, max_year) & month.between(1, 12) & day.between(1, 31), F.lit(False))
