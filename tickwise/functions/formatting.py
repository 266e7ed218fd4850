"""Display formatting for the dashboard tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_AVAILABLE = "N/A"


def fixed(c: Column, places: int) -> Column:
    """A decimal as text with exactly ``places`` decimals, rounded half away from zero; NULL gives N/A."""
    return F.coalesce(F.round(c.cast("decimal(38,10)"), places).cast(f"decimal(38,{places})").cast("string"),
                      F.lit(NOT_AVAILABLE))


def grouped_integer(c: Column) -> Column:
    """An integer with "," between groups of three digits; NULL gives N/A."""
    return F.coalesce(F.format_number(c, 0), F.lit(NOT_AVAILABLE))


def day_first_date(c: Column) -> Column:
    return F.date_format(c, "dd/MM/yyyy")


def epoch_millis(date_col: Column) -> Column:
    """Milliseconds from 1970-01-01T00:00Z to midnight UTC of a date."""
    return F.unix_date(date_col).cast("long") * F.lit(86_400_000)
