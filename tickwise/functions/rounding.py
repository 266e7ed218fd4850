"""Rounding rules.

The pipeline rounds doubles by scaling, adding one half, taking the floor
and scaling back, so that stored values agree with earlier loads. Ties therefore go towards
positive infinity, which differs from Spark's ``round`` (half away from zero)
on negative ties, so ``r4`` and ``r2`` are used throughout the pipeline.
Reports round exact decimal means half away from zero instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(c: Column, places: int) -> Column:
    """``floor(c * 10^places + 0.5) / 10^places`` on doubles; NULL stays NULL."""
    scale = float(10 ** places)
    return F.floor(c * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def r4(c: Column) -> Column:
    return round_half_up(c, 4)


def r2(c: Column) -> Column:
    return round_half_up(c, 2)


def exact_mean(c: Column, integral: bool = False) -> Column:
    """Mean of the non-NULL values of ``c`` as an exact decimal quotient.

    Spark's ``avg`` of a decimal is already rounded to a few extra places and
    the ``avg`` of an integer is a double, so rounding either again can round
    twice. Summing exactly and dividing once keeps seventeen or more places
    before the final rounding.
    """
    total = F.sum(c).cast("decimal(20,0)") if integral else F.sum(c)
    return F.try_divide(total, F.count(c).cast("decimal(20,0)"))


def rounded_mean(c: Column, places: int, integral: bool = False) -> Column:
    """Exact mean rounded half away from zero to ``places``, as ``decimal(38, places)``."""
    return F.round(exact_mean(c, integral), places).cast(f"decimal(38,{places})")


def rounded_ratio_pct(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """``numerator / denominator * 100`` rounded half away from zero, computed on decimals."""
    num = numerator.cast("decimal(38,0)") * F.lit(100)
    return F.round(F.try_divide(num, denominator.cast("decimal(20,0)")), places).cast(f"decimal(38,{places})")
