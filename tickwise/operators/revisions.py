"""Revised and repaired bars: what the quote service changed later, and a price table whose rules hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.validation import parsed_date
from tickwise.operators.clean import PRICE_COLUMNS, change_columns
from tickwise.operators.common import as_timestamp
from tickwise.operators.quality import broken_price_rules
from tickwise.operators.reshape import PRICE_TYPES, to_storage
from tickwise.schemas import STORED_PRICE_COLUMNS

DERIVED = ["price_change", "price_change_pct", "daily_return"]


def bar_revisions(valid: DataFrame) -> DataFrame:
    """Bars whose last extract differs from their first one in a price or the volume.

    ``valid`` has the valid raw rows. Repeats of one extract fold into one row first, in each task, so that a heavily
    fetched stock is small before it is shuffled.
    """
    values = F.struct("close_price", "open_price", "high_price", "low_price", F.col("volume").isNotNull().alias("has_volume"),
                      "volume")
    extracts = (valid.select("stock_id", parsed_date("price_date").alias("price_date"),
                             F.col("extraction_timestamp").alias("extracted"), values.alias("v"))
                .groupBy("stock_id", "price_date", "extracted").agg(F.min("v").alias("v")))
    ends = extracts.groupBy("stock_id", "price_date").agg(F.min(F.struct("extracted", "v")).alias("first"),
                                                          F.max(F.struct("extracted", "v")).alias("last"))
    columns = [F.col(f"{end}.v.{name}").alias(f"{end}_{name.removesuffix('_price')}")
               for name in [*PRICE_COLUMNS, "volume"] for end in ("first", "last")]
    return ends.filter(~F.col("first.v").eqNullSafe(F.col("last.v"))).select(
        "stock_id", "price_date", F.col("first.extracted").alias("first_extracted"),
        F.col("last.extracted").alias("last_extracted"), *columns)


def judged_bars(daily_bars: DataFrame) -> DataFrame:
    """The stored bars with the ``reason`` for which each has to go, NULL for those that stay.

    A bar goes when it breaks price or volume rules, which the reason names, or when a later load of the same stock and
    day replaces it: the one created last stays, of equals the one with the largest id.
    """
    ruled = daily_bars.select(*STORED_PRICE_COLUMNS, broken_price_rules().alias("broken"))
    latest = Window.partitionBy("stock_id", "price_date", F.col("broken") == "").orderBy(
        F.col("created_at").desc(), F.col("price_id").desc())
    reason = F.when(F.col("broken") != "", F.col("broken")).when(F.row_number().over(latest) > 1, "replaced by a later load")
    return ruled.select(*STORED_PRICE_COLUMNS, reason.alias("reason"))


def recomputed(bars: DataFrame, run_ts) -> DataFrame:
    """The bars with their changes and returns computed anew, and ``does_not_fit`` where a value exceeds its stored type.

    ``updated_at`` becomes ``run_ts`` where one of the three values changed.
    """
    number = lambda name: F.col(name).cast("double")
    previous = F.lag("close_price").over(Window.partitionBy("stock_id").orderBy("price_date")).cast("double")
    fresh = dict(zip(DERIVED, change_columns(number("open_price"), number("close_price"), previous)))
    staged = bars.select(*STORED_PRICE_COLUMNS, *[value.alias(f"exact_{name}") for name, value in fresh.items()])
    stored = {name: to_storage(F.col(f"exact_{name}"), PRICE_TYPES[name]) for name in DERIVED}
    same, fits = F.lit(True), F.lit(True)
    for name, value in stored.items():
        same = same & value.eqNullSafe(F.col(name))
        fits = fits & (value.isNotNull() | F.col(f"exact_{name}").isNull())
    new = stored | {"updated_at": F.when(same, F.col("updated_at")).otherwise(as_timestamp(run_ts))}
    return staged.select(*[new.get(c, F.col(c)).alias(c) for c in STORED_PRICE_COLUMNS], (~fits).alias("does_not_fit"))
