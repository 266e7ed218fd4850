"""Bringing stored tables and rejected bars back in line: recovery, reconciliation and migration."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions import validation as v
from tickwise.operators import clean, reshape
from tickwise.schemas import CLEAN_COLUMNS, STORED_INDICATOR_COLUMNS

COMPARED = ["open_price", "high_price", "low_price", "close_price", "volume"]


def recover_rejected(validated: DataFrame, listings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean stage with recovered bars, rows that stay rejected) from validated raw bars.

    A rejected row gets its listing's symbol and a date without spaces around it or slashes in it. If it then passes the
    date, price and volume rules, it is recovered. Bars that were valid from the start win over recovered ones of the same
    day; returns are taken over both. ``recovered`` tells them apart.
    """
    valid = clean.dedupe_keys(clean.valid_rows(validated))
    known = listings.select("stock_id", F.col("symbol").alias("listed_symbol"))
    day = F.trim("price_date")
    day = F.when(day.rlike(r"^[0-9]{4}/[0-9]{2}/[0-9]{2}\z"), F.replace(day, F.lit("/"), F.lit("-"))).otherwise(day)
    passes = v.date_ok() & v.prices_positive() & v.ohlc_consistent() & v.volume_ok() & v.close_ok()
    tried = (validated.filter(~F.col("is_valid_row")).join(known, "stock_id", "left")
             .withColumns({"sent_symbol": F.col("symbol"), "sent_date": F.col("price_date")})
             .withColumns({"symbol": F.col("listed_symbol"), "price_date": day})
             .withColumn("recovered", F.col("listed_symbol").isNotNull() & passes))
    back = clean.dedupe_keys(tried.filter("recovered")).join(valid, ["stock_id", "price_date"], "left_anti")
    bars = clean.enrich(clean.expand_keys(valid.unionByName(back)))
    marks = back.select("stock_id", "price_date", F.lit(True).alias("found"))
    stays = tried.filter(~F.col("recovered")).select(
        "stock_id", F.col("sent_symbol").alias("symbol"), F.col("sent_date").alias("price_date"), "close_price", "validation_message")
    return (bars.join(marks, ["stock_id", "price_date"], "left")
            .select(*CLEAN_COLUMNS, F.coalesce("found", F.lit(False)).alias("recovered")), stays)


def reconcile_bars(bars: DataFrame, daily_bars: DataFrame) -> DataFrame:
    """Days on which the stored price table and the clean stage disagree: "missing", "extra" or "different".

    Clean bars are compared as the loader would store them. A repeated stored day is different if any of its rows is.
    """
    key = ["stock_id", "price_date"]
    loaded = reshape.price_rows(bars, "1970-01-01").select(*key, F.struct(*COMPARED).alias("clean"))
    both = daily_bars.select(*key, "price_id", *COMPARED).join(loaded, key, "full")
    differs = {c: F.max(~F.col(c).eqNullSafe(F.col("clean")[c])) for c in COMPARED}
    days = both.groupBy(*key).agg(F.count("price_id").alias("stored_rows"), F.max(F.col("clean").isNotNull()).alias("is_clean"),
                                  *[differing.alias(f"differs_{c}") for c, differing in differs.items()])
    names = F.concat_ws(",", *[F.when(F.col(f"differs_{c}"), c) for c in COMPARED])
    status = F.when(F.col("stored_rows") == 0, "missing").when(~F.col("is_clean"), "extra").when(names != "", "different")
    return days.withColumn("status", status).filter("status is not null").select(
        *key, "status", F.when(F.col("status") == "different", names).alias("differing_columns"), "stored_rows")


def migrate_indicators(stored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(the indicator table in its intended form, rows that can't be identified).

    Names, periods and series of the older loader are replaced. Its band rows are told apart by value where a day has just
    three different ones; its MACD rows never can be. Then one row per key stays, the one created last. Both steps work on
    the rows of one stock and day, which are brought together once.
    """
    kind, series = F.col("indicator_type"), F.col("series_type")
    bands = F.sort_array(F.collect_set(F.when(kind == "bb", F.col("indicator_value"))).over(
        Window.partitionBy("stock_id", "indicator_date")))
    staged = stored.repartition("stock_id", "indicator_date").withColumn("bands", bands)
    band = F.when(F.size("bands") == 3, F.element_at(F.array(*map(F.lit, ("lower", "middle", "upper"))),
                                                     F.array_position("bands", F.col("indicator_value")).cast("int")))
    new = {
        "indicator_type": F.when(kind.isin("sma", "ema", "rsi"), F.upper(kind)).when(kind == "bb", "BOLLINGER").otherwise(kind),
        "time_period": F.when(kind == "rsi", 14).when(kind == "bb", 20).otherwise(F.col("time_period")),
        "series_type": F.when(kind.isin("sma", "ema", "rsi"), "close").when(kind == "bb", band)
        .when(kind.isin("SMA", "EMA", "RSI"), F.coalesce(series, F.lit("close"))).otherwise(series)}
    unknown = (kind == "macd") | (kind.isin("bb", "BOLLINGER", "MACD") & new["series_type"].isNull())
    named = staged.select("*", unknown.alias("unknown"), F.struct(*[c.alias(n) for n, c in new.items()]).alias("new"))
    columns = [F.col("new")[c].alias(c) if c in new else F.col(c) for c in STORED_INDICATOR_COLUMNS]
    latest = Window.partitionBy("stock_id", "indicator_date", *new).orderBy(F.col("created_at").desc(), F.col("indicator_id").desc())
    kept = named.filter(~F.col("unknown")).select(*columns).withColumn("place", F.row_number().over(latest)).filter("place = 1")
    return kept.drop("place"), named.filter("unknown").select(*STORED_INDICATOR_COLUMNS)
