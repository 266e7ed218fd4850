"""Data-quality checks, declared constraints, keys and foreign keys of the stored tables.

Parquet enforces no constraints, so each one is a job that returns the
violating rows or a count. Each check is one pass over its table: several
conditions are folded into one aggregation, or into one array that is
exploded, instead of one scan per rule.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.rounding import rounded_ratio_pct
from tickwise.operators.common import as_timestamp

# Declared check constraints of the price table, as (name, condition). A row
# violates one only when the condition is false; NULL passes.
PRICE_CONSTRAINTS = [
    ("chk_positive_prices", "open_price > 0 AND high_price > 0 AND low_price > 0 AND close_price > 0"),
    ("chk_high_low", "high_price >= low_price"),
    ("chk_high_is_highest", "high_price >= open_price AND high_price >= close_price"),
    ("chk_low_is_lowest", "low_price <= open_price AND low_price <= close_price"),
    ("chk_positive_volume", "volume >= 0"),
]
RUN_CONSTRAINTS = [("chk_execution_duration", "duration_seconds IS NULL OR duration_seconds >= 0")]

# Primary and unique keys of each stored table.
TABLE_KEYS = [
    ("listings", ["stock_id"]), ("listings", ["symbol"]),
    ("daily_bars", ["price_id"]), ("daily_bars", ["stock_id", "price_date"]),
    ("indicator_values", ["indicator_id"]),
    ("indicator_values", ["stock_id", "indicator_date", "indicator_type", "time_period", "series_type"]),
    ("fundamentals", ["overview_id"]), ("fundamentals", ["stock_id", "overview_date"]),
    ("etl_runs", ["execution_id"]), ("quality_checks", ["quality_id"]),
]

# Foreign keys: (child table, column, parent table, parent column).
FOREIGN_KEYS = [
    ("daily_bars", "stock_id", "listings", "stock_id"),
    ("indicator_values", "stock_id", "listings", "stock_id"),
    ("fundamentals", "stock_id", "listings", "stock_id"),
    ("quality_checks", "execution_id", "etl_runs", "execution_id"),
]

# Column defaults, required columns and text length limits of the stored tables.
DEFAULTS = {
    "listings": {"currency": "USD", "is_active": True},
    "etl_runs": {"records_read": 0, "records_processed": 0, "records_inserted": 0, "records_updated": 0,
                 "records_rejected": 0},
}
NOT_NULL = {
    "listings": ["stock_id", "symbol"],
    "daily_bars": ["price_id", "stock_id", "price_date", "close_price"],
    "indicator_values": ["indicator_id", "stock_id", "indicator_date", "indicator_type", "indicator_value"],
    "fundamentals": ["overview_id", "stock_id", "overview_date"],
    "etl_runs": ["execution_id", "job_name", "start_time", "status"],
    "quality_checks": ["quality_id", "table_name", "check_type"],
}
MAX_LENGTH = {
    "listings": {"symbol": 10, "company_name": 255, "sector": 100, "industry": 100, "exchange": 50, "currency": 3},
    "etl_runs": {"job_name": 255, "transformation_name": 255, "execution_type": 50, "status": 20,
                 "server_name": 100},
    "indicator_values": {"indicator_type": 20, "series_type": 20},
    "quality_checks": {"table_name": 100, "check_type": 50},
}
ROW_ID = {"listings": "stock_id", "etl_runs": "execution_id"}

STORED_TABLES = ["listings", "daily_bars", "indicator_values", "fundamentals", "etl_runs", "quality_checks"]


def _ordered_rows(rows: list[DataFrame]) -> DataFrame:
    """Union single-purpose rows and keep their listed order."""
    tagged = [df.withColumn("_ord", F.lit(i)) for i, df in enumerate(rows)]
    return reduce(DataFrame.unionByName, tagged).orderBy("_ord").drop("_ord")


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each stored table, in a fixed order."""
    rows = [tables[name].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"),
                                                                            "row_count")
            for name in STORED_TABLES if name in tables]
    return _ordered_rows(rows)


def duplicate_bars(daily_bars: DataFrame) -> DataFrame:
    """Stored (stock_id, price_date) keys held by more than one row, with the count."""
    return (daily_bars.groupBy("stock_id", "price_date").agg(F.count(F.lit(1)).alias("duplicate_count"))
            .filter(F.col("duplicate_count") > 1))


def date_coverage(listings: DataFrame, daily_bars: DataFrame) -> DataFrame:
    """First and last stored date, distinct trading days and calendar span per listing."""
    days = daily_bars.select("stock_id", "price_date").distinct()
    stats = days.groupBy("stock_id").agg(F.min("price_date").alias("first_date"),
                                         F.max("price_date").alias("last_date"),
                                         F.count(F.lit(1)).alias("trading_days"))
    return (listings.join(stats, "stock_id", "left")
            .select("stock_id", "symbol", "first_date", "last_date",
                    F.coalesce("trading_days", F.lit(0)).alias("trading_days"),
                    F.datediff("last_date", "first_date").alias("date_range_days"))
            .orderBy("symbol", "stock_id"))


def is_trading_day(day: Column) -> Column:
    """Monday to Friday, except January 1, July 4 and December 25."""
    return (F.weekday(day) < 5) & ~F.date_format(day, "MM-dd").isin("01-01", "07-04", "12-25")


def price_gaps(listings: DataFrame, daily_bars: DataFrame) -> DataFrame:
    """Runs of trading days without a bar between a stock's first and last one, with their length.

    Each bar is held against the one before it, so work grows with the bars and the days missing, not with a calendar
    per stock. Bars on other days are ignored; weekends and holidays do not split a run.
    """
    days = daily_bars.filter(is_trading_day(F.col("price_date"))).select("stock_id", "price_date").distinct()
    before = F.lag("price_date").over(Window.partitionBy("stock_id").orderBy("price_date"))
    between = F.filter(F.sequence(F.date_add("before", 1), F.date_sub("price_date", 1)), is_trading_day)
    gaps = (days.withColumn("before", before).filter(F.datediff("price_date", "before") > 1)
            .select("stock_id", between.alias("missing")).filter(F.size("missing") > 0))
    return (gaps.join(listings.select("stock_id", "symbol"), "stock_id", "left")
            .select("stock_id", "symbol", F.get("missing", F.lit(0)).alias("gap_start"),
                    F.element_at("missing", -1).alias("gap_end"), F.size("missing").cast("long").alias("missing_days")))


def null_counts(daily_bars: DataFrame) -> DataFrame:
    """NULL count of open, close and volume, one row per column, from one aggregation."""
    cols = ["open_price", "close_price", "volume"]
    agg = daily_bars.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    stacked = agg.select(F.explode(F.array(*[F.struct(F.lit(i).alias("_ord"), F.lit(c).alias("column_name"),
                                                       F.col(c).alias("null_count"))
                                             for i, c in enumerate(cols)])).alias("r")).select("r.*")
    return stacked.orderBy("_ord").drop("_ord")


def nonpositive_prices(listings: DataFrame, daily_bars: DataFrame) -> DataFrame:
    """Stored bars with any price at or below 0; a NULL price neither qualifies nor excludes a row."""
    cond = ((F.col("open_price") <= 0) | (F.col("high_price") <= 0) | (F.col("low_price") <= 0)
            | (F.col("close_price") <= 0))
    return (daily_bars.filter(cond).join(listings.select("stock_id", "symbol"), "stock_id")
            .select("symbol", "price_date", "open_price", "high_price", "low_price", "close_price"))


def invalid_ohlc(listings: DataFrame, daily_bars: DataFrame) -> DataFrame:
    """Stored bars breaking any of the five high/low relations; a relation with a NULL side does not hold."""
    h, lo, o, c = F.col("high_price"), F.col("low_price"), F.col("open_price"), F.col("close_price")
    cond = (h < lo) | (h < o) | (h < c) | (lo > o) | (lo > c)
    return (daily_bars.filter(cond).join(listings.select("stock_id", "symbol"), "stock_id")
            .select("symbol", "price_date", "high_price", "low_price", "open_price", "close_price"))


def quality_summary(listings: DataFrame, daily_bars: DataFrame) -> DataFrame:
    """Five headline metrics as (metric, text value): two aggregations, one per table."""
    stocks = listings.agg(F.count(F.lit(1)).alias("n"),
                          F.count_if(F.coalesce(F.col("is_active"), F.lit(False))).alias("active"))
    bars = daily_bars.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("stock_id").alias("stocks"),
                          F.count_if(F.col("open_price").isNull() | F.col("close_price").isNull()
                                     | F.col("volume").isNull()).alias("with_nulls"))
    mean = F.round(F.try_divide(F.col("n").cast("decimal(38,0)"), F.col("stocks").cast("decimal(20,0)")), 2)

    def rows(df: DataFrame, items: list[tuple[int, str, Column]]) -> DataFrame:
        return df.select(F.explode(F.array(*[F.struct(F.lit(i).alias("_ord"), F.lit(m).alias("metric"),
                                                      v.cast("string").alias("value"))
                                             for i, m, v in items])).alias("r")).select("r.*")

    stacked = rows(stocks, [(0, "Total Stocks", F.col("n")), (1, "Active Stocks", F.col("active"))]).unionByName(
        rows(bars, [(2, "Total Price Records", F.col("n")),
                    (3, "Avg Records per Stock", mean.cast("decimal(38,2)")),
                    (4, "Price Records with NULLs", F.col("with_nulls"))]))
    return stacked.orderBy("_ord").drop("_ord")


def _violated(condition: str) -> Column:
    """True only when the SQL condition is false; NULL passes."""
    return ~F.coalesce(F.expr(condition), F.lit(True))


def check_violations(daily_bars: DataFrame, etl_runs: DataFrame) -> DataFrame:
    """One row per stored row and violated check constraint, from one pass over each table."""

    def violations(df: DataFrame, table: str, row_id: str, constraints) -> DataFrame:
        names = F.array(*[F.when(_violated(cond), F.lit(name)) for name, cond in constraints])
        return (df.select(F.col(row_id).alias("row_id"), F.filter(names, lambda x: x.isNotNull()).alias("v"))
                .filter(F.size("v") > 0)
                .select(F.lit(table).alias("table_name"), "row_id", F.explode("v").alias("constraint_name")))

    return violations(daily_bars, "daily_bars", "price_id", PRICE_CONSTRAINTS).unionByName(
        violations(etl_runs, "etl_runs", "execution_id", RUN_CONSTRAINTS))


def price_rule_violations(df: DataFrame) -> Column:
    """True when a row breaks any price or volume constraint."""
    return reduce(lambda a, b: a | b, [_violated(cond) for _, cond in PRICE_CONSTRAINTS])


def broken_price_rules() -> Column:
    """The names of the price and volume constraints that a row breaks, joined by commas; empty if none."""
    return F.concat_ws(",", *[F.when(_violated(cond), F.lit(name)) for name, cond in PRICE_CONSTRAINTS])


def column_rules(tables: dict[str, DataFrame]) -> DataFrame:
    """Stored rows that break each NOT NULL and text length rule, one line per rule, from one pass over each table."""
    found = []
    for table in STORED_TABLES:
        rules = [(c, "not null", F.col(c).isNull()) for c in NOT_NULL[table]]
        rules += [(c, "too long", F.char_length(c) > n) for c, n in MAX_LENGTH.get(table, {}).items()]
        counts = tables[table].agg(*[F.count_if(broken).alias(f"n_{i}") for i, (_, _, broken) in enumerate(rules)])
        lines = F.array(*[F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), F.lit(rule).alias("rule"),
                                   F.col(f"n_{i}").alias("violations")) for i, (c, rule, _) in enumerate(rules)])
        found.append(counts.select(F.inline(lines)))
    return reduce(DataFrame.unionByName, found)


def apply_defaults(df: DataFrame, table: str) -> DataFrame:
    """Replace NULLs with the table's column defaults."""
    defaults = DEFAULTS.get(table, {})
    return df.select(*[F.coalesce(F.col(c), F.lit(defaults[c])).alias(c) if c in defaults else F.col(c)
                       for c in df.columns])


def conform(df: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """(conformed rows with defaults applied, violations) for one table.

    Violations are "not null" on a NULL in a required column and "too long"
    when a text value has more characters (code points) than allowed.
    """
    conformed = apply_defaults(df, table)
    checks = [F.when(F.col(c).isNull(), F.struct(F.lit(c).alias("column_name"), F.lit("not null").alias("violation")))
              for c in NOT_NULL.get(table, [])]
    checks += [F.when(F.char_length(c) > n, F.struct(F.lit(c).alias("column_name"),
                                                      F.lit("too long").alias("violation")))
               for c, n in MAX_LENGTH.get(table, {}).items()]
    found = (conformed.select(F.col(ROW_ID[table]).alias("row_id"),
                              F.filter(F.array(*checks), lambda x: x.isNotNull()).alias("v"))
             .filter(F.size("v") > 0)
             .select(F.lit(table).alias("table_name"), "row_id", F.explode("v").alias("x"))
             .select("table_name", "row_id", "x.column_name", "x.violation"))
    return conformed, found


def conform_rows(listings: DataFrame, etl_runs: DataFrame) -> DataFrame:
    """NOT NULL and length violations of the listing and run-log rows after defaults."""
    _, a = conform(listings, "listings")
    _, b = conform(etl_runs, "etl_runs")
    return a.unionByName(b)


def key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Duplicate primary and unique keys: distinct values held by several rows, and rows beyond the first.

    Rows with a NULL in any key column never collide.
    """
    rows = []
    for table, key in TABLE_KEYS:
        df = tables[table]
        not_null = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key])
        per_key = df.filter(not_null).groupBy(*key).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
        rows.append(per_key.agg(F.count(F.lit(1)).alias("duplicate_keys"),
                                F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("excess_rows"))
                    .select(F.lit(table).alias("table_name"), F.lit(",".join(key)).alias("key_columns"),
                            "duplicate_keys", "excess_rows"))
    return _ordered_rows(rows)


def orphan_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose non-NULL foreign key has no parent row, per foreign key."""
    rows = []
    for child, col, parent, parent_col in FOREIGN_KEYS:
        parents = tables[parent].select(F.col(parent_col).alias(col)).distinct()
        orphans = tables[child].select(col).filter(F.col(col).isNotNull()).join(parents, col, "left_anti")
        rows.append(orphans.agg(F.count(F.lit(1)).alias("orphan_rows"))
                    .select(F.lit(child).alias("table_name"), F.lit(col).alias("column_name"), "orphan_rows"))
    return _ordered_rows(rows)


def quality_log(daily_bars: DataFrame, execution_id: int, run_ts) -> DataFrame:
    """Null, duplicate and range checks of the stored bars as three quality-log rows.

    Two aggregations: one per-row pass for the null and range checks, and one
    over the natural key whose group sizes give both the rows checked and the
    rows in repeated keys.
    """
    ts = as_timestamp(run_ts)
    per_row = daily_bars.agg(
        F.count(F.lit(1)).alias("checked"),
        F.count_if(F.col("open_price").isNull() | F.col("close_price").isNull() | F.col("volume").isNull())
        .alias("null_failed"),
        F.count_if(price_rule_violations(daily_bars)).alias("range_failed"))
    dup = (daily_bars.groupBy("stock_id", "price_date").agg(F.count(F.lit(1)).alias("n"))
           .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("checked"),
                F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("long").alias("dup_failed")))

    def row(df: DataFrame, ord_: int, check: str, failed: str) -> DataFrame:
        return df.select(F.lit(ord_).alias("_ord"), F.lit(check).alias("check_type"),
                         F.col("checked").alias("records_checked"), F.col(failed).alias("records_failed"))

    rows = (row(per_row, 0, "NULL_CHECK", "null_failed")
            .unionByName(row(dup, 1, "DUPLICATE_CHECK", "dup_failed"))
            .unionByName(row(per_row, 2, "RANGE_CHECK", "range_failed")))
    return (rows.select(
        F.xxhash64(F.lit(execution_id), ts, F.col("check_type")).alias("quality_id"),
        F.lit(execution_id).cast("long").alias("execution_id"), F.lit("daily_bars").alias("table_name"),
        "check_type", "records_checked", (F.col("records_checked") - F.col("records_failed")).alias("records_passed"),
        "records_failed",
        F.when(F.col("records_checked") > 0, rounded_ratio_pct(F.col("records_failed"), F.col("records_checked")))
        .cast("decimal(5,2)").alias("failure_percentage"),
        ts.alias("check_timestamp"), "_ord")
        .orderBy("_ord").drop("_ord"))
