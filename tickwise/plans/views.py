"""SQL surface: the stored tables, three report views and two SQL functions on a session.

After ``register(spark, base_dir)``, ``spark.sql`` can query the tables by
name, the views ``latest_prices``, ``stock_performance`` and
``execution_summary``, the table function ``get_latest_price(symbol)`` and
the scalar function ``calculate_moving_average(stock_id, end_date, period)``.
SQL and DataFrame queries share Catalyst, so the views cost nothing until used.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from tickwise.operators import monitoring, prices
from tickwise.sources.tables import read_table, register_views

GET_LATEST_PRICE = """
CREATE OR REPLACE TEMPORARY FUNCTION get_latest_price(p_symbol STRING)
RETURNS TABLE (symbol STRING, price_date DATE, close_price DECIMAL(15,4), daily_return DECIMAL(10,6))
RETURN WITH newest AS (
         SELECT symbol, max(struct(price_date, price_id, close_price, daily_return)) AS bar
         FROM daily_bars JOIN listings USING (stock_id) WHERE symbol = p_symbol GROUP BY symbol)
       SELECT symbol, bar.price_date, bar.close_price, bar.daily_return FROM newest
"""

CALCULATE_MOVING_AVERAGE = """
CREATE OR REPLACE TEMPORARY FUNCTION calculate_moving_average(p_stock_id BIGINT, p_end_date DATE, p_period INT)
RETURNS DOUBLE
RETURN SELECT CAST(sum(close_price) AS DOUBLE) / count(close_price)
       FROM (SELECT close_price,
                    row_number() OVER (ORDER BY price_date DESC, price_id DESC) AS rn
             FROM daily_bars
             WHERE stock_id = p_stock_id AND price_date <= p_end_date)
       WHERE rn <= p_period
"""


def register(spark: SparkSession, base_dir: str) -> None:
    """Register the stored tables, the report views and the SQL functions on ``spark``."""
    register_views(spark, base_dir)
    listings, bars = read_table(spark, base_dir, "listings"), read_table(spark, base_dir, "daily_bars")
    prices.latest_prices(listings, bars).createOrReplaceTempView("latest_prices")
    prices.stock_performance(listings, bars).createOrReplaceTempView("stock_performance")
    monitoring.execution_summary(read_table(spark, base_dir, "etl_runs")).createOrReplaceTempView(
        "execution_summary")
    spark.sql(GET_LATEST_PRICE)
    spark.sql(CALCULATE_MOVING_AVERAGE)
