"""The SQL surface agrees with the DataFrame jobs."""

from __future__ import annotations

from pyspark.sql import functions as F

from tickwise.operators import prices
from tickwise.plans import views
from tickwise.sources.tables import read_table


def test_sql_functions_and_views(spark, sf01):
    views.register(spark, sf01)
    listings, bars = read_table(spark, sf01, "listings"), read_table(spark, sf01, "daily_bars")
    symbol = listings.orderBy("stock_id").first().symbol
    got = spark.sql(f"SELECT * FROM get_latest_price('{symbol}')").collect()
    want = prices.latest_price(listings, bars, symbol).collect()
    assert got == want and len(got) == 1
    assert spark.sql("SELECT * FROM get_latest_price('NO SUCH')").count() == 0
    assert spark.sql("SELECT count(*) FROM latest_prices").first()[0] == prices.latest_prices(listings, bars).count()

    request = read_table(spark, sf01, "fundamentals").orderBy("overview_id").first()
    value = spark.sql(f"SELECT calculate_moving_average({request.stock_id}, DATE'{request.overview_date}', 50)").first()[0]
    expected = (prices.moving_average_as_of(read_table(spark, sf01, "fundamentals"), bars)
                .filter((F.col("overview_id") == request.overview_id) & (F.col("time_period") == 50)).first())
    assert abs(value - expected.moving_average) < 1e-9
