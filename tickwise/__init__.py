"""tickwise: daily market-data analytics on Spark.

The package turns quote-service replies and raw price bars into validated,
deduplicated OHLCV tables, computes per-stock technical indicators (SMA, EMA,
MACD, RSI, Bollinger bands) in batch or as a stream, loads the stored price
and indicator tables, and answers performance, volatility, crossover,
data-quality and run-monitoring reports.

Every operator is a function from DataFrames to a DataFrame, so plans stay
lazy and Catalyst sees the whole query. I/O happens only in ``sources`` and in
the loaders and pipeline in ``plans``.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions by value when Spark sends them to Python workers.

    Workers then need no installed copy of the package, whatever directory the
    driver runs from.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
