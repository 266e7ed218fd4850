"""Small stored tables from the fields that a test cares about; all others are NULL."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType, StructField, StructType

from tickwise.schemas import TABLES


def day(n: int) -> dt.date:
    """The n-th day of 2026."""
    return dt.date(2025, 12, 31) + dt.timedelta(n)


def table(spark: SparkSession, name: str, fields: str, *rows: tuple) -> DataFrame:
    """Rows of a stored table, with values for the named columns; numbers become decimals where the table has them."""
    schema, names = TABLES[name], fields.split()
    typed = lambda f, v: Decimal(str(v)) if isinstance(f.dataType, DecimalType) and v is not None else v
    made = [tuple(typed(f, dict(zip(names, row)).get(f.name)) for f in schema) for row in rows]
    return spark.createDataFrame(made, StructType([StructField(f.name, f.dataType) for f in schema]))


def values(df: DataFrame) -> list[tuple]:
    """The rows in their order, with decimals as floats."""
    return [tuple(float(v) if isinstance(v, Decimal) else v for v in row) for row in df.collect()]
