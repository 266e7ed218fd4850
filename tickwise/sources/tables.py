"""Parquet-backed stored tables, read with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.schemas import TABLES


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored table from ``base_dir`` with its declared schema.

    Parquet column pruning and filter pushdown apply as usual: callers select
    and filter, and Catalyst pushes both into the scan.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(base_dir, name))


def register_views(spark: SparkSession, base_dir: str, names=None) -> None:
    """Register the stored tables as temporary views under their own names."""
    for name in names or TABLES:
        read_table(spark, base_dir, name).createOrReplaceTempView(name)
