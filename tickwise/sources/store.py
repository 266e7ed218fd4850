"""Versioned Parquet tables with an atomic switch.

Overwriting a Parquet folder in place is not atomic: readers can see a half
written table, and a failed job leaves none. A table here is a folder of
immutable, numbered versions. A version counts from the moment its job has
committed and Spark has put its success marker beside the data: one step, before
which readers see the version before. All file operations go through Hadoop's
FileSystem API, so the same code runs against any cluster file system.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

COMMITTED = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return fs.exists(hpath)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, as a mark."""
    fs, hpath, _ = _fs(spark, path)
    fs.create(hpath, True).close()


def _versions(spark: SparkSession, table_dir: str) -> list[str]:
    """Names of the version folders, committed or not, newest first."""
    fs, hpath, _ = _fs(spark, table_dir)
    if not fs.exists(hpath):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(hpath) if status.isDirectory()]
    return sorted((n for n in names if n.startswith("v")), reverse=True)


def current_version(spark: SparkSession, table_dir: str) -> str | None:
    """Folder of the newest committed version, or None when the table has never been published."""
    folders = (f"{table_dir.rstrip('/')}/{name}" for name in _versions(spark, table_dir))
    return next((f for f in folders if exists(spark, f"{f}/{COMMITTED}")), None)


def publish(df: DataFrame, table_dir: str) -> str:
    """Write ``df`` as a new version of the table, which becomes current as it commits; returns the version folder."""
    spark = df.sparkSession
    newest = next((int(name[1:16]) for name in _versions(spark, table_dir)), 0)
    name = f"v{max(int(time.time() * 1000), newest + 1):015d}-{uuid.uuid4().hex[:8]}"
    folder = f"{table_dir.rstrip('/')}/{name}"
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").mode("errorifexists").parquet(folder)
    return folder


def read_current(spark: SparkSession, table_dir: str, schema: StructType | None = None) -> DataFrame:
    folder = current_version(spark, table_dir)
    if folder is None:
        raise FileNotFoundError(f"table {table_dir} has no published version")
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(folder)


def append(df: DataFrame, table_dir: str) -> None:
    """Append rows to an append-only Parquet table (a log)."""
    df.write.mode("append").parquet(table_dir)


def write_batch(df: DataFrame, table_dir: str, batch_id: int) -> None:
    """Write one micro-batch's rows to their own folder, replacing an earlier attempt of the same batch.

    A replayed batch overwrites its own folder, so every batch lands exactly
    once however often it is retried.
    """
    df.write.mode("overwrite").parquet(batch_path(table_dir, batch_id))


def read_batches(spark: SparkSession, table_dir: str, schema: StructType) -> DataFrame:
    """All micro-batch folders of a table, with their ``batch`` number as a column."""
    if not exists(spark, table_dir):
        return spark.createDataFrame([], schema).withColumn("batch", F.lit(None).cast("long"))
    if not batch_ids(spark, table_dir):
        return spark.createDataFrame([], schema).withColumn("batch", F.lit(None).cast("long"))
    return spark.read.schema(schema).option("basePath", table_dir).parquet(f"{table_dir.rstrip('/')}/batch=*")


def batch_ids(spark: SparkSession, table_dir: str) -> list[int]:
    """Batch numbers present under a per-batch table folder."""
    fs, hpath, _ = _fs(spark, table_dir)
    if not fs.exists(hpath):
        return []
    ids = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("batch="):
            ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def batch_path(table_dir: str, batch_id: int) -> str:
    return f"{table_dir.rstrip('/')}/batch={batch_id:012d}"


def as_stream_path(spark: SparkSession, path: str) -> str:
    """A path a file stream can watch: a folder as is, a single file as a one-file glob."""
    fs, hpath, _ = _fs(spark, path)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return path[:-1] + "[" + path[-1] + "]"
    return path
