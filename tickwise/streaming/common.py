"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tickwise.sources import store

#: Size of the files that a micro-batch takes when their number is left open.
BATCH_BYTES = 1 << 30


def read_stream(spark: SparkSession, path: str, schema: StructType, files_per_trigger: int | None = 1) -> DataFrame:
    """A file stream over ``path`` (a landing folder, or one file) with a declared schema.

    A micro-batch has costs of its own, however few rows it holds. With ``files_per_trigger=None`` it therefore takes as
    many of the waiting files as make up ``BATCH_BYTES``, so that many small files don't make as many batches.
    """
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_trigger is None else ("maxFilesPerTrigger", files_per_trigger)
    return spark.readStream.schema(schema).option(*limit).parquet(store.as_stream_path(spark, path))


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]):
    """Settings that hold for queries started inside; later ones find the session as it was."""
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def run(stream: DataFrame, handler, checkpoint: str, available_now: bool = True,
        processing_time: str | None = None, output_mode: str = "append",
        settings: dict[str, str] | None = None) -> StreamingQuery:
    """Start ``stream`` with a ``foreachBatch`` handler and a checkpoint folder.

    ``available_now`` processes everything present and stops; otherwise the
    query keeps running with the given processing-time trigger. ``settings`` hold for this query alone.
    """
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    with session_settings(stream.sparkSession, settings or {}):
        return writer.start()


def run_to_end(stream: DataFrame, handler, checkpoint: str, output_mode: str = "append",
               timeout_s: int | None = None, settings: dict[str, str] | None = None) -> None:
    query = run(stream, handler, checkpoint, True, output_mode=output_mode, settings=settings)
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()
