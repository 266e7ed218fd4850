"""Land raw bars from quote replies as they arrive, exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType

from tickwise.schemas import EXTRACTED_BARS, QUOTE_PAYLOADS
from tickwise.sources import quotes, store
from tickwise.streaming.common import read_stream, run_to_end


def extract_batch_handler(out_dir: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        store.write_batch(quotes.extract_bars(batch), f"{out_dir}/raw_bars", batch_id)
        store.write_batch(quotes.unusable_payloads(batch), f"{out_dir}/unusable_payloads", batch_id)
    return handle


def land_quotes(spark: SparkSession, payload_path: str, out_dir: str, files_per_trigger: int | None = 1) -> None:
    """Run the landing stream over everything present in ``payload_path``; restartable from ``out_dir``."""
    stream = read_stream(spark, payload_path, QUOTE_PAYLOADS, files_per_trigger)
    run_to_end(stream, extract_batch_handler(out_dir), f"{out_dir}/_checkpoint")


def landed_bars(spark: SparkSession, out_dir: str) -> DataFrame:
    return store.read_batches(spark, f"{out_dir}/raw_bars", EXTRACTED_BARS).drop("batch")


def landed_unusable(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = StructType([StructField("payload_id", LongType()), StructField("stock_id", LongType()),
                         StructField("symbol", StringType()), StructField("extraction_timestamp", TimestampNTZType()),
                         StructField("http_status_code", IntegerType()), StructField("reason", StringType()),
                         StructField("message", StringType())])
    return store.read_batches(spark, f"{out_dir}/unusable_payloads", schema).drop("batch")
