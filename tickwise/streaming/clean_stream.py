"""Validate and deduplicate raw bars continuously.

Each micro-batch appends its rejects, and its per-key best rows (a partial
``min`` of the ordering struct), to per-batch folders. The clean stage at any
time is the ``min`` over those partials, enriched; because ``min`` merges
partials in any grouping, the result is the same whatever the batch
boundaries, and a later-arriving earlier extraction replaces the kept row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import clean
from tickwise.schemas import RAW_BARS, REJECTED_BARS
from tickwise.sources import store
from tickwise.streaming.common import read_stream, run_to_end


def clean_batch_handler(out_dir: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        validated = clean.with_validation(batch)
        store.write_batch(clean.rejected_rows(validated), f"{out_dir}/rejected_bars", batch_id)
        store.write_batch(clean.dedupe_keys(clean.valid_rows(validated)), f"{out_dir}/kept", batch_id)
    return handle


def clean_stream(spark: SparkSession, raw_path: str, out_dir: str, files_per_trigger: int | None = 1) -> None:
    stream = read_stream(spark, raw_path, RAW_BARS, files_per_trigger)
    run_to_end(stream, clean_batch_handler(out_dir), f"{out_dir}/_checkpoint")


def kept_keys(spark: SparkSession, kept_dir: str, up_to_batch: int | None = None,
              stocks: DataFrame | None = None) -> DataFrame:
    """The merged best row per key over the partial folders (up to a batch number, if given).

    ``stocks`` (a DataFrame with ``stock_id``) limits the merge to those stocks;
    the filter runs before the merge's shuffle.
    """
    ids = store.batch_ids(spark, kept_dir)
    if up_to_batch is not None:
        ids = [i for i in ids if i <= up_to_batch]
    if not ids:
        raise FileNotFoundError(f"no batches under {kept_dir}")
    paths = [store.batch_path(kept_dir, i) for i in ids]
    parts = spark.read.parquet(*paths).select("stock_id", "price_date", "k")
    if stocks is not None:
        parts = parts.join(stocks.select("stock_id").distinct(), "stock_id", "left_semi")
    return clean.merge_keys(parts).select("stock_id", F.col("price_date").cast("date"), "k")


def cleaned(spark: SparkSession, out_dir: str) -> DataFrame:
    """The clean stage over everything the stream has seen."""
    return clean.enrich(clean.expand_keys(kept_keys(spark, f"{out_dir}/kept")))


def rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    return store.read_batches(spark, f"{out_dir}/rejected_bars", REJECTED_BARS).drop("batch")
