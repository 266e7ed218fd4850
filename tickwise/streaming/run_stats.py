"""Per-day run statistics kept current from a stream of run-log rows.

Spark's streaming aggregation holds the additive per-day counters in its
state store (no watermark: a row arriving long after its day still updates
it, and the state is one row per calendar day). Each micro-batch emits the
days it changed, which replace those days in the published table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators.monitoring import finish_day_stats
from tickwise.schemas import ETL_RUNS
from tickwise.sources import store
from tickwise.streaming.common import read_stream, run_to_end


def day_counters(runs: DataFrame) -> DataFrame:
    ok = F.when(F.col("status") == "SUCCESS", 1).otherwise(0)
    return runs.groupBy(F.to_date("start_time").alias("execution_date")).agg(
        F.count(F.lit(1)).alias("total_runs"), F.sum(ok).cast("long").alias("successful_runs"),
        F.sum("records_processed").alias("total_records"),
        F.sum(F.col("duration_seconds").cast("long")).alias("duration_sum"),
        F.count("duration_seconds").alias("duration_count"))


def stats_batch_handler(out_dir: str):
    table = f"{out_dir}/daily_run_stats"

    def handle(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        fresh = finish_day_stats(changed)
        if store.current_version(spark, table) is None:
            merged = fresh
        else:
            old = store.read_current(spark, table)
            merged = old.join(fresh.select("execution_date"), "execution_date", "left_anti").unionByName(fresh)
        store.publish(merged, table)
    return handle


def run_stats_stream(spark: SparkSession, runs_path: str, out_dir: str, files_per_trigger: int | None = 1) -> None:
    stream = read_stream(spark, runs_path, ETL_RUNS, files_per_trigger)
    run_to_end(day_counters(stream), stats_batch_handler(out_dir), f"{out_dir}/_checkpoint", output_mode="update")


def current_stats(spark: SparkSession, out_dir: str) -> DataFrame:
    return store.read_current(spark, f"{out_dir}/daily_run_stats").orderBy(F.col("execution_date").desc())
