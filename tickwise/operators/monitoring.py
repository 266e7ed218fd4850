"""Run-log and quality-log reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.rounding import rounded_mean, rounded_ratio_pct
from tickwise.operators.common import as_date

RUN_COLUMNS = ["execution_id", "job_name", "transformation_name", "start_time", "end_time", "duration_seconds",
               "status", "records_processed", "records_inserted", "records_updated", "records_rejected"]


def _is(status: str):
    return F.col("status") == F.lit(status)


def execution_summary(etl_runs: DataFrame) -> DataFrame:
    """Per job name: executions, successes, failures, mean duration, last start and records processed."""
    return (etl_runs.groupBy("job_name").agg(
        F.count(F.lit(1)).alias("total_executions"),
        F.count_if(_is("SUCCESS")).alias("successful_runs"),
        F.count_if(_is("FAILED")).alias("failed_runs"),
        F.avg("duration_seconds").alias("avg_duration_seconds"),
        F.max("start_time").alias("last_execution"),
        F.sum("records_processed").alias("total_records_processed"))
        .orderBy(F.col("last_execution").desc(), F.col("job_name")))


def latest_runs(etl_runs: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` newest run-log rows (ties by the larger execution_id), newest first."""
    return (etl_runs.orderBy(F.col("start_time").desc(), F.col("execution_id").desc()).limit(k)
            .select(*RUN_COLUMNS))


def success_rate(etl_runs: DataFrame) -> DataFrame:
    """Per job name: counts, success percentage of all runs, mean duration and last run."""
    return (etl_runs.groupBy("job_name").agg(
        F.count(F.lit(1)).alias("total_runs"),
        F.count_if(_is("SUCCESS")).alias("successful_runs"),
        F.count_if(_is("FAILED")).alias("failed_runs"),
        rounded_mean(F.col("duration_seconds"), 2, integral=True).alias("avg_duration_sec"),
        F.max("start_time").alias("last_run"))
        .select("job_name", "total_runs", "successful_runs", "failed_runs",
                rounded_ratio_pct(F.col("successful_runs"), F.col("total_runs")).alias("success_rate_pct"),
                "avg_duration_sec", "last_run")
        .orderBy(F.col("last_run").desc(), F.col("job_name")))


def failed_runs(etl_runs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` newest FAILED runs with their error messages."""
    return (etl_runs.filter(_is("FAILED"))
            .orderBy(F.col("start_time").desc(), F.col("execution_id").desc()).limit(k)
            .select("execution_id", "job_name", "transformation_name", "start_time", "duration_seconds",
                    "error_message"))


def run_day_partials(etl_runs: DataFrame) -> DataFrame:
    """Additive per-day run counters: the state kept by the streaming form of the daily statistics."""
    return (etl_runs.groupBy(F.to_date("start_time").alias("execution_date")).agg(
        F.count(F.lit(1)).alias("total_runs"),
        F.count_if(_is("SUCCESS")).alias("successful_runs"),
        F.sum("records_processed").alias("total_records"),
        F.sum(F.col("duration_seconds").cast("long")).alias("duration_sum"),
        F.count("duration_seconds").alias("duration_count")))


def finish_day_stats(partials: DataFrame) -> DataFrame:
    """Daily statistics from additive per-day counters."""
    mean = F.round(F.try_divide(F.col("duration_sum").cast("decimal(38,0)"),
                                F.col("duration_count").cast("decimal(20,0)")), 2).cast("decimal(38,2)")
    return partials.select("execution_date", "total_runs", "successful_runs", "total_records",
                           F.when(F.col("duration_count") > 0, mean).alias("avg_duration_sec"))


def daily_run_stats(etl_runs: DataFrame, as_of=None, days: int = 30) -> DataFrame:
    """Per calendar day from midnight of ``as_of`` minus ``days`` on: runs, successes, records, mean duration."""
    start = F.date_sub(as_date(as_of), days).cast("timestamp_ntz")
    recent = etl_runs.filter(F.col("start_time") >= start)
    return finish_day_stats(run_day_partials(recent)).orderBy(F.col("execution_date").desc())


def quality_issues(quality_checks: DataFrame) -> DataFrame:
    """Per table and check type: checks, records checked and failed, unweighted mean failure %, last check."""
    return (quality_checks.groupBy("table_name", "check_type").agg(
        F.count(F.lit(1)).alias("check_count"),
        F.sum("records_checked").alias("total_records_checked"),
        F.sum("records_failed").alias("total_records_failed"),
        rounded_mean(F.col("failure_percentage"), 2).alias("avg_failure_pct"),
        F.max("check_timestamp").alias("last_check"))
        .orderBy(F.col("total_records_failed").desc(), F.col("table_name"), F.col("check_type")))
