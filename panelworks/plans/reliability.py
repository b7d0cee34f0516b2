"""Failure, duration and concurrency metrics across all tasks."""

from pyspark.sql import DataFrame, SparkSession

from panelworks.operators import durations, reliability, sketches
from panelworks.sources.datasets import read_table, read_tables


def task_failure_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each task's daily failure count and trailing seven-day failure rate."""
    return reliability.compute_failure_trend(read_table(spark, data_dir, "run_log"))


def outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each task's consecutive failed runs into outages and compute the time to recovery."""
    return reliability.outage_episodes(read_table(spark, data_dir, "run_log"))


def error_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate failed runs by normalized error message."""
    return reliability.aggregate_error_signatures(
        read_table(spark, data_dir, "run_log")
    )


def approx_frequent_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the raw error messages that account for at least 0.1% of failures."""
    return sketches.find_frequent_errors(read_table(spark, data_dir, "run_log"))


def slow_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find successful runs that took more than three times their task's median duration."""
    return durations.find_slow_runs(read_table(spark, data_dir, "run_events"))


def overlapping_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs that started while another run of the same task was in progress."""
    return durations.overlapping_runs(read_table(spark, data_dir, "run_events"))


def peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent runs per hour."""
    return durations.peak_concurrency(read_table(spark, data_dir, "run_events"))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail run durations per team and day, for setting timeouts."""
    return sketches.estimate_duration_quantiles(
        *read_tables(spark, data_dir, "run_events", "log_tasks")
    )
