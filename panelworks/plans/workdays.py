"""The holiday gate and the schedule checks that build on it."""

from pyspark.sql import DataFrame, SparkSession

from panelworks.functions.times import day_of
from panelworks.operators import workdays
from panelworks.sources.datasets import read_tables

_SCHEDULE_TABLES = ("run_log", "log_tasks", "holidays")


def holiday_flag(
    spark: SparkSession, data_dir: str, include_weekend: int = 1
) -> DataFrame:
    """Flag whether each run in the ledger started on a holiday, including weekends by default."""
    run_log, holidays = read_tables(spark, data_dir, "run_log", "holidays")
    runs = run_log.select("log_id", day_of("started_at").alias("run_date"))
    return workdays.holiday_flag(runs, "run_date", holidays, include_weekend)


def holiday_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each request's date is a holiday, including weekends if it sets ``include_weekend``."""
    return workdays.evaluate_holiday_requests(
        *read_tables(spark, data_dir, "gate_requests", "holidays")
    )


def next_working_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first working day on or after each request's date, and the last one before that date."""
    return workdays.find_adjacent_working_days(
        *read_tables(spark, data_dir, "gate_requests", "holidays")
    )


def holiday_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs that started on a holiday or weekend that their task is configured to skip."""
    return workdays.find_runs_on_days_off(
        *read_tables(spark, data_dir, *_SCHEDULE_TABLES)
    )


def missed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dates on which a daily task was scheduled but never started."""
    return workdays.find_missed_days(*read_tables(spark, data_dir, *_SCHEDULE_TABLES))


def task_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each task's last success time and the number of runs and working days since then."""
    return workdays.task_freshness(*read_tables(spark, data_dir, *_SCHEDULE_TABLES))
