"""Task reliability metrics: failure trends, outages and recurring errors."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelworks.functions.text import error_signature
from panelworks.functions.times import day_of, seconds_between
from panelworks.operators.ledger import RUN_ORDER
from panelworks.operators.ordered import min_aggregate, with_running_aggregates
from panelworks.statuses import FAILED, SUCCESS


def compute_failure_trend(run_log: DataFrame) -> DataFrame:
    """Count runs and failures per task and run date, with trailing seven-day totals and failure rate."""
    daily_counts = run_log.groupBy(
        "task_id", day_of("started_at").alias("run_date")
    ).agg(
        F.count("*").alias("runs"),
        F.count_if(F.col("status") == FAILED).alias("failures"),
    )
    window_7d = (
        Window.partitionBy("task_id")
        .orderBy(F.unix_date("run_date"))
        .rangeBetween(-6, 0)
    )
    return daily_counts.withColumns(
        {
            "runs_7d": F.sum("runs").over(window_7d),
            "failures_7d": F.sum("failures").over(window_7d),
        }
    ).withColumn("failure_rate_7d", F.expr("failures_7d / runs_7d"))


def outage_episodes(run_log: DataFrame) -> DataFrame:
    """Return one row per streak of consecutive task failures, grouping them by the next successful run."""
    completed_runs = run_log.filter(F.col("status").isin(SUCCESS, FAILED)).select(
        "task_id", *RUN_ORDER, "status"
    )
    run_key = F.struct(*RUN_ORDER)
    next_success = min_aggregate(F.when(F.col("status") == SUCCESS, run_key))
    runs_with_recovery = with_running_aggregates(
        completed_runs,
        ["task_id"],
        RUN_ORDER,
        after={"recovery": next_success},
        reread=True,
    )
    outages = (
        runs_with_recovery.filter(F.col("status") == FAILED)
        .groupBy("task_id", "recovery")
        .agg(F.min(run_key).alias("onset"), F.count("*").alias("failed_runs"))
    )
    return outages.selectExpr(
        "onset.log_id AS first_log_id",
        "task_id",
        "onset.started_at AS began_at",
        "failed_runs",
        "recovery.started_at AS recovered_at",
    ).withColumn("recovery_seconds", seconds_between("began_at", "recovered_at"))


def aggregate_error_signatures(run_log: DataFrame) -> DataFrame:
    """Count failed runs and affected tasks per error signature, with first and last seen timestamps."""
    failed_runs = run_log.filter(F.col("status") == FAILED)
    return failed_runs.groupBy(
        error_signature(F.col("message")).alias("signature")
    ).agg(
        F.count("*").alias("runs"),
        F.count_distinct("task_id").alias("task_count"),
        F.min("started_at").alias("first_seen"),
        F.max("started_at").alias("last_seen"),
    )
