"""Outcome messages per run and summaries per team."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelworks.operators.joins import skew_aware_join
from panelworks.operators.ledger import last_run_per_day
from panelworks.statuses import FAILED, SUCCESS

_FOOTER = "This report was made automatically. Please do not reply."


def with_team(df: DataFrame, tasks: DataFrame) -> DataFrame:
    """Add the ``team`` of each row's task, defaulting to '' if the task is unknown or has no team."""
    return skew_aware_join(df, tasks.select("task_id", "team"), "task_id").fillna(
        {"team": ""}
    )


def compose_reports(
    runs: DataFrame, name: Column, note: Column | None = None
) -> DataFrame:
    """Build each run's ``outcome`` and its report ``subject`` and ``body``, including an optional ``note``."""
    succeeded = F.col("status") == SUCCESS
    failed = F.col("status") == FAILED
    outcome = F.when(succeeded, "OK").when(failed, "ERROR").otherwise("UNKNOWN")
    formatted_date = F.date_format(F.col("started_at").cast("date"), "dd MMMM yyyy")
    headline = (
        F.when(succeeded, F.concat(F.lit("The "), name, F.lit(" table was refreshed.")))
        .when(failed, F.concat(F.lit("The "), name, F.lit(" import did not complete.")))
        .otherwise(
            F.concat(
                F.lit("The "),
                name,
                F.lit(" import ended in neither success nor failure."),
            )
        )
    )
    lines = [
        headline,
        F.when(succeeded, None).otherwise(F.col("message")),
        *([] if note is None else [note]),
    ]
    return runs.select(
        "log_id",
        outcome.alias("outcome"),
        F.concat(
            F.lit("["), outcome, F.lit("] "), name, F.lit(" Import - "), formatted_date
        ).alias("subject"),
        F.concat_ws("\n", *lines, F.lit(_FOOTER)).alias("body"),
    )


def build_run_reports(run_log: DataFrame, tasks: DataFrame) -> DataFrame:
    """Build a report for every run, using the task name and falling back to the task id."""
    named_runs = skew_aware_join(
        run_log, tasks.select("task_id", "task_name"), "task_id"
    )
    return compose_reports(
        named_runs, F.expr("coalesce(task_name, 'task ' || task_id)")
    )


def build_daily_digest(run_log: DataFrame, tasks: DataFrame) -> DataFrame:
    """Summarize final task statuses, recoveries and the task with the most failures per team and day."""
    task_days = last_run_per_day(
        run_log, runs=F.count("*"), failures=F.count_if(F.col("status") == FAILED)
    )
    succeeded = F.col("status") == SUCCESS
    failed = F.col("status") == FAILED
    most_failures = F.min(
        F.when(F.col("failures") > 0, F.struct(-F.col("failures"), "task_id"))
    )
    return (
        with_team(task_days, tasks)
        .groupBy("team", F.col("ref_date").alias("run_date"))
        .agg(
            F.sum("runs").alias("runs"),
            F.count_if(succeeded).alias("ok_tasks"),
            F.count_if(failed).alias("error_tasks"),
            (F.count("*") - F.count_if(succeeded | failed)).alias("other_tasks"),
            F.count_if(succeeded & (F.col("failures") > 0)).alias("recovered_tasks"),
            most_failures["task_id"].alias("worst_task_id"),
        )
    )
