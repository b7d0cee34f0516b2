"""Catch-up planning for each day's failed and missed tasks."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelworks.operators.dates import sorted_dates
from panelworks.operators.gates import is_status_allowed, gate_status, validate_rules
from panelworks.operators.joins import skew_aware_join
from panelworks.operators.ledger import last_run_per_day
from panelworks.operators.workdays import holiday_flag
from panelworks.statuses import FAILED, NO_RUN, SUCCESS
from panelworks.workspace import materialize, read_saved_results, save

_TASK_DAY_KEYS = ["task_id", "run_date"]


def catch_up_plan(
    tasks: DataFrame, run_log: DataFrame, rules: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Return each day's pending tasks with their ``ledger_status`` and the ``round_no`` they can run in, if any.

    Each round assumes that all pending tasks whose rules are met run and succeed, which may satisfy or
    violate other tasks' rules. All days are planned together, and each round processes only the remaining tasks.
    """
    statuses = materialize(
        last_run_per_day(run_log).selectExpr(
            "task_id", "ref_date AS run_date", "status"
        )
    )
    pending_tasks = materialize(_find_pending_tasks(tasks, statuses, holidays))
    prerequisites = save(_evaluate_prerequisites(pending_tasks, statuses, rules))
    rounds = []
    for round_no in count(1):
        ready_tasks = (
            prerequisites.frame.groupBy(*_TASK_DAY_KEYS)
            .agg(F.lit(round_no).alias("round_no"))
            .filter(F.bool_and("met"))
        )
        rounds.append(save(ready_tasks))
        with prerequisites as previous:
            if not rounds[-1].rows:
                return pending_tasks.join(
                    read_saved_results(rounds), _TASK_DAY_KEYS, "left"
                ).select(*pending_tasks.columns, "round_no")
            prerequisites = save(
                _update_prerequisites(previous.frame, rounds[-1].frame)
            )


def _find_pending_tasks(
    tasks: DataFrame, statuses: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Find daily tasks that failed or didn't run on a working day in the ledger, from their first run onward."""
    first_runs = statuses.groupBy("task_id").agg(F.min("run_date").alias("first_date"))
    daily_tasks = tasks.filter("cadence = 'daily'").join(first_runs, "task_id")
    task_days = daily_tasks.withColumn(
        "days", sorted_dates(statuses, "run_date")
    ).withColumn("run_date", F.explode("days"))
    flagged_days = holiday_flag(
        task_days.filter("run_date >= first_date").drop("days"), "run_date", holidays
    )
    expected_runs = flagged_days.filter("is_holiday IS NOT TRUE").join(
        statuses, _TASK_DAY_KEYS, "left"
    )
    ledger_statuses = expected_runs.select(
        "run_date", "task_id", gate_status("status").alias("ledger_status")
    )
    return ledger_statuses.filter(F.col("ledger_status").isin(NO_RUN, FAILED))


def _evaluate_prerequisites(
    pending_tasks: DataFrame, statuses: DataFrame, rules: DataFrame
) -> DataFrame:
    """Evaluate each pending task's rules now (``met``) and after the ``upstream`` task succeeds (``met_later``).

    A task without rules gets a single row with ``met`` set to true.
    """
    validated_rules = validate_rules(rules).selectExpr(
        "gate_id AS task_id",
        "task_id AS upstream",
        "allowed_status",
        "error IS NULL AS valid",
    )
    upstream_statuses = statuses.withColumnRenamed("task_id", "upstream")
    return skew_aware_join(
        skew_aware_join(pending_tasks, validated_rules, "task_id"),
        upstream_statuses,
        ["upstream", "run_date"],
    ).select(
        *_TASK_DAY_KEYS,
        "upstream",
        (F.isnull("valid") | F.col("valid") & is_status_allowed("status")).alias("met"),
        (F.col("valid") & is_status_allowed(F.lit(SUCCESS))).alias("met_later"),
    )


def _update_prerequisites(
    prerequisites: DataFrame, completed_tasks: DataFrame
) -> DataFrame:
    remaining_df = skew_aware_join(
        prerequisites, completed_tasks, _TASK_DAY_KEYS, "left_anti"
    )
    joined_df = skew_aware_join(
        remaining_df,
        completed_tasks.withColumnRenamed("task_id", "upstream"),
        ["upstream", "run_date"],
    )
    return joined_df.withColumn(
        "met", F.expr("if(round_no IS NULL, met, met_later)")
    ).drop("round_no")
