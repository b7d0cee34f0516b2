"""Evaluate gate rules as of each run's start time.

Many gates depend on the busiest task, so joining them to its runs would produce O(gates * runs) rows.
Instead, the as-of join unions lookup rows with upstream runs and scans the resulting timeline.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelworks.functions.times import day_of
from panelworks.operators.gates import (
    is_status_allowed,
    gate_status,
    filter_valid_gates,
)
from panelworks.operators.joins import hint_hash_join, skew_aware_join
from panelworks.operators.ordered import SlicingInputs, highest, with_running_aggregates
from panelworks.workspace import materialize


def _build_task_roles(valid_rules: DataFrame) -> DataFrame:
    """Give each task one lookup role per rule, plus a status event role (``answers``) if any rule depends on it."""
    upstream_roles = valid_rules.selectExpr(
        "upstream_task_id AS task_id", "upstream_task_id", "true AS answers"
    ).distinct()
    return valid_rules.unionByName(upstream_roles, allowMissingColumns=True)


def _expand_runs_by_role(runs: DataFrame, roles: DataFrame) -> DataFrame:
    """Expand each run into one lookup or status event per role of its task, setting unused values to null."""
    return skew_aware_join(runs, roles, "task_id", "inner").select(
        "answers",
        day_of("started_at").alias("day"),
        F.when(F.col("answers"), F.col("status")).alias("status"),
        "allowed_status",
        "rule_name",
        "log_id",
        F.when(~F.col("answers"), F.col("task_id")).alias("task_id"),
        "upstream_task_id",
        "started_at",
    )


def upstream_at_start(
    starts: DataFrame | None, run_log: DataFrame, rules: DataFrame
) -> DataFrame:
    """Find the latest earlier upstream run on the same day, for each start and rule of its task's valid gate.

    ``starts`` needs ``task_id`` and ``started_at``, plus ``log_id`` if that pair is not unique. Pass None
    to use every run in ``run_log``; a single join then produces both the lookups and the status events.
    """
    valid_rules = filter_valid_gates(rules, rules).selectExpr(
        "gate_id AS task_id",
        "rule_name",
        "task_id AS upstream_task_id",
        "allowed_status",
        "false AS answers",
    )
    status_events = run_log.selectExpr(
        "log_id",
        "task_id AS upstream_task_id",
        "started_at",
        "status",
        "true AS answers",
    )
    if starts is None:
        roles = materialize(_build_task_roles(valid_rules))
        entries = _expand_runs_by_role(run_log, hint_hash_join(roles))
        slicing_inputs = SlicingInputs(
            probe=lambda fraction: _expand_runs_by_role(
                run_log.sample(fraction, seed=0), roles
            ),
            valued=status_events.withColumns(
                {
                    "day": day_of("started_at"),
                    "task_id": F.lit(None),
                    "rule_name": F.lit(None),
                }
            ),
        )
    else:
        lookups = skew_aware_join(starts, valid_rules, "task_id", "inner")
        entries = lookups.unionByName(
            status_events, allowMissingColumns=True
        ).withColumn("day", day_of("started_at"))
        slicing_inputs = None
    # Lookups sort before status events with the same timestamp, so they match only strictly earlier runs.
    timeline = with_running_aggregates(
        entries,
        keys=["upstream_task_id", "day"],
        order=["started_at", "answers", "task_id", "log_id", "rule_name"],
        before={
            "upstream": highest(
                F.when(F.col("answers"), F.struct("started_at", "log_id", "status"))
            )
        },
        preview=slicing_inputs,
    )
    return timeline.filter("NOT answers").select(
        "log_id",
        "rule_name",
        "task_id",
        "started_at",
        "upstream_task_id",
        F.col("upstream.log_id").alias("upstream_log_id"),
        gate_status("upstream.status").alias("upstream_status"),
        is_status_allowed("upstream.status").alias("passed"),
    )


def gate_violations(run_log: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the rules that were unmet when a run of their gate's task started."""
    return (
        upstream_at_start(None, run_log, rules)
        .filter("NOT passed")
        .drop("started_at", "passed")
    )
