"""Pre-run gate checks for a single task, returning plain Python values."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelworks.operators.gates import (
    Mode,
    check_requests,
    closed_gate_reasons,
    run_decisions,
    validate_rules,
)
from panelworks.operators.joins import skew_aware_join
from panelworks.operators.workdays import holiday_flag
from panelworks.schemas import GATE_REQUESTS, GATE_RULES
from panelworks.workspace import create_small_dataframe

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class GateDecision:
    """The action for a task ('run', 'skip', 'wait' or 'invalid') and an explanation of any blocking rules."""

    action: str
    explanation: str | None = None


def is_holiday(holidays: DataFrame, ref_date: date | str, include_weekend: int) -> bool:
    """Return whether ``ref_date`` is a holiday. Saturdays and Sundays also count if ``include_weekend`` is 1."""
    if isinstance(include_weekend, str):
        raise ValueError(f"include_weekend must be 0 or 1, not {include_weekend!r}")
    request_df = create_small_dataframe(
        holidays.sparkSession, [{"ref_date": _as_date(ref_date)}], GATE_REQUESTS
    )
    return (
        holiday_flag(request_df, "ref_date", holidays, include_weekend)
        .first()
        .is_holiday
    )


def prerequisites_passed(
    run_log: DataFrame,
    ref_date: date | str,
    rules: Mapping[str, Mapping[str, Any]],
    mode: Mode = "same_day",
) -> bool:
    """Return whether all ``rules`` pass on ``ref_date``. Invalid rules raise ValueError; unmet rules are logged.

    ``rules`` maps each rule name to a task and its allowed statuses, for example
    ``{"upload": {"logTaskID": 88, "allowedStatus": [1, 3]}}``.
    """
    spark = run_log.sparkSession
    request_date = _as_date(ref_date)
    records = [
        {
            "gate_id": 0,
            "rule_name": name,
            "task_id": rule.get("logTaskID"),
            "allowed_status": rule.get("allowedStatus"),
        }
        for name, rule in rules.items()
    ]
    rules_df = create_small_dataframe(spark, records, GATE_RULES)
    invalid_rule = validate_rules(rules_df).filter("error IS NOT NULL").first()
    if invalid_rule:
        status_codes = (
            f" {invalid_rule.invalid_status}" if invalid_rule.invalid_status else ""
        )
        raise ValueError(
            f"{invalid_rule.error}{status_codes} in {invalid_rule.rule_name}"
        )

    is_upstream = F.col("task_id").isin([record["task_id"] for record in records])
    request_df = create_small_dataframe(
        spark, [{"gate_id": 0, "ref_date": request_date}], GATE_REQUESTS
    )
    closed_gate = closed_gate_reasons(
        check_requests(request_df, rules_df, run_log.filter(is_upstream), mode)
    ).first()
    if closed_gate:
        log.warning(closed_gate.explanation)
    return not closed_gate


def evaluate_gates(
    task_id: int,
    ref_date: date | str,
    include_weekend: int,
    rules: DataFrame,
    run_log: DataFrame,
    holidays: DataFrame,
    mode: Mode = "same_day",
) -> GateDecision:
    """Evaluate the holiday and prerequisite gates for a task using its stored rules."""
    request = {
        "gate_id": task_id,
        "ref_date": _as_date(ref_date),
        "include_weekend": include_weekend,
    }
    task_rules_df = rules.filter(F.col("gate_id") == task_id)
    upstream_runs_df = skew_aware_join(run_log, task_rules_df, "task_id", "left_semi")
    request_df = create_small_dataframe(rules.sparkSession, [request], GATE_REQUESTS)
    action = (
        run_decisions(request_df, task_rules_df, upstream_runs_df, holidays, mode)
        .first()
        .decision
    )
    if action in ("run", "skip"):
        return GateDecision(action)
    closed_gate = closed_gate_reasons(
        check_requests(request_df, task_rules_df, upstream_runs_df, mode)
    ).first()
    return GateDecision(action, closed_gate and closed_gate.explanation)


def _as_date(value: date | str) -> date:
    return date.fromisoformat(value) if isinstance(value, str) else value
