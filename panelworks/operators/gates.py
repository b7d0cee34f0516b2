"""Prerequisite gates: decide whether a task can run for a date based on its upstream task statuses.

Requests are deduplicated by gate and date, and the ledger is reduced to one row per task and day,
before they are joined. Each gate and date is evaluated once, however often it is requested.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelworks.functions.times import day_of
from panelworks.operators.joins import skew_aware_join
from panelworks.operators.ledger import last_run_per_day, status_as_of
from panelworks.operators.workdays import holiday_flag
from panelworks.schemas import LEDGER_PARTITION_COLUMN
from panelworks.statuses import NO_RUN, RULE_STATUSES

GATE_DAY_KEYS = ("gate_id", "ref_date")

# 'same_day' uses only runs from the requested day; 'as_of' falls back to earlier runs.
Mode = Literal["same_day", "as_of"]

# Message for an unmet rule. Arguments: rule name, task ID, actual status and allowed statuses.
_UNMET_RULE_TEMPLATE = (
    "LogTask '%s' : %d logStatus %d does not match with allowed status: [%s]!"
)


def validate_rules(rules: DataFrame) -> DataFrame:
    """Add each rule's invalid status codes (``invalid_status``) and first ``error``; both are null if valid."""
    invalid_codes = F.array_sort(
        F.array_except("allowed_status", F.lit(list(RULE_STATUSES)))
    )
    invalid_status = F.nullif(
        F.array_join(invalid_codes.cast("array<string>"), ",", "null"), F.lit("")
    )
    error = (
        F.when(F.isnull("task_id"), "logTaskID not found")
        .when(F.isnull("allowed_status"), "allowedStatus not found")
        .when(F.isnotnull("invalid_status"), "Invalid allowedStatus")
    )
    return rules.withColumn("invalid_status", invalid_status).withColumn("error", error)


def filter_valid_gates(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Drop rows whose ``gate_id`` has an invalid rule. These gates are never evaluated."""
    return df.join(
        validate_rules(rules).filter("error IS NOT NULL").select("gate_id"),
        "gate_id",
        "left_anti",
    )


def requested_days(requests: DataFrame) -> DataFrame:
    """Return the distinct requested gate and date pairs, excluding null dates."""
    return requests.filter("ref_date IS NOT NULL").select(*GATE_DAY_KEYS).distinct()


def filter_runs_to_request_range(
    run_log: DataFrame, requests: DataFrame, mode: Mode = "same_day"
) -> DataFrame:
    """Filter runs to the date range the requests need, pruning partitions if the ledger is partitioned by day."""
    date_bounds = requests.agg(
        F.min("ref_date").cast("string"), F.max("ref_date").cast("string")
    ).first()
    start_date, end_date = (F.lit(bound).cast("date") for bound in date_bounds)
    run_date = (
        F.col(LEDGER_PARTITION_COLUMN)
        if LEDGER_PARTITION_COLUMN in run_log.columns
        else day_of("started_at")
    )
    return run_log.filter(
        run_date.between(start_date, end_date)
        if mode == "same_day"
        else run_date <= end_date
    )


def gate_status(status: Column | str) -> Column:
    """Return the status used to evaluate rules, mapping a missing run or null status to ``NO_RUN``."""
    return F.coalesce(status, F.lit(NO_RUN))


def is_status_allowed(status: Column | str) -> Column:
    """Check whether ``status`` is in the row's ``allowed_status`` array, which must be valid."""
    return F.array_contains("allowed_status", gate_status(status))


def check_rules(requested_rules: DataFrame, statuses: DataFrame) -> DataFrame:
    """Add the task's ``status`` and a ``passed`` flag to each rule and ``ref_date`` in ``requested_rules``."""
    joined = skew_aware_join(requested_rules, statuses, ["task_id", "ref_date"])
    return joined.withColumns(
        {"status": gate_status("status"), "passed": is_status_allowed("status")}
    )


def prerequisite_check(
    rules: DataFrame, gate_days: DataFrame, run_log: DataFrame, mode: Mode = "same_day"
) -> DataFrame:
    """Evaluate each rule for ``gate_days``, returning its ``error``, matched run and ``passed`` flag."""
    requested_rules = gate_days.join(validate_rules(rules), "gate_id")
    if mode == "same_day":
        statuses = last_run_per_day(run_log).withColumn("run_date", F.col("ref_date"))
    elif mode == "as_of":
        statuses = status_as_of(run_log, requested_rules)
    else:
        raise ValueError(f"mode must be 'same_day' or 'as_of', not {mode!r}")
    return check_rules(requested_rules, statuses).select(
        *GATE_DAY_KEYS,
        "rule_name",
        "task_id",
        "log_id",
        "status",
        "passed",
        "run_date",
        "allowed_status",
        "error",
    )


def check_requests(
    requests: DataFrame, rules: DataFrame, run_log: DataFrame, mode: Mode = "same_day"
) -> DataFrame:
    """Run ``prerequisite_check`` for the gates and dates in ``requests``."""
    return prerequisite_check(
        rules,
        requested_days(requests),
        filter_runs_to_request_range(run_log, requests, mode),
        mode,
    )


def prerequisite_verdict(checks: DataFrame, gate_days: DataFrame) -> DataFrame:
    """Aggregate checks by gate and date into ``failed_rules``, ``passed`` and the oldest matched run's age.

    A gate without rules has no checks and passes. Gates with an invalid rule are excluded.
    """
    return (
        checks.unionByName(gate_days, allowMissingColumns=True)
        .groupBy(*GATE_DAY_KEYS)
        .agg(
            F.count_if(~F.col("passed")).alias("failed_rules"),
            F.max(F.datediff("ref_date", "run_date")).alias("max_age_days"),
        )
        .filter(F.count("error") == 0)
        .selectExpr(
            *GATE_DAY_KEYS, "failed_rules", "failed_rules = 0 AS passed", "max_age_days"
        )
    )


def closed_gate_reasons(checks: DataFrame) -> DataFrame:
    """Return a ``cause`` and an ``explanation`` for each gate and date that did not pass.

    The explanation reports the first invalid rule or, if there is none, every unmet rule with its
    actual and allowed statuses.
    """
    allowed_statuses = F.array_join(F.col("allowed_status").cast("array<string>"), ", ")
    unmet_message = F.format_string(
        _UNMET_RULE_TEMPLATE, "rule_name", "task_id", "status", allowed_statuses
    )
    message = F.coalesce(
        F.concat("error", F.lit(" in "), "rule_name", F.lit("!")), unmet_message
    )
    rule_message = F.struct("rule_name", message.alias("line"))
    grouped_failures = checks.filter("error IS NOT NULL OR NOT passed").groupBy(
        *GATE_DAY_KEYS
    )
    return grouped_failures.agg(
        F.min(F.when(F.isnotnull("error"), rule_message))["line"].alias("invalid"),
        F.sort_array(F.collect_list(F.when(F.isnull("error"), rule_message)))[
            "line"
        ].alias("unmet"),
    ).select(
        *GATE_DAY_KEYS,
        F.when(F.isnull("invalid"), "unmet rule")
        .otherwise("invalid rule")
        .alias("cause"),
        F.coalesce("invalid", F.array_join("unmet", "\n")).alias("explanation"),
    )


def evaluate_requests(
    requests: DataFrame, rules: DataFrame, run_log: DataFrame, mode: Mode = "same_day"
) -> DataFrame:
    """Add the gate's ``rule_count``, ``failed_rules`` and ``passed``, or an ``error``, to each request."""
    gate_days = requests.select(*GATE_DAY_KEYS).distinct()
    checks = prerequisite_check(
        rules, gate_days, filter_runs_to_request_range(run_log, requests, mode), mode
    )
    # A struct key makes the join null-safe, so a request with a null date still gets its rule count.
    join_key = F.struct(*GATE_DAY_KEYS).alias("question")
    rule_counts = checks.groupBy(*GATE_DAY_KEYS).agg(
        F.count("*").alias("rules"),
        F.count("error").alias("invalid"),
        F.count_if(~F.col("passed")).alias("failures"),
    )
    error = F.when(F.col("invalid") > 0, "invalid rule").when(
        F.isnull("ref_date"), "no date"
    )
    failed_rules = F.when(error.isNull(), F.zeroifnull("failures"))
    return skew_aware_join(
        requests.select("*", join_key),
        rule_counts.select("*", join_key).drop(*GATE_DAY_KEYS),
        "question",
    ).select(
        *requests.columns,
        F.zeroifnull("rules").alias("rule_count"),
        failed_rules.alias("failed_rules"),
        (failed_rules == 0).alias("passed"),
        error.alias("error"),
    )


def run_decisions(
    requests: DataFrame,
    rules: DataFrame,
    run_log: DataFrame,
    holidays: DataFrame,
    mode: Mode = "same_day",
) -> DataFrame:
    """Combine prerequisite and holiday gates into a ``decision`` per request: 'invalid', 'skip', 'wait' or 'run'."""
    evaluated = holiday_flag(
        evaluate_requests(requests, rules, run_log, mode), "ref_date", holidays
    )
    decision = (
        F.when(F.isnotnull("error") | F.isnull("is_holiday"), "invalid")
        .when(F.col("is_holiday"), "skip")
        .when(F.col("passed"), "run")
        .otherwise("wait")
    )
    return evaluated.select("request_id", *GATE_DAY_KEYS, decision.alias("decision"))


def gate_conditions(rules: DataFrame) -> DataFrame:
    """Intersect the ``allowed_status`` arrays of all rules for each valid gate and upstream task."""
    common_statuses = [
        F.when(F.bool_and(F.array_contains("allowed_status", code)), code)
        for code in RULE_STATUSES
    ]
    return (
        filter_valid_gates(rules, rules)
        .groupBy("gate_id", "task_id")
        .agg(F.array_compact(F.array(*common_statuses)).alias("allowed_status"))
    )


def gate_blockers(
    requests: DataFrame, rules: DataFrame, run_log: DataFrame
) -> DataFrame:
    """For each upstream task, count the requested gate days that depend on it, it blocks, and only it blocks."""
    requested_conditions = requested_days(requests).join(
        gate_conditions(rules), "gate_id"
    )
    checks = check_rules(
        requested_conditions,
        last_run_per_day(filter_runs_to_request_range(run_log, requests)),
    ).withColumn("blocker", F.when(~F.col("passed"), F.col("task_id")))
    # Use grouping sets to aggregate by (gate, task) and by (gate, day) in a single pass.
    check_counts = checks.groupingSets(
        [("gate_id", "task_id"), GATE_DAY_KEYS], "gate_id", "task_id", "ref_date"
    ).agg(
        F.count("*").alias("checks"),
        F.count("blocker").alias("blocked"),
        F.max("blocker").alias("blocker"),
    )
    return (
        check_counts.filter("ref_date IS NULL OR blocked = 1")
        .groupBy(F.coalesce("task_id", "blocker").alias("task_id"))
        .agg(
            F.expr("sum(checks) FILTER (WHERE ref_date IS NULL)").alias("checks"),
            F.expr("sum(blocked) FILTER (WHERE ref_date IS NULL)").alias("blocked"),
            F.count("ref_date").alias("sole_blocker"),
            F.expr("count_if(ref_date IS NULL AND blocked > 0)").alias("gates_blocked"),
        )
    )
