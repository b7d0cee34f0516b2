"""Jobs that evaluate prerequisite gates and analyze their upstream tasks."""

from pyspark.sql import DataFrame, SparkSession

from panelworks.operators import gate_opening, gate_timing, gates, recovery
from panelworks.sources.datasets import read_partitioned_ledger, read_table, read_tables


def validate_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate that each rule has a task ID and an allowed status list containing only valid codes."""
    return gates.validate_rules(read_table(spark, data_dir, "gate_rules")).drop(
        "allowed_status"
    )


def _read_gate_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        *read_tables(spark, data_dir, "gate_requests", "gate_rules"),
        read_partitioned_ledger(spark, data_dir),
    ]


def _verdicts(spark: SparkSession, data_dir: str, mode: gates.Mode) -> DataFrame:
    requests, rules, run_log = _read_gate_tables(spark, data_dir)
    requested_gate_days = requests.select(*gates.GATE_DAY_KEYS).filter(
        "ref_date IS NOT NULL"
    )
    return gates.prerequisite_verdict(
        gates.check_requests(requests, rules, run_log, mode), requested_gate_days
    )


def prerequisite_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rule's upstream status and pass/fail result for every requested gate and date."""
    requests, rules, run_log = _read_gate_tables(spark, data_dir)
    checks = gates.check_requests(
        requests, gates.filter_valid_gates(rules, rules), run_log
    )
    return checks.drop("run_date", "allowed_status", "error")


def prerequisite_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one verdict per requested gate and date, based on that day's runs."""
    return _verdicts(spark, data_dir, "same_day").drop("max_age_days")


def prerequisite_gate_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each gate using every task's latest run as of the requested date, and report the maximum run age."""
    return _verdicts(spark, data_dir, "as_of")


def prerequisite_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each request's upstream tasks all ended the requested day in an allowed status."""
    return gates.evaluate_requests(*_read_gate_tables(spark, data_dir)).drop(
        "include_weekend"
    )


def run_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the holiday and prerequisite gates into a run, skip or wait decision for each request."""
    return gates.run_decisions(
        *_read_gate_tables(spark, data_dir), read_table(spark, data_dir, "holidays")
    )


def closed_gate_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why each requested gate is closed: an invalid rule, or all unmet rules with their actual statuses."""
    return gates.closed_gate_reasons(
        gates.check_requests(*_read_gate_tables(spark, data_dir))
    )


def catch_up_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rerun order for each day's failed and missing daily tasks, and identify those still blocked."""
    return recovery.catch_up_plan(
        *read_tables(spark, data_dir, "log_tasks", "run_log", "gate_rules", "holidays")
    )


def gate_blockers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each upstream task blocks a requested gate and how often it is the sole blocker."""
    return gates.gate_blockers(*_read_gate_tables(spark, data_dir))


def gate_open_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest time on each requested date at which all of a gate's rules were met."""
    return gate_opening.gate_open_times(*_read_gate_tables(spark, data_dir))


def gate_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs that started while one of their prerequisite rules was unmet."""
    return gate_timing.gate_violations(
        *read_tables(spark, data_dir, "run_log", "gate_rules")
    )
