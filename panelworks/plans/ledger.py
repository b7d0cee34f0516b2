"""Jobs that write to, query and report on the run ledger."""

from pyspark.sql import DataFrame, SparkSession

from panelworks.jobs import ledger_upkeep
from panelworks.operators import journal, ledger, reports
from panelworks.plans.outputs import OutputTables
from panelworks.sources.datasets import read_table, read_tables


def validate_run_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each ledger call's first validation error, and write accepted and rejected calls to separate tables."""
    outputs = OutputTables(spark, output_dir)
    calls = read_table(spark, data_dir, "ledger_calls")
    validated_calls = ledger_upkeep.route_calls(
        calls, outputs.table("accepted_calls"), outputs.table("rejected_calls")
    )
    return validated_calls.select("call_id", "call_kind", "error")


def open_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add a run to the ledger for each valid insert call, and return the added runs."""
    outputs = OutputTables(spark, output_dir)
    calls = read_table(spark, data_dir, "ledger_calls")
    return ledger_upkeep.open_runs(
        outputs.run_log(data_dir), calls, outputs.table("rejected_calls")
    )


def close_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each run's status and message from its latest valid update call, and return the ledger."""
    outputs = OutputTables(spark, output_dir)
    calls = read_table(spark, data_dir, "ledger_calls")
    return ledger_upkeep.close_runs(
        outputs.run_log(data_dir), calls, outputs.table("rejected_calls")
    )


def ledger_compaction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge journal events into the ledger, leaving one row per run with its latest state."""
    run_log = OutputTables(spark, output_dir).run_log(data_dir)
    return ledger_upkeep.compact_ledger(
        run_log, read_table(spark, data_dir, "run_events")
    )


def crashed_run_sweep(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Close runs that were opened more than six hours ago and have no subsequent events."""
    events = OutputTables(spark, output_dir).starting_as(
        "run_events", data_dir, "run_events"
    )
    return ledger_upkeep.close_crashed_runs(events)


def ledger_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs with incomplete, inconsistent or out-of-order events, or with an unknown task ID."""
    return journal.find_integrity_violations(
        *read_tables(spark, data_dir, "run_events", "run_log", "log_tasks")
    )


def latest_task_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest status for each task and run date."""
    return ledger.latest_task_status(read_table(spark, data_dir, "run_log"))


def latest_task_status_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each task's latest status as of each requested date, forward-filling days without runs."""
    return ledger.status_on_dates(
        *read_tables(spark, data_dir, "run_log", "gate_requests")
    )


def recent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recent runs in the ledger."""
    return ledger.recent_runs(read_table(spark, data_dir, "run_log"))


def recent_runs_per_task(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recent runs for each task."""
    return ledger.recent_runs_per_task(read_table(spark, data_dir, "run_log"))


def run_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an outcome report for each run to the ``outbox`` table for a downstream mailer to send."""
    run_reports = reports.build_run_reports(
        *read_tables(spark, data_dir, "run_log", "log_tasks")
    )
    return OutputTables(spark, output_dir).replace("outbox", run_reports)


def daily_outcome_digest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one summary per team and date to the ``digest`` table, overwriting previously written dates."""
    digest = OutputTables(spark, output_dir).table("digest")
    ledger_upkeep.refresh_digest(
        digest, *read_tables(spark, data_dir, "run_log", "log_tasks")
    )
    return digest.read()
