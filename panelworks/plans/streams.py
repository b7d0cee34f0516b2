"""Streaming jobs. Each replays a stored table in several micro-batches, with a restart midway."""

from pyspark.sql import DataFrame, SparkSession

from panelworks.plans.outputs import OutputTables
from panelworks.sources.datasets import read_table, read_tables
from panelworks.streaming.ledger import HourlyOutcomes, LedgerState, OverdueRuns
from panelworks.streaming.participants import ParticipantState, ResponseIngest
from panelworks.streaming.replay import replay
from panelworks.streaming.runs import FailureBursts, GateVerdicts


def stream_response_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten incoming API responses into participant rows and quarantine invalid responses."""
    job = ResponseIngest(spark, OutputTables(spark, output_dir).folder)
    return replay(read_table(spark, data_dir, "api_responses"), job)


def stream_participant_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the current participant table, handling late and duplicate records."""
    job = ParticipantState(spark, OutputTables(spark, output_dir).folder)
    return replay(read_table(spark, data_dir, "participant_records"), job)


def stream_ledger_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the current state of each run from the event log."""
    job = LedgerState(spark, OutputTables(spark, output_dir).folder)
    return replay(read_table(spark, data_dir, "run_events"), job)


def stream_overdue_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Alert on every run that is not closed within thirty minutes of opening."""
    job = OverdueRuns(spark, OutputTables(spark, output_dir).folder)
    return replay(read_table(spark, data_dir, "run_events"), job)


def stream_hourly_outcomes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain hourly counts of opened, successful and failed runs per team."""
    events, tasks = read_tables(spark, data_dir, "run_events", "log_tasks")
    return replay(
        events, HourlyOutcomes(spark, OutputTables(spark, output_dir).folder, tasks)
    )


def stream_gate_verdicts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each gate's same-day result so that downstream tasks don't need to poll the ledger."""
    run_log, rules = read_tables(spark, data_dir, "run_log", "gate_rules")
    return replay(
        run_log, GateVerdicts(spark, OutputTables(spark, output_dir).folder, rules)
    )


def stream_failure_bursts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group a task's failures that occur within thirty minutes of each other into one alert."""
    job = FailureBursts(spark, OutputTables(spark, output_dir).folder)
    return replay(read_table(spark, data_dir, "run_log"), job)
