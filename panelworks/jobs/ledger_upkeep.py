"""Batch ledger maintenance: apply queued calls, compact events, close crashed runs and refresh digests.

All operations are idempotent. If the ledger is partitioned by day, only the affected partitions
are rewritten.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelworks.functions.times import day_of
from panelworks.operators.calls import (
    INSERT,
    UPDATE,
    apply_updates,
    build_runs_from_inserts,
    validate_run_records,
)
from panelworks.operators.journal import build_abandonment_events, merge_events
from panelworks.operators.reports import build_daily_digest
from panelworks.schemas import LEDGER_CALLS
from panelworks.sources.parquet import Transform, ParquetTable, collect_epoch_days
from panelworks.workspace import Saved, save

CRASH_TIMEOUT = timedelta(hours=6)


def _validate_and_quarantine(calls: DataFrame, rejects: ParquetTable) -> Saved:
    validated = save(
        validate_run_records(calls), days=collect_epoch_days(day_of("called_at"))
    )
    rejects.append_new(
        validated.frame.filter("error IS NOT NULL").select(
            *LEDGER_CALLS.names, "error"
        ),
        ["call_id"],
    )
    return validated


def _get_valid_calls(validated: Saved) -> DataFrame:
    return validated.frame.filter("error IS NULL").drop("error")


def route_calls(
    calls: DataFrame, accepted: ParquetTable, rejects: ParquetTable
) -> DataFrame:
    """Write valid and invalid calls to separate tables; return all calls with an ``error`` column."""
    validated = _validate_and_quarantine(calls, rejects)
    accepted.append_new(_get_valid_calls(validated), ["call_id"])
    return validated.frame


def open_runs(
    run_log: ParquetTable, calls: DataFrame, rejects: ParquetTable
) -> DataFrame:
    """Append a run for each valid insert call unless it exists; return the calls' runs with their ``call_id``."""
    validated = _validate_and_quarantine(
        calls.filter(F.col("call_kind") == INSERT), rejects
    )
    inserts_df = build_runs_from_inserts(_get_valid_calls(validated))
    days = validated.metrics["days"]
    run_log.rewrite(
        lambda runs_df: inserts_df.drop("call_id").join(runs_df, "log_id", "left_anti"),
        append=True,
        days=days,
    )
    return (
        inserts_df.select("call_id", "log_id")
        .join(run_log.read(days=days), "log_id")
        .select(inserts_df.columns)
    )


def close_runs(
    run_log: ParquetTable, calls: DataFrame, rejects: ParquetTable
) -> DataFrame:
    """Apply all valid update calls in one batch; return the new ledger with an ``updated`` flag per run."""
    with _validate_and_quarantine(
        calls.filter(F.col("call_kind") == UPDATE), rejects
    ) as validated:
        updates_df = _get_valid_calls(validated)
        updated_df = _update_run_partitions(
            run_log,
            updates_df,
            F.lower("log_id"),
            lambda runs_df: apply_updates(runs_df, updates_df),
        )
    return updated_df.fillna({"updated": False})


def compact_ledger(run_log: ParquetTable, events: DataFrame) -> DataFrame:
    """Merge journal events into the ledger table; return it with an ``outcome`` per run."""
    merged_df = _update_run_partitions(
        run_log, events, F.col("log_id"), lambda runs_df: merge_events(runs_df, events)
    )
    return merged_df.fillna({"outcome": "kept"})


def _update_run_partitions(
    run_log: ParquetTable, changes: DataFrame, join_key: Column, transform: Transform
) -> DataFrame:
    """Rewrite the partitions with runs matching ``changes`` on ``join_key``, found by scanning ids and start times."""
    base_version, days = run_log.current(), []
    if base_version.has_days:
        runs_df = run_log.read(base_version).select(join_key.alias("key"), "started_at")
        matched_df = runs_df.join(
            changes.select(join_key.alias("key")).distinct(), "key", "left_semi"
        )
        days = matched_df.agg(collect_epoch_days(day_of("started_at"))).first()[0]
    return run_log.rewrite(transform, days=days, base=base_version)


def close_crashed_runs(
    journal: ParquetTable, timeout: timedelta = CRASH_TIMEOUT
) -> DataFrame:
    """Close runs that have been inactive for longer than ``timeout``; return the appended events.

    If a run closes itself concurrently, this operation fails rather than closing it twice.
    """
    return journal.rewrite(
        lambda events_df: build_abandonment_events(events_df, timeout), append=True
    )


def refresh_digest(digest: ParquetTable, run_log: DataFrame, tasks: DataFrame) -> None:
    """Replace the digest's rows for the days that ``run_log`` covers, and keep all other days."""
    digest_df = build_daily_digest(run_log, tasks)
    if not digest.current().number:
        digest.replace(digest_df)
        return
    with save(digest_df) as staged:
        digest.rewrite(
            lambda existing_df: staged.frame.unionByName(
                existing_df.join(staged.frame, "run_date", "left_anti")
            )
        )
