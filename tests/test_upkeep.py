"""Tests for the output and idempotency of jobs that modify stored tables."""

import json
from datetime import date, datetime
from uuid import UUID

import pytest
from pyspark.sql import functions as F

from panelworks.jobs.ledger_upkeep import close_runs, compact_ledger, refresh_digest
from panelworks.operators.snapshots import compute_insert_batches, build_snapshot
from panelworks.plans import ledger, ledger_sql, loads
from panelworks.plans.outputs import OutputTables
from panelworks.schemas import (
    LEDGER_CALLS,
    LOG_TASKS,
    RUN_EVENTS,
    RUN_LOG,
    SNAPSHOT,
    ColumnMismatchError,
)
from panelworks.sources.datasets import read_table, write_partitioned_ledger
from panelworks.sources.parquet import ParquetTable
from tests.compare import assert_tables_equal, frame, rows, run_sql


@pytest.mark.parametrize(
    ("job", "table", "schema"),
    [
        (loads.full_refresh, "participants", SNAPSHOT),
        (loads.keyed_update, "participants", SNAPSHOT),
        (loads.snapshot_upsert, "participants", SNAPSHOT),
        (ledger.close_runs, "run_log", RUN_LOG),
        (ledger.ledger_compaction, "run_log", RUN_LOG),
    ],
    ids=[
        "full_refresh",
        "keyed_update",
        "snapshot_upsert",
        "close_runs",
        "ledger_compaction",
    ],
)
def test_target_table_matches_first_result_after_rerun(
    spark, messy_dir, tmp_path, job, table, schema
):
    first_result = rows(job(spark, messy_dir, tmp_path), *schema.names)
    job(spark, messy_dir, tmp_path)
    target_table = ParquetTable(spark, tmp_path / table)
    assert target_table.current().number == 3
    assert rows(target_table.read()) == first_result


@pytest.mark.parametrize(
    "job",
    [
        ledger.open_runs,
        ledger.close_runs,
        ledger.validate_run_records,
        loads.keyed_update,
        loads.snapshot_upsert,
    ],
)
def test_job_is_idempotent_for_all_output_tables(spark, messy_dir, tmp_path, job):
    def run_and_read_tables():
        row_count = job(spark, messy_dir, tmp_path).count()
        return row_count, {
            path.name: ParquetTable(spark, path).read() for path in tmp_path.iterdir()
        }

    (first_count, first_tables), (second_count, second_tables) = (
        run_and_read_tables(),
        run_and_read_tables(),
    )
    assert first_count == second_count and len(first_tables) == len(second_tables) == 2
    for name, df in first_tables.items():
        assert (
            df.count() == second_tables[name].count() > 0
            and df.exceptAll(second_tables[name]).isEmpty()
        )


@pytest.mark.parametrize(
    ("job", "source", "spoil"),
    [
        (
            loads.full_refresh,
            "participant_records",
            lambda df: df.drop("time_zone", "links"),
        ),
        (
            loads.full_refresh,
            "participant_records",
            lambda df: df.withColumnRenamed("tags", "labels"),
        ),
        (
            lambda *args: loads.conform_columns(*args[:2]),
            "participant_records",
            lambda df: df.drop("links"),
        ),
        (loads.batched_append, "snapshot_history", lambda df: df.drop("tags")),
        (
            loads.batched_append,
            "snapshot_history",
            lambda df: df.withColumnRenamed("profile_url", "url"),
        ),
        (
            loads.batched_append,
            "snapshot_history",
            lambda df: df.withColumn("extra", F.lit(1)),
        ),
    ],
)
def test_schema_mismatch_raises_and_leaves_target_unchanged(
    spark, messy_dir, tmp_path, job, source, spoil
):
    data_dir = f"{tmp_path}/data"
    snapshot_df = read_table(spark, messy_dir, "participant_snapshot")
    snapshot_df.write.parquet(f"{data_dir}/participant_snapshot.parquet")
    spoil(read_table(spark, messy_dir, source)).write.parquet(
        f"{data_dir}/{source}.parquet"
    )
    with pytest.raises(ColumnMismatchError):
        job(spark, data_dir, tmp_path)
    assert rows(OutputTables(spark, tmp_path).participants(data_dir).read()) == rows(
        snapshot_df
    )


@pytest.mark.parametrize("dated_input", [False, True])
def test_updating_one_run_does_not_rewrite_other_day_partitions(
    spark, messy_dir, tmp_path, dated_input
):
    runs_df = read_table(spark, messy_dir, "run_log")
    outputs = OutputTables(spark, tmp_path / "out")
    write_partitioned_ledger(runs_df, str(tmp_path))
    run_log = outputs.run_log(str(tmp_path) if dated_input else messy_dir)
    if not dated_input:
        compact_ledger(run_log, frame(spark, RUN_EVENTS))
    folders_before = set(run_log.current().folders)
    (log_id, task_id, started_at, _, _), *other_runs = rows(runs_df)

    args = json.dumps(
        {"logID": log_id.upper(), "logTaskID": 0, "statusFlag": 1, "logMsg": "done"}
    )
    result_df = close_runs(
        run_log,
        frame(spark, LEDGER_CALLS, (1, started_at, "update", args)),
        outputs.table("rejects"),
    )
    assert rows(result_df) == [
        (log_id, task_id, started_at, 1, "done", True),
        *((*run, False) for run in other_runs),
    ]

    events_df = frame(
        spark,
        RUN_EVENTS,
        (log_id, 2, 0, datetime(2030, 1, 1), None, 3),
        ("z", 0, 7, other_runs[0][2], None, 2),
    )
    compact_ledger(run_log, events_df)
    assert rows(run_log.read()) == [
        (log_id, task_id, started_at, 3, None),
        *other_runs,
        ("z", 7, other_runs[0][2], 2, None),
    ]
    assert len(folders_before) == len({run[2].date() for run in other_runs}) > 1
    assert len(folders_before - set(run_log.current().folders)) == 1


def test_open_runs_appends_rows_with_unique_stable_ids(spark, messy_dir, tmp_path):
    opened_df = ledger.open_runs(spark, messy_dir, tmp_path)
    assert_tables_equal(
        opened_df.drop("log_id").toArrow(),
        run_sql(ledger_sql.OPENED_RUNS_WITHOUT_IDS, messy_dir),
    )

    stored_rows = rows(ParquetTable(spark, tmp_path / "run_log").read())
    assert stored_rows == rows(
        read_table(spark, messy_dir, "run_log").union(opened_df.drop("call_id"))
    )
    assert len({UUID(row[0]) for row in stored_rows}) == len(stored_rows)


def test_accepted_and_rejected_calls_are_written_to_separate_tables(
    spark, messy_dir, tmp_path
):
    validation_results = rows(
        ledger.validate_run_records(spark, messy_dir, tmp_path), "call_id", "error"
    )
    accepted = rows(ParquetTable(spark, tmp_path / "accepted_calls").read(), "call_id")
    rejected = rows(
        ParquetTable(spark, tmp_path / "rejected_calls").read(), "call_id", "error"
    )
    assert accepted == [
        (call_id,) for call_id, error in validation_results if not error
    ]
    assert rejected == [
        (call_id, error) for call_id, error in validation_results if error
    ]
    assert len({error for _, error in rejected}) == 6


def test_conflicting_updates_and_null_id_records_are_quarantined(
    spark, messy_dir, tmp_path
):
    records_df = read_table(spark, messy_dir, "participant_records")
    loads.keyed_update(spark, messy_dir, tmp_path)
    loads.snapshot_upsert(spark, messy_dir, tmp_path)

    updates = rows(
        records_df.filter("id IS NOT NULL").select("id", "tags", "time_zone").distinct()
    )
    conflicting_updates = [
        update
        for update in updates
        if sum(other[0] == update[0] for other in updates) > 1
    ]
    assert (
        rows(ParquetTable(spark, tmp_path / "conflicting_updates").read())
        == conflicting_updates
    )
    null_id_records = rows(
        ParquetTable(spark, tmp_path / "records_without_id").read(), "record_id"
    )
    assert null_id_records and null_id_records == rows(
        records_df.filter("id IS NULL"), "record_id"
    )


def test_crashed_run_sweep_is_idempotent(spark, messy_dir, tmp_path):
    appended_df = ledger.crashed_run_sweep(spark, messy_dir, tmp_path)
    assert rows(appended_df) and not rows(
        ledger.crashed_run_sweep(spark, messy_dir, tmp_path)
    )
    stored_df = ParquetTable(spark, tmp_path / "run_events").read()
    assert rows(stored_df) == rows(
        read_table(spark, messy_dir, "run_events").union(appended_df)
    )


def test_failed_compaction_leaves_ledger_unchanged_and_can_be_retried(
    spark, messy_dir, tmp_path
):
    runs_df = read_table(spark, messy_dir, "run_log")
    events_df = read_table(spark, messy_dir, "run_events")
    target_table = ParquetTable(spark, tmp_path)
    target_table.replace(runs_df)
    failing_df = events_df.withColumn(
        "status", F.when(F.col("seq") == 3, F.raise_error("stopped")).otherwise(1)
    )
    with pytest.raises(Exception, match="stopped"):
        compact_ledger(target_table, failing_df)
    assert rows(target_table.read()) == rows(runs_df)
    assert_tables_equal(
        compact_ledger(target_table, events_df).toArrow(),
        run_sql(ledger_sql.LEDGER_COMPACTION, messy_dir),
    )


def test_refresh_digest_overwrites_only_days_in_input(spark, tmp_path):
    digest = ParquetTable(spark, tmp_path)
    tasks_df = frame(spark, LOG_TASKS, (1, "a", "red"), (2, "b", "blue"))
    monday = datetime(2024, 3, 4, 9)
    tuesday = datetime(2024, 3, 5, 9)
    refresh_digest(
        digest,
        frame(spark, RUN_LOG, ("x", 1, monday, 1), ("y", 1, tuesday, 1)),
        tasks_df,
    )
    refresh_digest(digest, frame(spark, RUN_LOG, ("z", 2, tuesday, 2)), tasks_df)
    assert rows(digest.read(), "run_date", "team", "error_tasks") == [
        (monday.date(), "red", 0),
        (tuesday.date(), "blue", 1),
    ]


def test_load_jobs_support_partitioned_input(spark, messy_dir, tmp_path):
    for name in ("participant_snapshot", "snapshot_history"):
        read_table(spark, messy_dir, name).write.partitionBy("import_date").parquet(
            f"{tmp_path}/{name}.parquet"
        )
    read_table(spark, messy_dir, "participant_records").write.parquet(
        f"{tmp_path}/participant_records.parquet"
    )
    for job in (loads.batched_append, loads.keyed_update):
        assert rows(job(spark, str(tmp_path))) == rows(job(spark, messy_dir))


def test_build_snapshot_fails_fast_on_missing_columns(spark, messy_dir):
    records_df = read_table(spark, messy_dir, "participant_records")
    with pytest.raises(ValueError, match="missing columns: time_zone, links"):
        build_snapshot(records_df.drop("time_zone", "links"), date(2024, 3, 21))


@pytest.mark.parametrize(
    ("row_count", "sizes"),
    [
        (0, []),
        (1, [1]),
        (51, [50, 1]),
        (500, [50] * 10),
        (1288, [50] * 25 + [38]),
        (1_000_001, [50] * 20_000 + [1]),
    ],
)
def test_only_last_insert_batch_can_be_partial(spark, row_count, sizes):
    batches_df = compute_insert_batches(spark.range(row_count), by=[], batch_rows=50)
    assert rows(batches_df, "batch_no", "batch_rows") == list(enumerate(sizes, 1))
