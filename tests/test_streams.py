"""Tests for streaming jobs across micro-batches: late data, duplicates, restarts and crash recovery."""

from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from panelworks.plans import streams_sql
from panelworks.schemas import BIGINT, GATE_RULES, RUN_EVENTS, RUN_LOG, struct
from panelworks.sources.datasets import read_table, read_tables
from panelworks.sources.parquet import ParquetTable
from panelworks.streaming.changelog import CounterTable, UpsertTable
from panelworks.streaming.ledger import HourlyOutcomes, LedgerState, OverdueRuns
from panelworks.streaming.participants import ResponseIngest
from panelworks.streaming.runs import FailureBursts, GateVerdicts
from tests.compare import assert_tables_equal, frame, rows, run_sql


def at(minutes):
    return datetime(2024, 3, 10, 1) + timedelta(minutes=minutes)


def ingest_batch(job, batch_df):
    """Land one batch and let a new stream, resumed from the saved progress, catch up."""
    landing_dir = f"{job.folder}/incoming"
    batch_df.write.parquet(landing_dir, mode="append")
    stream_df = job.spark.readStream.schema(batch_df.schema).parquet(landing_dir)
    job.start(stream_df, once=True).awaitTermination()
    return job.result()


def test_late_open_event_does_not_reopen_run(spark, tmp_path):
    job = LedgerState(spark, tmp_path)
    open_event = ("a", 0, 5, at(0), at(0), 2)
    close_event = ("a", 1, 5, at(0), at(1), 1)
    assert rows(
        ingest_batch(job, frame(spark, RUN_EVENTS, close_event)),
        "status",
        "event_count",
    ) == [(1, 1)]
    assert rows(
        ingest_batch(job, frame(spark, RUN_EVENTS, open_event, close_event)),
        "status",
        "event_count",
    ) == [(1, 2)]


def test_overdue_alerts_use_event_time_and_are_retracted_by_on_time_close(
    spark, tmp_path
):
    job = OverdueRuns(spark, tmp_path)

    def ingest_and_get_alerts(log_id, seq, minutes):
        return rows(
            ingest_batch(
                job, frame(spark, RUN_EVENTS, (log_id, seq, 5, at(0), at(minutes)))
            ),
            "log_id",
            "closed_at",
        )

    assert ingest_and_get_alerts("a", 0, 0) == []
    assert ingest_and_get_alerts("clock", 1, 31) == [("a", None)]
    assert ingest_and_get_alerts("a", 1, 30) == []
    assert ingest_and_get_alerts("b", 0, 0) == [("b", None)]


def test_late_failure_merges_two_bursts(spark, tmp_path):
    job = FailureBursts(spark, tmp_path)

    def ingest_and_get_bursts(*minutes):
        return rows(
            ingest_batch(
                job,
                frame(
                    spark,
                    RUN_LOG,
                    *((f"run {minute}", 5, at(minute), 2) for minute in minutes),
                ),
            )
        )

    assert ingest_and_get_bursts(0, 10, 70, 80, 111) == [
        (5, at(0), at(10), 2),
        (5, at(70), at(80), 2),
    ]
    assert ingest_and_get_bursts(40) == [(5, at(0), at(80), 5)]


def test_burst_can_span_days_and_extend_at_both_ends(spark, tmp_path):
    job = FailureBursts(spark, tmp_path)

    def ingest_and_get_bursts(minutes):
        return rows(
            ingest_batch(
                job,
                frame(
                    spark,
                    RUN_LOG,
                    *((f"run {minute}", 5, at(minute), 2) for minute in minutes),
                ),
            )
        )

    assert ingest_and_get_bursts(range(0, 2401, 30)) == [(5, at(0), at(2400), 81)]
    assert ingest_and_get_bursts([-90, -60, -30]) == [(5, at(-90), at(2400), 84)]
    assert ingest_and_get_bursts(range(2430, 9001, 30)) == [(5, at(-90), at(9000), 304)]
    assert ingest_and_get_bursts([-120, 1]) == [(5, at(-120), at(9000), 306)]


@pytest.mark.parametrize("kind", ["verdicts", "bursts"])
def test_incremental_batch_reads_and_writes_only_relevant_day_partitions(
    spark, tmp_path, monkeypatch, kind
):
    rules_df = frame(spark, GATE_RULES, (1, "r", 5, [1]))
    job = (
        GateVerdicts(spark, tmp_path, rules_df)
        if kind == "verdicts"
        else FailureBursts(spark, tmp_path)
    )
    ingest_batch(
        job,
        frame(
            spark, RUN_LOG, *((f"run {day}", 5, at(1440 * day), 2) for day in range(30))
        ),
    )
    existing_partitions = set(tmp_path.rglob("epoch_day=*"))
    scanned_partitions = set()
    original_read = ParquetTable.read

    def read_spy(table, *args, **kwargs):
        df = original_read(table, *args, **kwargs)
        scanned_partitions.update(
            file.split("/")[-2] for file in df.inputFiles() if "epoch_day=" in file
        )
        return df

    with monkeypatch.context() as patch:
        patch.setattr(ParquetTable, "read", read_spy)
        patch.setattr(type(job), "result", lambda job: None)
        ingest_batch(job, frame(spark, RUN_LOG, ("late", 5, at(1440 * 12 + 5), 2)))
    assert 1 <= len(scanned_partitions) <= 4
    assert (
        len(
            {
                path.name
                for path in set(tmp_path.rglob("epoch_day=*")) - existing_partitions
            }
        )
        == 1
    )
    assert job.result().count() == (30 if kind == "verdicts" else 1)


def test_manifest_size_stays_bounded_across_ingest_batches(spark, messy_dir, tmp_path):
    job = ResponseIngest(spark, tmp_path, max_folders=2)
    for batch_id in range(5):
        job.store(job.changes(read_table(spark, messy_dir, "api_responses")), batch_id)
    assert (
        len(job.participants.current().folders) <= 2
        and len(job.quarantine.current().folders) <= 2
    )
    assert (
        job.result().count()
        == 5 * run_sql(streams_sql.STREAM_RESPONSE_INGEST, messy_dir).num_rows
    )


def test_only_a_newer_run_closes_an_open_gate(spark, tmp_path):
    rules_df = frame(
        spark, GATE_RULES, (1, "r", 5, [1]), (2, "r", 6, [1]), (3, "invalid", 5, [7])
    )
    job = GateVerdicts(spark, tmp_path, rules_df)
    first_batch = frame(spark, RUN_LOG, ("a", 5, at(10), 1), ("b", 6, at(10), 1))
    second_batch = frame(
        spark, RUN_LOG, ("older", 5, at(0), 2), ("newer", 6, at(20), 2)
    )
    assert rows(ingest_batch(job, first_batch), "gate_id", "passed") == [
        (1, True),
        (2, True),
    ]
    assert rows(ingest_batch(job, second_batch), "gate_id", "passed") == [
        (1, True),
        (2, False),
    ]
    assert rows(job.rule_errors.read(), "rule_name", "error") == [
        ("invalid", "Invalid allowedStatus")
    ]


@pytest.mark.parametrize(
    ("job_type", "source", "static", "sql"),
    [
        (ResponseIngest, "api_responses", [], streams_sql.STREAM_RESPONSE_INGEST),
        (
            HourlyOutcomes,
            "run_events",
            ["log_tasks"],
            streams_sql.STREAM_HOURLY_OUTCOMES,
        ),
        (OverdueRuns, "run_events", [], streams_sql.STREAM_OVERDUE_RUNS),
        (GateVerdicts, "run_log", ["gate_rules"], streams_sql.STREAM_GATE_VERDICTS),
        (FailureBursts, "run_log", [], streams_sql.STREAM_FAILURE_BURSTS),
    ],
    ids=["ingest", "hourly", "overdue", "verdicts", "bursts"],
)
def test_mid_batch_crash_causes_no_data_loss_or_duplicates(
    spark, messy_dir, tmp_path, monkeypatch, job_type, source, static, sql
):
    original_publish = ParquetTable.publish

    def publish_and_crash(table, staged, append=False, batch_id=None):
        original_publish(table, staged, append, batch_id)
        if batch_id is not None:
            raise RuntimeError("crash after the batch's first write")

    def create_job():
        return job_type(spark, tmp_path, *read_tables(spark, messy_dir, *static))

    first_batch, second_batch = read_table(spark, messy_dir, source).randomSplit(
        [1.0, 1.0], seed=3
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crash after"
    ):
        patch.setattr(ParquetTable, "publish", publish_and_crash)
        ingest_batch(create_job(), first_batch)
    assert_tables_equal(
        ingest_batch(create_job(), second_batch).toArrow(), run_sql(sql, messy_dir)
    )


@pytest.mark.parametrize(
    ("kind", "expected"),
    [(UpsertTable, [(0, 4), (1, 3)]), (CounterTable, [(0, 6), (1, 4)])],
)
def test_compaction_bounds_the_log_without_changing_the_table(
    spark, tmp_path, kind, expected
):
    table = kind(spark, tmp_path, ["key"], max_batches=2)
    for batch_id in (0, 1, 2, 2, 3, 4):
        table.write(
            frame(spark, struct(key=BIGINT, value=BIGINT), (batch_id % 2, batch_id)),
            batch_id,
        )
        assert len(table.log.current().folders) <= 2
    assert rows(table.read()) == expected
