"""Tests for the participant import and its run logging. All responses and credentials are synthetic."""

import json
from datetime import date, timedelta

import pytest
from panelworks.jobs.run_ledger import Run, RunLedger
from panelworks.schemas import SNAPSHOT
from panelworks.signing import Credentials
from panelworks.sources.datasets import read_table
from panelworks.sources.landing import LANDED_RESPONSE_SCHEMA
from panelworks.sources.parquet import ParquetTable
from tests.compare import frame, rows

PULL_DATE = date(2024, 3, 20)
NEXT_PULL_DATE = PULL_DATE + timedelta(1)
EXISTING_ROW = (date(2024, 3, 1), 99, "old", None, None, None)


def page(*ids):
    return json.dumps(
        {
            "participants": [
                {"id": i, "tags": "t", "time_zone": None, "created_at": "c"}
                for i in ids
            ]
        }
    )


def create_responses_df(spark, *responses):
    return frame(
        spark,
        LANDED_RESPONSE_SCHEMA,
        *((i, *response) for i, response in enumerate(responses)),
    )


@pytest.fixture
def target(spark, tmp_path):
    table = ParquetTable(spark, tmp_path / "participants")
    table.replace(frame(spark, SNAPSHOT, EXISTING_ROW))
    return table


@pytest.fixture
def ledger(spark, tmp_path):
    return RunLedger(spark, tmp_path / "ledger")


def test_ledger_compaction_preserves_all_runs(ledger):
    for task_id in range(17):
        with ledger.recording(Run(task_id, "export", "begun")):
            pass
    assert len(ledger.journal.current().folders) < 10
    assert rows(ledger.runs(), "task_id", "status") == [
        (task_id, 1) for task_id in range(17)
    ]


def test_ledger_records_any_task_id_and_preserves_quotes(ledger):
    message = "it's ''quoted''"
    with pytest.raises(RuntimeError), ledger.recording(Run(-99, "export", "begun")):
        assert rows(ledger.runs(), "task_id", "status", "message") == [
            (-99, 2, "begun")
        ]
        raise RuntimeError(message)
    assert rows(ledger.runs(), "task_id", "status", "message") == [
        (-99, 2, f"An error occurred:\n{message}")
    ]
