"""Tests for physical plan properties that affect performance at scale."""

import re
from datetime import timedelta

import pytest

from panelworks.operators.history import participant_versions
from panelworks.operators.ordered import MIN_SLICE_ROWS_SETTING
from panelworks.operators.snapshots import build_snapshot
from panelworks.plans.index import JOBS
from panelworks.sources.datasets import read_table, write_partitioned_ledger
from panelworks.sources.parquet import ParquetTable
from tests import messy_data
from tests.compare import rows


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def test_build_snapshot_avoids_shuffle_and_prunes_devices_column(
    spark, messy_dir, plan_of
):
    plan = plan_of(build_snapshot(read_table(spark, messy_dir, "participant_records")))
    assert not re.search("Exchange|Python|devices", plan)


def test_quarantine_and_record_scans_use_partition_pruning(
    spark, messy_dir, monkeypatch, plan_of
):
    quarantined_dfs = []
    monkeypatch.setattr(
        ParquetTable,
        "replace",
        lambda _, invalid_df: quarantined_dfs.append(invalid_df),
    )
    records_df = JOBS["response_file_records"](spark, messy_dir)
    assert re.search(r"PartitionFilters: \[[^]]*, NOT unusable#", plan_of(records_df))
    assert re.search(r"PartitionFilters: \[[^]]*, unusable#", plan_of(*quarantined_dfs))


@pytest.mark.parametrize("name", ["holiday_gate", "holiday_flag", "next_working_day"])
def test_calendar_queries_use_only_broadcast_joins(
    spark, messy_dir, settings, plan_of, name
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert set(re.findall(r"\w+Join", plan_of(JOBS[name](spark, messy_dir)))) == {
        "BroadcastHashJoin"
    }


@pytest.mark.parametrize(
    "name",
    [
        "prerequisite_gate",
        "prerequisite_gate_as_of",
        "gate_blockers",
        "latest_task_status_as_of",
        "missed_runs",
        "task_freshness",
        "ledger_integrity_audit",
        "cohort_retention",
    ],
)
def test_plan_avoids_cartesian_joins_and_prunes_message_column(
    spark, messy_dir, plan_of, name
):
    assert not re.search(
        "Cartesian|NestedLoop|Python|message", plan_of(JOBS[name](spark, messy_dir))
    )


def test_recent_runs_apply_limit_before_shuffle(spark, messy_dir, plan_of):
    assert "TakeOrderedAndProject" in plan_of(JOBS["recent_runs"](spark, messy_dir))
    assert re.search(
        r"WindowGroupLimit.*Partial",
        plan_of(JOBS["recent_runs_per_task"](spark, messy_dir)),
    )


@pytest.mark.parametrize(
    ("name", "most"),
    [
        ("prerequisite_check", 7),
        ("prerequisite_gate", 9),
        ("run_decisions", 10),
        ("prerequisite_gate_as_of", 12),
    ],
)
def test_gate_jobs_stay_within_shuffle_limit(
    spark, messy_dir, settings, plan_of, name, most
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert (
        plan_of(JOBS[name](spark, messy_dir)).count("Exchange hashpartitioning") <= most
    )


@pytest.mark.parametrize(
    ("broadcast_limit", "join"),
    [("-1", "ShuffledHashJoin"), ("10m", "BroadcastHashJoin")],
)
def test_gate_violations_use_one_join_and_one_sort(
    spark, messy_dir, settings, plan_of, broadcast_limit, join
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": broadcast_limit,
            MIN_SLICE_ROWS_SETTING: "20000",
        }
    )
    plan = plan_of(JOBS["gate_violations"](spark, messy_dir))
    assert re.findall(r"\w+Join|Sort|Union|message", plan) == ["Sort", join]


def test_participant_versions_shuffle_and_sort_by_id_once(
    spark, messy_dir, settings, plan_of
):
    settings(
        {"spark.sql.autoBroadcastJoinThreshold": "-1", MIN_SLICE_ROWS_SETTING: "20000"}
    )
    plan = plan_of(
        participant_versions(read_table(spark, messy_dir, "snapshot_history"))
    )
    assert re.findall(r"(Exchange|Sort) \w*[(\[]id#", plan) == ["Sort", "Exchange"]


def test_single_day_query_prunes_ledger_partitions(spark, tmp_path, settings, plan_of):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    day = (messy_data.START + timedelta(3)).date()
    tables = messy_data.generate_tables(seed=1)
    unpartitioned_dir = messy_data.write(
        tmp_path,
        tables | {"gate_requests": [(gate, gate, day, 0) for gate in range(22)]},
    )
    partitioned_dir = f"{tmp_path}/dated"
    write_partitioned_ledger(
        read_table(spark, unpartitioned_dir, "run_log"), partitioned_dir
    )
    for name in ("gate_requests", "gate_rules", "holidays"):
        read_table(spark, unpartitioned_dir, name).write.parquet(
            f"{partitioned_dir}/{name}.parquet"
        )

    for name in (
        "prerequisite_check",
        "prerequisite_verdict",
        "run_decisions",
        "gate_blockers",
        "closed_gate_reasons",
    ):
        result_df = JOBS[name](spark, partitioned_dir)
        assert re.search(
            rf"PartitionFilters: \[[^]]*>= {day}[^]]*<= {day}", plan_of(result_df)
        )
        assert rows(result_df) == rows(JOBS[name](spark, unpartitioned_dir))
