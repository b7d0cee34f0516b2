import pytest

from panelworks.cli import EXIT_CODES, main
from panelworks.plans import gates_sql, streams_sql
from panelworks.plans.index import JOBS
from panelworks.sources.datasets import read_table
from panelworks.sources.parquet import ParquetTable
from panelworks.streaming.participants import ParticipantState
from tests import messy_data
from tests.compare import assert_tables_equal, run_sql

pytestmark = pytest.mark.usefixtures("spark")


def test_list_describes_every_job(capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )


def test_run_writes_result_and_show_prints_it(messy_dir, tmp_path, capsys):
    assert (
        main(["run", "recent_runs", "--data", messy_dir, "--output", str(tmp_path)])
        == 0
    )
    assert main(["show", f"{tmp_path}/result"]) == 0
    assert "recency" in capsys.readouterr().out


def test_sql_prints_query_result(messy_dir, capsys):
    assert main(["sql", "--data", messy_dir, "SELECT count(*) FROM run_log"]) == 0
    assert "600" in capsys.readouterr().out


def test_import_exits_with_1_when_the_pull_is_rejected(
    spark, messy_dir, tmp_path, capsys
):
    command = ["import", "--responses", f"{messy_dir}/api_responses.parquet"]
    command += [
        "--target",
        f"{tmp_path}/participants",
        "--ledger",
        f"{tmp_path}/ledger",
    ]
    assert main(command) == 0
    assert main([*command, "--date", "2024-03-07"]) == 1
    assert "HTTP 503" in capsys.readouterr().err
    assert ParquetTable(spark, tmp_path / "participants").read().count() == 24


@pytest.mark.parametrize("decision", EXIT_CODES)
def test_gate_exit_code_matches_decision(messy_dir, decision):
    query = f"""SELECT d.* FROM ({gates_sql.RUN_DECISIONS}) d JOIN gate_requests USING (request_id)
                  WHERE decision = '{decision}' AND include_weekend = 1 AND year(d.ref_date) = 2024
                  ORDER BY request_id"""
    request = run_sql(query, messy_dir).to_pylist()[0]
    request_args = [
        "--task",
        str(request["gate_id"]),
        "--date",
        str(request["ref_date"]),
        "--skip-weekends",
    ]
    assert main(["gate", "--data", messy_dir, *request_args]) == EXIT_CODES[decision]


def test_import_unblocks_downstream_task(messy_dir, tmp_path, capsys):
    data_dir = messy_data.write(
        tmp_path, {"gate_rules": [(125, "after the import", 124, [1])]}
    )
    ledger_args = ["--ledger", f"{tmp_path}/ledger"]
    gate_command = [
        "gate",
        "--data",
        data_dir,
        "--task",
        "125",
        "--date",
        "9999-01-01",
        "--mode",
        "as_of",
        *ledger_args,
    ]
    assert main(gate_command) == EXIT_CODES["wait"]
    reason = "LogTask 'after the import' : 124 logStatus -1 does not match with allowed status: [1]!"
    assert capsys.readouterr().out == f"wait\n{reason}\n"
    main(
        [
            "import",
            "--responses",
            f"{messy_dir}/api_responses.parquet",
            "--target",
            f"{tmp_path}/panel",
            *ledger_args,
        ]
    )
    assert main(gate_command) == EXIT_CODES["run"]


def test_stream_once_processes_available_files(spark, messy_dir, tmp_path):
    read_table(spark, messy_dir, "participant_records").repartition(2).write.parquet(
        f"{tmp_path}/in"
    )
    path_args = ["--source", f"{tmp_path}/in", "--output", f"{tmp_path}/out"]
    assert (
        main(
            ["stream", "participant_state", *path_args, "--batch-bytes", "1", "--once"]
        )
        == 0
    )
    result_df = ParticipantState(spark, tmp_path / "out").result()
    assert_tables_equal(
        result_df.toArrow(), run_sql(streams_sql.STREAM_PARTICIPANT_STATE, messy_dir)
    )


def test_import_forwards_request_options(monkeypatch, tmp_path):
    calls = []
    monkeypatch.setattr(
        "panelworks.cli.import_from_api", lambda *args: calls.append(args)
    )
    # Dummy credentials for this test.
    monkeypatch.setenv("PANELWORKS_API_KEY", "key")
    monkeypatch.setenv("PANELWORKS_API_SECRET", "secret")
    command = [
        "import",
        "--url",
        "https://panel.example",
        "--target",
        f"{tmp_path}/t",
        "--ledger",
        f"{tmp_path}/l",
    ]
    assert (
        main([*command, "--per-page", "50", "--page-parameter", "p", "--pages", "7"])
        == 0
    )
    [(service, *_, pagination)] = calls
    assert service.endpoint.parameters == {
        "date_from": "2023-03-31",
        "per_page": "50",
        "include": "devices",
    }
    assert (service.endpoint.page_parameter, pagination.count, pagination.single) == (
        "p",
        7,
        False,
    )


def test_date_ledger_partitions_by_date_and_expirable_lists_old_versions(
    spark, messy_dir, tmp_path, capsys
):
    assert main(["date-ledger", "--data", messy_dir, "--to", str(tmp_path)]) == 0
    assert len(list(tmp_path.glob("run_log.parquet/started_on=*"))) == 6
    for _ in range(2):
        main(["run", "recent_runs", "--data", str(tmp_path), "--output", str(tmp_path)])
    assert main(["expirable", f"{tmp_path}/result", "--keep", "1"]) == 0
    assert [line.split("/")[-2] for line in capsys.readouterr().out.splitlines()] == [
        "data",
        "versions",
    ]
