"""Tests for API response parsing. The malformed bodies are synthetic."""

import json
from datetime import date

import pytest

from panelworks.operators.api_audit import classify_responses, detect_schema_drift
from panelworks.operators.snapshots import LOGIN_URL_PARAMETER
from panelworks.plans import api
from panelworks.sources.datasets import read_table
from panelworks.sources.landing import (
    LANDED_RESPONSE_SCHEMA,
    land_responses,
    read_body_files,
    read_landed_responses,
)
from panelworks.sources.parquet import ParquetTable
from tests import messy_data
from tests.compare import frame, rows

DAY = date(2024, 3, 20)


def responses(spark, *bodies):
    return frame(
        spark,
        LANDED_RESPONSE_SCHEMA,
        *((i, DAY, i, 200, body) for i, body in enumerate(bodies)),
    )


def test_accepts_only_a_single_complete_json_object(spark):
    expected = {
        ' {"participants": []}\n': "ok",
        '{"p\\u0061rticipants": []}': "ok",
        '{"participants": 1, "participants": []}': "ok",
        '{"participants": [], "_seal": "x", "_misfit": "x"}': "ok",
        '{"participants": [], "participants": null}': "no_list",
        '{"data": {"participants": []}}': "no_list",
        '{"participants": "[]"}': "no_list",
        '{"participants": [],}': "bad_json",
        '{"participants": [], "x": NaN}': "bad_json",
        '{"participants": [], "x": 01}': "bad_json",
        '{"participants": [], "x": "a\nb"}': "bad_json",
        '{"participants": []}, {}': "bad_json",
        '{"participants": []}]}': "bad_json",
        '{}], "parts": [{}, {"participants": []}': "bad_json",
        '""': "bad_json",
    }
    classified = rows(
        classify_responses(responses(spark, *expected)), "response_id", "verdict"
    )
    assert dict(zip(expected, (verdict for _, verdict in classified))) == expected


def test_json_exceeding_spark_nesting_limit_raises(spark):
    nested_df = responses(
        spark, f'{{"participants": [{{"tags": {"[" * 1500}{"]" * 1500}}}]}}'
    )
    with pytest.raises(Exception, match="well-formed, but nested"):
        rows(classify_responses(nested_df))


def test_schema_drift_uses_last_value_of_duplicate_key(spark):
    drift_df = detect_schema_drift(
        responses(spark, '{"participants": [{"a": 1, "a": {"b": 1, "b": 2}}, {}, 5]}')
    )
    assert rows(drift_df, "field", "json_type", "records", "share") == [
        ("a", "object", 1, 0.5)
    ]


@pytest.mark.parametrize(("good", "bad"), [(2, 2), (1, 0), (0, 1), (0, 0)])
def test_landed_responses_preserve_duplicates_and_nulls_even_with_empty_partitions(
    spark, tmp_path, good, bad
):
    valid = [
        (1, 200, '{"participants": [{"id": 7}, null]}'),
        (2, 200, '{"participants": []}'),
    ] * good
    invalid = [(None, None, "{}"), (3, 200, None)] * bad
    response_rows = [
        (key, DAY, 1, None, None, None, None, status, body)
        for key, status, body in valid + invalid
    ]
    records_df = api.response_file_records(
        spark, messy_data.write(tmp_path, {"api_responses": response_rows}), tmp_path
    )
    assert (
        rows(records_df, "response_id", "item_no", "id")
        == [(1, 1, 7)] * good + [(1, 2, None)] * good
    )
    assert rows(ParquetTable(spark, tmp_path / "quarantine").read()) == [
        *[(None, DAY, 1, None, "http_error", "{}")] * bad,
        *[(3, DAY, 1, 200, "bad_json", None)] * bad,
    ]


def test_landed_bodies_round_trip_unchanged(spark, tmp_path):
    responses_df = responses(spark, "", " a\r\n\x00b\\n\u2028 ", '{"cut": "家')
    land_responses(responses_df, str(tmp_path))
    assert rows(
        read_landed_responses(spark, str(tmp_path)), *responses_df.columns
    ) == rows(responses_df)


def test_multiline_body_file_is_read_as_single_row(spark, tmp_path):
    (tmp_path / f"pull_date={DAY}").mkdir()
    (tmp_path / f"pull_date={DAY}" / "12.json").write_text("{\n}\n")
    assert rows(read_body_files(spark, str(tmp_path)).drop("response_id")) == [
        (DAY, 12, 200, "{\n}\n")
    ]
