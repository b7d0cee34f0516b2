"""Test column expressions against hand-computed expected values."""

from datetime import datetime

from pyspark.sql import functions as F

from panelworks.functions.text import error_signature, parse_instant, tag_list
from panelworks.functions.times import epoch_micros, floor_div, hour_of
from panelworks.schemas import BIGINT, INT, STRING, TIMESTAMP, struct
from panelworks.statuses import ERROR_PREFIX
from tests.compare import frame, rows


def assert_expected_outputs(spark, column_fn, input_type, cases):
    input_df = frame(spark, struct(place=INT, value=input_type), *enumerate(cases))
    outputs = [
        output
        for _, output in rows(input_df.select("place", column_fn(F.col("value"))))
    ]
    assert dict(zip(cases, outputs, strict=True)) == cases


def test_parse_instant_requires_valid_timestamp_and_utc_offset(spark):
    cases = {
        "2023-06-09T17:05:00Z": datetime(2023, 6, 9, 17, 5),
        "2024-03-10T02:30:00.5+08:00": datetime(2024, 3, 9, 18, 30, 0, 500_000),
        "2024-02-29T23:45:00-00:30": datetime(2024, 3, 1, 0, 15),
        "2023-02-29T10:00:00Z": None,
        "2023-06-09T17:05:60Z": None,
        "2023-06-09T17:05:00+08:60": None,
        "2023-06-09T17:05:00": None,
        " 2023-06-09T17:05:00Z": None,
        None: None,
    }
    assert_expected_outputs(spark, parse_instant, STRING, cases)


def test_tag_list_trims_spaces_and_lowercases_ascii_only(spark):
    cases = {
        " Wave_1,,wave_1 ,b": ["wave_1", "b"],
        "ÉA,\tb": ["Éa", "\tb"],
        " , ": [],
        None: [],
    }
    assert_expected_outputs(spark, tag_list, STRING, cases)


def test_error_signature_normalizes_first_error_line(spark):
    cases = {
        f"{ERROR_PREFIX} No answer from DB12\t after 3.5 s\r\nat line 7": "no answer from db# after #.# s",
        ERROR_PREFIX: "",
        "an error occurred:\nin the wrong case": "(no error text)",
        None: "(no error text)",
    }
    assert_expected_outputs(spark, error_signature, STRING, cases)


def test_timestamp_arithmetic_ignores_dst_and_handles_pre_epoch_values(spark):
    in_dst_gap = datetime(2024, 3, 10, 2, 30)
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 999_999)
    assert_expected_outputs(
        spark,
        epoch_micros,
        TIMESTAMP,
        {in_dst_gap: 1_710_037_800_000_000, before_epoch: -1},
    )
    expected_hours = {
        in_dst_gap: datetime(2024, 3, 10, 2),
        before_epoch: datetime(1969, 12, 31, 23),
    }
    assert_expected_outputs(spark, hour_of, TIMESTAMP, expected_hours)


def test_floor_div_is_exact_beyond_double_precision(spark):
    cases = {dividend: dividend // 1000 for dividend in (0, 999, -1, -1000, 2**63 - 1)}
    assert_expected_outputs(
        spark, lambda dividend: floor_div(dividend, 1000), BIGINT, cases
    )
