"""Check that sketch estimates match the exact results within their documented error bounds."""

from math import ceil, floor

import pytest

from panelworks.operators.sketches import find_frequent_errors
from panelworks.plans import panel, panel_sql, reliability, reliability_sql
from tests.compare import rows, run_sql


@pytest.fixture(params=["sample", "messy", "empty"])
def data_dir(request, data_root, messy_dir, empty_dir):
    return {"sample": f"{data_root}/sf0.1", "messy": messy_dir, "empty": empty_dir}[
        request.param
    ]


def run_exact_query(sql, data_dir):
    return sorted(tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist())


def test_approx_reach_is_within_five_percent(spark, data_dir):
    estimates = rows(panel.approx_panel_reach(spark, data_dir))
    exact_rows = run_exact_query(panel_sql.EXACT_PANEL_REACH, data_dir)
    for estimate, (day, zone, reach, loads) in zip(estimates, exact_rows, strict=True):
        assert estimate == (day, zone, pytest.approx(reach, rel=0.05, abs=2), loads)


def test_approx_quantile_rank_error_is_within_one_percent(spark, data_dir):
    estimates = rows(reliability.approx_duration_quantiles(spark, data_dir))
    exact_rows = run_exact_query(reliability_sql.SORTED_DURATIONS, data_dir)
    for estimate, (team, day, durations) in zip(estimates, exact_rows, strict=True):
        count = len(durations)
        assert estimate[:3] == (team, day, count)
        for quantile, value in zip((0.5, 0.95, 0.99), estimate[3:], strict=True):
            min_rank = max(floor((quantile - 0.01) * count), 1)
            max_rank = min(ceil((quantile + 0.01) * count), count)
            assert durations[min_rank - 1] <= value <= durations[max_rank - 1]


def test_finds_error_at_frequency_threshold_when_cardinality_exceeds_sketch_size(spark):
    failures_df = spark.range(300_000).selectExpr(
        "2 AS status",
        "CASE WHEN id % 1000 = 0 THEN '' WHEN id % 3 = 0 THEN 'common' ELSE string(id) END AS message",
    )
    assert rows(find_frequent_errors(failures_df)) == [("", 300), ("common", 99_900)]
