"""Skew tests: a key with a third of all rows must be distributed across tasks and still give exact results."""

from datetime import timedelta
from itertools import combinations, product
from statistics import median_high, median_low

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from panelworks.operators import history
from panelworks.operators.gate_opening import gate_open_times
from panelworks.operators.gate_timing import gate_violations
from panelworks.operators.joins import skew_aware_join
from panelworks.operators.latest import greatest_per_key
from panelworks.operators.medians import compute_median_bounds
from panelworks.operators.ordered import (
    MIN_SLICE_ROWS_SETTING,
    SlicingInputs,
    highest,
    min_aggregate,
    with_running_aggregates,
    total,
)
from panelworks.plans.gates_sql import GATE_OPEN_TIMES, GATE_VIOLATIONS
from panelworks.schemas import BIGINT, INT, SNAPSHOT, struct
from panelworks.sources.datasets import read_tables
from tests import messy_data
from tests.compare import assert_tables_equal, frame, rows, run_sql

NUM_ROWS = 90_000

keyed_values = st.lists(
    st.tuples(st.sampled_from([0, 0, 0, 1, 2]), st.none() | st.integers(-5, 5)),
    min_size=40,
)
few_examples = hypothesis_settings(
    max_examples=4, deadline=None, derandomize=True, database=None
)


def create_skewed_df(spark):
    return spark.range(NUM_ROWS, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id", "xxhash64(id) AS noise"
    )


def largest_task_share(df):
    partition_ids = df.withColumn("task", F.spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


def test_skew_aware_join_distributes_hot_key_when_joining_an_aggregate(spark, settings):
    settings(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    counts_df = create_skewed_df(spark).groupBy("key").count()
    assert (
        largest_task_share(create_skewed_df(spark).join(counts_df, "key", "left"))
        > 1 / 3
    )
    assert (
        largest_task_share(skew_aware_join(create_skewed_df(spark), counts_df, "key"))
        < 0.1
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_aware_join_matches_standard_join_across_key_types(spark, how):
    left = frame(spark, struct(key=INT, a=INT), (1, 10), (1, 11), (2, 12), (None, 13))
    right = frame(spark, struct(key=BIGINT, b=INT), (1, 20), (3, 21), (None, 22))
    assert rows(skew_aware_join(left, right, "key", how)) == rows(
        left.join(right, "key", how)
    )


def test_running_aggregates_distribute_hot_key_and_match_window_function(
    spark, settings
):
    settings(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    result_df = with_running_aggregates(
        create_skewed_df(spark), ["key"], ["noise"], before={"earlier": total(F.lit(1))}
    )
    assert largest_task_share(result_df) < 0.15

    rank = F.row_number().over(Window.partitionBy("key").orderBy("noise"))
    assert (
        result_df.withColumn("rank", rank).filter("earlier = rank - 1").count()
        == NUM_ROWS
    )


def test_running_aggregates_handle_groups_below_min_slice_size(spark, settings):
    settings({MIN_SLICE_ROWS_SETTING: "1000"})
    df = spark.range(3).withColumn("key", F.lit(0))
    result_df = with_running_aggregates(
        df,
        ["key"],
        ["id"],
        before={"sum": total("id")},
        after={"next": min_aggregate("id")},
    )
    assert rows(result_df, "id", "sum", "next") == [(0, 0, 1), (1, 0, 2), (2, 1, None)]


def test_slicing_inputs_propagate_aggregates_across_all_null_slices(spark):
    df = spark.range(400).selectExpr(
        "id % 2 AS key", "id", "if(id BETWEEN 200 AND 203, id, NULL) AS value"
    )
    aggregates = {
        "before": {"sum": total("value")},
        "after": {"next": min_aggregate("value")},
    }
    slicing_inputs = SlicingInputs(
        lambda fraction: df.sample(fraction, seed=0), df.dropna()
    )
    result_df = with_running_aggregates(
        df, ["key"], ["id"], preview=slicing_inputs, **aggregates
    )
    assert rows(result_df) == rows(
        with_running_aggregates(df, ["key"], ["id"], **aggregates)
    )


def test_violations_distribute_skewed_day_without_materializing_timeline(
    spark, tmp_path, settings, saved_sizes
):
    settings(
        {
            MIN_SLICE_ROWS_SETTING: "200",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    start = messy_data.START
    runs = [(f"waiting {n}", 2, start + timedelta(seconds=n), 1) for n in range(6000)]
    runs += [
        (f"awaited {n}", 1, start + timedelta(seconds=1500 * n), n) for n in (1, 2, 3)
    ]
    data_dir = messy_data.write(
        tmp_path, {"run_log": runs, "gate_rules": [(2, "after 1", 1, [1])]}
    )

    violations_df = gate_violations(
        *read_tables(spark, data_dir, "run_log", "gate_rules")
    )
    assert_tables_equal(violations_df.toArrow(), run_sql(GATE_VIOLATIONS, data_dir))
    assert largest_task_share(violations_df) < 0.3
    assert max(saved_sizes) < len(runs) / 10


@pytest.mark.parametrize("slice_rows", ["1", "1000"])
def test_violations_preserve_duplicates_and_do_not_match_null_keys(
    spark, tmp_path, settings, slice_rows
):
    settings({MIN_SLICE_ROWS_SETTING: slice_rows})
    early = messy_data.START
    late = messy_data.START + timedelta(hours=1)
    runs = [
        *[("up", 1, early, 2), ("down", 2, late, 1)] * 2,
        ("undated", 2, None, 1),
        ("nobody's", None, early, 1),
    ]
    rules = [
        *[(2, "after 1", 1, [1])] * 2,
        (1, "itself", 1, []),
        (None, "no gate", 1, [1]),
    ]
    data_dir = messy_data.write(tmp_path, {"run_log": runs, "gate_rules": rules})
    assert rows(
        gate_violations(*read_tables(spark, data_dir, "run_log", "gate_rules"))
    ) == [
        *[("down", "after 1", 2, 1, "up", 2)] * 4,
        *[("undated", "after 1", 2, 1, None, -1)] * 2,
        *[("up", "itself", 1, 1, None, -1)] * 2,
    ]


def test_gate_open_times_match_sql_when_gates_share_multiple_hot_tasks(spark, tmp_path):
    tables = messy_data.generate_tables(seed=2)
    allowed_statuses = [[1], [-1, 1, 3], [-1, 2]]
    tables["gate_rules"] = [
        (gate, f"after {task}", task, allowed_statuses[gate // 3**position % 3])
        for gate in range(54)
        for position, task in enumerate(
            [messy_data.SKEWED_TASK_ID, 4, 5, 6 + gate % 5][: 3 + gate % 4 // 3]
        )
    ]
    days = [(messy_data.START + timedelta(offset)).date() for offset in range(6)]
    tables["gate_requests"] = [
        (i, gate, day, 0) for i, (gate, day) in enumerate(product(range(54), days))
    ]
    data_dir = messy_data.write(tmp_path, tables)

    open_times_df = gate_open_times(
        *read_tables(spark, data_dir, "gate_requests", "gate_rules", "run_log"),
        busy_runs=0,
    )
    assert_tables_equal(open_times_df.toArrow(), run_sql(GATE_OPEN_TIMES, data_dir))


def test_gates_on_distinct_hot_task_pairs_scale_with_status_changes_not_runs(
    spark, tmp_path, saved_sizes
):
    pairs = list(combinations(range(12), 2))
    start = messy_data.START
    runs = [
        (f"{task} {n}", task, start + timedelta(seconds=task + n), 1)
        for task, n in product(range(12), range(300))
    ]
    tables = {
        "run_log": runs,
        "gate_rules": [
            (gate, f"after {task}", task, [1])
            for gate, pair in enumerate(pairs)
            for task in pair
        ],
        "gate_requests": [(gate, gate, start.date(), 0) for gate in range(len(pairs))],
    }
    data_dir = messy_data.write(tmp_path, tables)
    open_times_df = gate_open_times(
        *read_tables(spark, data_dir, "gate_requests", "gate_rules", "run_log")
    )
    assert rows(open_times_df, "opened_at") == sorted(
        (start + timedelta(seconds=max(pair)),) for pair in pairs
    )
    assert [size for size in saved_sizes if size > 4 * len(pairs)] == [len(runs)]


def test_skewed_participant_is_pre_aggregated_across_partitions(
    spark, settings, monkeypatch
):
    settings(
        {
            MIN_SLICE_ROWS_SETTING: "1000",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    shares = []

    def greatest_per_key_spy(df, *args):
        shares.append(
            max(
                row["count"]
                for row in df.groupBy(F.spark_partition_id()).count().collect()
            )
            / NUM_ROWS
        )
        return greatest_per_key(df, *args)

    monkeypatch.setattr(history, "greatest_per_key", greatest_per_key_spy)
    snapshot_df = create_skewed_df(spark).selectExpr(
        "DATE '2024-03-04' AS import_date", "key AS id", "lpad(id, 5, '0') AS tags"
    )
    versions = rows(
        history.participant_versions(snapshot_df.to(SNAPSHOT)), "id", "tags"
    )
    assert len(versions) == 2 * NUM_ROWS // 3 + 1 and versions[0] == (
        0,
        str(NUM_ROWS - 3),
    )
    assert max(shares) < 0.15


@pytest.mark.parametrize("slice_rows", ["1", "4", "1000"])
def test_participant_versions_are_independent_of_skew_threshold(
    spark, settings, slice_rows
):
    settings({MIN_SLICE_ROWS_SETTING: slice_rows})
    days = [(messy_data.START + timedelta(week * 7)).date() for week in range(5)]
    hot_key_rows = [
        (days[0], 1, "a"),
        (days[0], 1, "a"),
        (days[0], 1),
        (days[1], 1, "a"),
        (days[3], 1, "a"),
        (days[4], 1),
    ]
    edge_case_rows = [
        (days[2], None, "no id"),
        (None, 1, "no load"),
        (days[0], 2),
        (days[1], 2),
        (days[3], 3, ""),
    ]
    versions_df = history.participant_versions(
        frame(spark, SNAPSHOT, *hot_key_rows, *edge_case_rows)
    )
    assert rows(versions_df, "id", "version_no", "valid_from", "valid_to", "tags") == [
        (1, 1, days[0], days[2], "a"),
        (1, 2, days[3], days[4], "a"),
        (1, 3, days[4], None, None),
        (2, 1, days[0], days[2], None),
        (3, 1, days[3], days[4], ""),
    ]


@few_examples
@given(keyed_values)
def test_running_aggregates_match_python_reference(spark, pairs):
    records = [(key, position, value) for position, (key, value) in enumerate(pairs)]
    result_df = with_running_aggregates(
        frame(spark, struct(key=BIGINT, place=BIGINT, value=BIGINT), *records),
        ["key"],
        ["place"],
        before={"sum_before": total("value"), "max_before": highest("value")},
        after={"min_after": min_aggregate("value")},
    )

    def compute_expected_row(key, position, value):
        before = [
            v for k, p, v in records if k == key and p < position and v is not None
        ]
        after = [
            v for k, p, v in records if k == key and p > position and v is not None
        ]
        return (
            key,
            position,
            value,
            sum(before),
            max(before, default=None),
            min(after, default=None),
        )

    assert rows(result_df) == sorted(
        compute_expected_row(*record) for record in records
    )


@few_examples
@given(keyed_values)
def test_median_bounds_match_exact_low_and_high_medians(spark, pairs):
    groups = {
        key: [v for k, v in pairs if k == key and v is not None] for key in (0, 1, 2)
    }
    expected = [
        (key, len(values), median_low(values), median_high(values))
        for key, values in groups.items()
        if values
    ]
    assert (
        rows(
            compute_median_bounds(
                frame(spark, struct(key=BIGINT, value=BIGINT), *pairs), ["key"], "value"
            )
        )
        == expected
    )
