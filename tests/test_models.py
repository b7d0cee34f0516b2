"""Check that the models beat a constant baseline on held-out data and have no target leakage."""

import math
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from panelworks.models import dropout, run_duration, run_failure
from panelworks.models.common import ModelStore
from panelworks.models.error_families import error_families
from panelworks.operators.durations import get_successful_runs
from panelworks.plans import models
from panelworks.schemas import GATE_RULES, HOLIDAYS, RUN_EVENTS, RUN_LOG, SNAPSHOT
from panelworks.sources.datasets import read_table, read_tables
from panelworks.statuses import ERROR_PREFIX
from tests.compare import frame, rows


@pytest.fixture
def store(spark, tmp_path):
    return ModelStore(spark, tmp_path)


def read_recorded_metrics(store):
    return dict(rows(store.metrics.read(), "metric", "value"))


def test_failure_model_beats_training_rate_baseline(spark, data_root, store):
    data_dir = f"{data_root}/sf0.01"
    scores = models.run_failure_model(spark, data_dir, store.folder).toPandas()
    runs = read_table(spark, data_dir, "run_log").toPandas()
    first_test_day = runs.started_at.max().normalize() - timedelta(
        run_failure.TEST_DAYS - 1
    )
    runs = runs[runs.status.isin([1, 2, 3])]
    base_rate = (runs[runs.started_at < first_test_day].status == 2).mean()
    model_error, baseline_error = (
        ((pred - scores.failed) ** 2).mean() for pred in (scores.p_fail, base_rate)
    )

    assert sorted(scores.log_id) == sorted(
        runs[runs.started_at >= first_test_day].log_id
    )
    assert scores.p_fail.between(0, 1).all()
    assert model_error <= 0.85 * baseline_error
    expected = {
        "test_runs": len(scores),
        "model_error": model_error,
        "constant_error": baseline_error,
    }
    assert read_recorded_metrics(store) == pytest.approx(expected)
    assert PipelineModel.load(store.metrics.read().first().model_path).stages


def test_failure_features_do_not_leak_current_or_future_statuses(spark, messy_dir):
    run_log_df, rules_df, holidays_df = read_tables(
        spark, messy_dir, "run_log", "gate_rules", "holidays"
    )
    cutoff = "TIMESTAMP_NTZ '2024-03-10 01:00:00'"
    flipped_df = run_log_df.withColumn(
        "status",
        F.expr(f"if(started_at >= {cutoff} AND status IN (1, 2), 3 - status, status)"),
    )
    original_df, changed_df = (
        run_failure.build_failure_examples(ledger_df, rules_df, holidays_df).join(
            run_log_df.where(f"started_at <= {cutoff}"), "log_id", "left_semi"
        )
        for ledger_df in (run_log_df, flipped_df)
    )
    assert run_log_df.where(f"started_at = {cutoff} AND status IN (1, 2)").count() > 1
    assert rows(original_df.drop("failed")) == rows(changed_df.drop("failed"))


def test_duration_model_beats_training_median_baseline(spark, data_root, store):
    data_dir = f"{data_root}/sf0.01"
    scores = models.run_duration_model(spark, data_dir, store.folder).toPandas()
    runs = (
        get_successful_runs(read_table(spark, data_dir, "run_events"))
        .where("micros > 0")
        .toPandas()
    )
    test_mask = runs.started_at >= runs.started_at.max().normalize() - timedelta(
        run_duration.TEST_DAYS - 1
    )
    predictions = (scores.predicted_seconds, runs[~test_mask].micros.median() / 1e6)
    model_error, baseline_error = (
        np.log(pred / scores.actual_seconds).abs().mean() for pred in predictions
    )

    assert sorted(scores.log_id) == sorted(runs[test_mask].log_id)
    assert model_error <= 0.6 * baseline_error
    expected = {
        "test_runs": len(scores),
        "model_error": model_error,
        "constant_error": baseline_error,
    }
    assert read_recorded_metrics(store) == pytest.approx(expected, rel=0.01)


def test_unseen_task_falls_back_to_baseline_duration(spark, store):
    def make_completed_run(log_id, task_id, day, seconds):
        return (
            log_id,
            1,
            task_id,
            datetime(2024, 3, day),
            datetime(2024, 3, day) + timedelta(seconds=seconds),
            1,
        )

    events_df = frame(
        spark,
        RUN_EVENTS,
        make_completed_run("old", 1, 1, 100),
        make_completed_run("a", 2, 9, 1),
        make_completed_run("b", 2, 9, 9000),
    )
    assert (
        rows(run_duration.backtest(events_df, store), "predicted_seconds")
        == [(pytest.approx(100),)] * 2
    )


def test_dropout_model_meets_auc_threshold(spark, data_root, store):
    scores = models.participant_dropout_model(
        spark, f"{data_root}/sf0.1", store.folder
    ).toPandas()
    dropped_scores = scores.p_drop[scores.dropped].to_numpy()
    retained_scores = scores.p_drop[~scores.dropped].to_numpy()
    auc = (np.sign(dropped_scores[:, None] - retained_scores).mean() + 1) / 2

    assert scores.id.is_unique and scores.p_drop.between(0, 1).all()
    assert auc >= 0.7
    assert read_recorded_metrics(store)["area_under_roc"] == pytest.approx(auc)


def test_dropout_scores_ignore_latest_snapshot(spark, messy_dir, store):
    history_df = read_table(spark, messy_dir, "snapshot_history")
    is_latest = F.col("import_date") == history_df.agg(F.max("import_date")).first()[0]
    filtered_df = history_df.where(~is_latest | (F.col("id") < 10))
    original, changed = (
        rows(dropout.backtest(df, store), "id", "p_drop")
        for df in (history_df, filtered_df)
    )
    assert original and original == changed


def test_dropout_backtest_is_empty_with_only_two_snapshots(spark, messy_dir, store):
    history_df = read_table(spark, messy_dir, "snapshot_history").where(
        "import_date > '2024-02-20'"
    )
    assert rows(dropout.backtest(history_df, store)) == []


@pytest.mark.parametrize(
    "job",
    [
        models.run_failure_model,
        models.run_duration_model,
        models.error_message_clusters,
    ],
)
def test_empty_ledger_returns_no_rows(spark, empty_dir, job):
    assert rows(job(spark, empty_dir)) == []


def test_error_families_cluster_message_variants_and_ignore_shared_stack_traces(spark):
    # These error messages are synthetic test data.
    trace = "\n\tat step_1(loader.py:12)" * 40
    error_groups = [
        [
            "service answered 503",
            "Service answered 429; wait 5 s",
            f"service answered 500 for page 7{trace}",
        ],
        ["disk full on volume 3", f"volume 12: disk is full{trace}"],
        ["连接中断 (3)", "连接已中断"],
        [""],
    ]
    families = [
        [ERROR_PREFIX + text for text in variants] for variants in error_groups
    ] + [[None, "export begun"]]
    messages = [message for family in families for message in [family[0], *family]]
    run_log_df = frame(
        spark,
        RUN_LOG,
        *(
            (str(i), 1, datetime(2024, 3, 1), 2, text)
            for i, text in enumerate(messages)
        ),
    )

    actual = {}
    for row in error_families(run_log_df).collect():
        actual.setdefault((row.family, row.family_runs), set()).add(row.message)
    labels = [
        "service answered #",
        "disk full on volume #",
        "连接中断 (#)",
        "",
        "(no error text)",
    ]
    assert actual == {
        (label, len(family) + 1): set(family) for label, family in zip(labels, families)
    }


def test_failure_features_use_point_in_time_upstream_status_and_are_not_rounded(spark):
    def make_run(log_id, task_id, minute, status):
        return (log_id, task_id, datetime(2024, 3, 4, 9, minute), status)

    run_log_df = frame(
        spark,
        RUN_LOG,
        make_run("up", 1, 0, 1),
        make_run("a", 2, 10, 1),
        make_run("down", 1, 20, 2),
        make_run("b", 2, 30, 1),
    )
    examples_df = run_failure.build_failure_examples(
        run_log_df, frame(spark, GATE_RULES, (2, "r", 1, [1])), frame(spark, HOLIDAYS)
    )
    features = rows(
        examples_df.where("task_id = 2"), "upstream_failed", "task_failure_odds"
    )
    assert features == [
        (0, pytest.approx(math.log(1 / 4))),
        (1, pytest.approx(math.log(1 / 5))),
    ]


def test_dropout_model_learns_from_mass_dropout(spark, tmp_path):
    def make_snapshot(week, ids):
        return [
            (
                date(2024, 1, 1) + timedelta(weeks=week),
                key,
                "restless" if key % 2 else "loyal",
            )
            for key in ids
        ]

    retained_ids = range(0, 100, 2)
    new_ids = range(100, 110)
    weekly_ids = [
        *[range(100)] * 4,
        retained_ids,
        [*retained_ids, *new_ids],
        retained_ids,
    ]
    history_df = frame(
        spark,
        SNAPSHOT,
        *(
            row
            for week, ids in enumerate(weekly_ids)
            for row in make_snapshot(week, ids)
        ),
    )
    scores = dict(
        rows(
            dropout.backtest(history_df, ModelStore(spark, str(tmp_path))),
            "id",
            "p_drop",
        )
    )
    assert scores[101] > 10 * scores[100]
