"""Predict a run's failure probability at start time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelworks.functions.times import day_of
from panelworks.models.common import (
    ModelStore,
    feature_columns,
    fit_classifier,
    positive_probability,
)
from panelworks.operators.gate_timing import upstream_at_start
from panelworks.operators.joins import skew_aware_join
from panelworks.operators.ledger import last_ledger_day
from panelworks.operators.ordered import highest, with_running_aggregates, total
from panelworks.operators.workdays import holiday_flag, is_weekend
from panelworks.statuses import FAILED, LEDGER_STATUSES
from panelworks.workspace import save

TEST_DAYS = 14
RUN_COLUMNS = ("log_id", "task_id", "day", "failed")

# Smooth each task's failure rate with a prior of one failure in five runs.
_PRIOR_FAILURES = 1
_PRIOR_RUNS = 5


def _summarize_prior_runs(runs: DataFrame) -> DataFrame:
    """Aggregate strictly earlier runs per task and start time. Runs that start together share a summary."""
    counts_by_start = runs.groupBy("task_id", "started_at").agg(
        F.count("*").alias("runs"), F.count_if("failed").alias("failures")
    )
    aggregates = {
        "earlier_runs": total("runs"),
        "earlier_failures": total("failures"),
        "previous_at": highest("started_at"),
        "last_good_at": highest(F.expr("if(failures = 0, started_at, NULL)")),
    }
    return with_running_aggregates(
        counts_by_start, ["task_id"], ["started_at"], before=aggregates
    )


def _find_upstream_issues(
    runs: DataFrame, run_log: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return the task and start time of runs that started with a failed upstream task or an unmet gate."""
    starts = runs.select("task_id", "started_at").distinct()
    upstream_failed = F.col("upstream_status") == FAILED
    rule_unmet = ~F.col("passed")
    return (
        upstream_at_start(starts, run_log, rules)
        .filter(upstream_failed | rule_unmet)
        .groupBy("task_id", "started_at")
        .agg(
            F.bool_or(upstream_failed).alias("upstream_failed"),
            F.bool_or(rule_unmet).alias("gate_unmet"),
        )
    )


def build_failure_examples(
    run_log: DataFrame, rules: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Return ``RUN_COLUMNS`` and the features known before start time for each run with a valid status."""
    runs = run_log.filter(F.col("status").isin(*LEDGER_STATUSES)).withColumns(
        {"day": day_of("started_at"), "failed": F.col("status") == FAILED}
    )
    enriched = skew_aware_join(
        runs, _summarize_prior_runs(runs), ["task_id", "started_at"], "inner"
    )
    enriched = skew_aware_join(
        enriched, _find_upstream_issues(runs, run_log, rules), ["task_id", "started_at"]
    )
    failure_rate = (F.col("earlier_failures") + _PRIOR_FAILURES) / (
        F.col("earlier_runs") + _PRIOR_RUNS
    )
    ran_today = day_of("previous_at") == F.col("day")
    previous_failed = F.expr("previous_at IS DISTINCT FROM last_good_at")
    features = {
        "task_failure_odds": F.log(failure_rate / (1 - failure_rate)),
        "first_run": F.isnull("previous_at"),
        "previous_failed": previous_failed,
        "ran_today": ran_today,
        "failed_today": ran_today & previous_failed,
        "days_failing": F.when(
            previous_failed, F.log1p(F.datediff("day", day_of("last_good_at")))
        ),
        "upstream_failed": F.col("upstream_failed"),
        "gate_unmet": F.col("gate_unmet"),
        "holiday": F.col("is_holiday"),
        "weekend": is_weekend("day"),
        "monday": F.weekday("day") == 0,
    }
    return holiday_flag(enriched, "day", holidays, include_weekend=0).select(
        *RUN_COLUMNS, *feature_columns(features)
    )


def backtest(
    run_log: DataFrame, rules: DataFrame, holidays: DataFrame, store: ModelStore
) -> DataFrame:
    """Hold out the ledger's last ``TEST_DAYS`` days, fit on the rest and predict ``p_fail`` for the holdout set.

    Records the mean squared error for the model and for a baseline that predicts the training failure rate.
    """
    runs = build_failure_examples(run_log, rules, holidays)
    feature_names = runs.drop(*RUN_COLUMNS).columns
    path = store.new_path()
    label = F.col("failed").cast("int")
    split = runs.withColumn(
        "held_out", F.datediff(last_ledger_day(run_log), "day") < TEST_DAYS
    )

    def mean_squared_error(prediction: Column) -> Column:
        return F.avg((prediction - label) ** 2)

    with save(
        split, training_rate=F.avg(F.when(~F.col("held_out"), label))
    ) as examples:
        training = examples.frame.filter("NOT held_out").select(
            *feature_names, label.alias("label")
        )
        predictions = fit_classifier(training, feature_names, path).transform(
            examples.frame.filter("held_out")
        )
        scores = save(
            predictions.select(
                "log_id", "task_id", "failed", positive_probability().alias("p_fail")
            ),
            model_error=mean_squared_error(F.col("p_fail")),
            constant_error=mean_squared_error(
                F.lit(examples.metrics["training_rate"]).cast("double")
            ),
        )
    store.record(path, test_runs=scores.rows, **scores.metrics)
    return scores.frame
