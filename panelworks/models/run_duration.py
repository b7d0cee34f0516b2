"""Predict a run's duration at start time.

Log duration is modelled as a global baseline plus a weekday effect plus a task effect. The effects
are medians, so they are robust to outliers such as stuck runs. There is one effect per task, so the
model is stored and joined as a table rather than held in memory.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelworks.functions.times import SECOND, day_of
from panelworks.models.common import ModelStore
from panelworks.operators.durations import get_successful_runs
from panelworks.operators.joins import skew_aware_join
from panelworks.schemas import BIGINT, DOUBLE, INT, struct
from panelworks.workspace import materialize, save

TEST_DAYS = 3

_DEFAULT_SECONDS = 60.0
# An effect estimated from n runs is scaled by n / (n + shrinkage), pulling small samples toward zero.
_TASK_SHRINKAGE = 0.15
_WEEKDAY_SHRINKAGE = 10
_MEDIAN_ACCURACY = 200


def _median(value: Column | str) -> Column:
    return F.percentile_approx(value, 0.5, _MEDIAN_ACCURACY)


def _shrunk_median(residual: Column, shrinkage: float) -> Column:
    return _median(residual) * F.count("*") / (F.count("*") + shrinkage)


@dataclass(frozen=True)
class DurationModel:
    """Log-duration model with a ``level`` per weekday in ``weekdays`` and an ``effect`` per task in ``tasks``."""

    weekdays: DataFrame
    tasks: DataFrame

    @classmethod
    def fit(cls, runs: DataFrame) -> "DurationModel":
        """Fit by median polish on runs with ``task_id``, ``started_at`` and positive ``actual_seconds``."""
        log_durations = runs.select(
            "task_id",
            F.weekday("started_at").alias("weekday"),
            F.log("actual_seconds").alias("y"),
        )
        global_median = log_durations.agg(
            F.coalesce(_median("y"), F.log(F.lit(_DEFAULT_SECONDS)))
        ).scalar()
        # Weekday effects can only be estimated from tasks that ran on more than one weekday.
        task_medians = (
            log_durations.groupBy("task_id")
            .agg(_median("y").alias("usual"))
            .filter(F.min("weekday") < F.max("weekday"))
        )
        weekday_effects = (
            skew_aware_join(log_durations, task_medians, "task_id", "inner")
            .groupBy("weekday")
            .agg(
                _shrunk_median(F.col("y") - F.col("usual"), _WEEKDAY_SHRINKAGE).alias(
                    "shift"
                )
            )
        )
        all_weekdays = runs.sparkSession.range(7, numPartitions=1).selectExpr(
            "int(id) AS weekday"
        )
        level = global_median + F.zeroifnull("shift")
        weekdays = materialize(
            all_weekdays.join(weekday_effects, "weekday", "left").select(
                "weekday", level.alias("level")
            )
        )
        tasks = (
            log_durations.join(F.broadcast(weekdays), "weekday")
            .groupBy("task_id")
            .agg(
                _shrunk_median(F.col("y") - F.col("level"), _TASK_SHRINKAGE).alias(
                    "effect"
                )
            )
        )
        return cls(weekdays, tasks)

    def save(self, path: str) -> None:
        self.weekdays.write.parquet(f"{path}/weekdays")
        self.tasks.write.parquet(f"{path}/tasks")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DurationModel":
        return cls(
            spark.read.schema(struct(weekday=INT, level=DOUBLE)).parquet(
                f"{path}/weekdays"
            ),
            spark.read.schema(struct(task_id=BIGINT, effect=DOUBLE)).parquet(
                f"{path}/tasks"
            ),
        )

    def predict(self, runs: DataFrame) -> DataFrame:
        """Add ``predicted_seconds`` from ``task_id`` and ``started_at``. Unseen tasks use the weekday baseline."""
        with_baseline = runs.withColumn("weekday", F.weekday("started_at")).join(
            F.broadcast(self.weekdays), "weekday"
        )
        predicted = F.exp(F.col("level") + F.zeroifnull("effect"))
        return skew_aware_join(with_baseline, self.tasks, "task_id").select(
            *runs.columns, predicted.alias("predicted_seconds")
        )


def backtest(events: DataFrame, store: ModelStore) -> DataFrame:
    """Hold out the last ``TEST_DAYS`` days of successful runs, fit on the rest and score the holdout set.

    Records the mean absolute log ratio for the model and for a baseline that predicts the training median.
    """
    durations = (
        get_successful_runs(events)
        .filter("micros > 0")
        .select(
            "log_id",
            "task_id",
            "started_at",
            (F.col("micros") / SECOND).alias("actual_seconds"),
        )
    )
    path = store.new_path()
    with save(durations, last_day=day_of(F.max("started_at"))) as runs:
        is_holdout = (
            F.datediff(F.lit(runs.metrics["last_day"]), day_of("started_at"))
            < TEST_DAYS
        )
        training = runs.frame.filter(~is_holdout)
        DurationModel.fit(training).save(path)
        (training_median,) = training.agg(
            F.percentile_approx("actual_seconds", 0.5)
        ).first()

        def mean_absolute_log_error(prediction: Column) -> Column:
            return F.avg(F.abs(F.log(prediction / F.col("actual_seconds"))))

        scores = save(
            DurationModel.load(store.spark, path)
            .predict(runs.frame.filter(is_holdout))
            .drop("started_at"),
            model_error=mean_absolute_log_error(F.col("predicted_seconds")),
            constant_error=mean_absolute_log_error(
                F.lit(training_median).cast("double")
            ),
        )
    store.record(path, test_runs=scores.rows, **scores.metrics)
    return scores.frame
