"""Streaming jobs for completed runs: live gate verdicts and failure bursts.

Both first aggregate the stream to a bounded number of rows per task and day. Their tables are partitioned
by day, and each batch reads and writes only the affected partitions, regardless of history size.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelworks.functions.times import day_of, epoch_micros, floor_div
from panelworks.operators.gates import (
    GATE_DAY_KEYS,
    is_status_allowed,
    filter_valid_gates,
    validate_rules,
)
from panelworks.operators.joins import skew_aware_join
from panelworks.operators.ledger import last_run_per_day
from panelworks.sources.parquet import ParquetTable, collect_epoch_days, epoch_day
from panelworks.statuses import FAILED
from panelworks.streaming.base import StreamJob
from panelworks.streaming.changelog import CounterTable, UpsertTable
from panelworks.workspace import save

# Bursts are partitioned by end date. Those spanning more than two calendar days go to this
# sentinel partition instead, which every batch reads.
_LONG_BURST_PARTITION = date.max


class GateVerdicts(StreamJob):
    """Maintains the same-day verdict of every valid gate for each day on which an upstream task ran."""

    def __init__(self, spark: SparkSession, folder: str, rules_df: DataFrame):
        super().__init__(spark, folder)
        self.rules = rules_df
        self.valid_rules = ParquetTable(spark, f"{folder}/valid_rules")
        self.rule_errors = ParquetTable(spark, f"{folder}/rule_errors")
        self.statuses = UpsertTable(
            spark, f"{folder}/statuses", ["task_id", "ref_date"], day=F.col("ref_date")
        )
        self.verdicts = UpsertTable(
            spark, f"{folder}/verdicts", GATE_DAY_KEYS, day=F.col("ref_date")
        )

    def prepare(self) -> None:
        self.rule_errors.replace(validate_rules(self.rules).filter("error IS NOT NULL"))
        self.valid_rules.replace(filter_valid_gates(self.rules, self.rules))

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return last_run_per_day(stream_df).drop("log_id")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with save(batch_df, days=collect_epoch_days(F.col("ref_date"))) as updates:
            self.statuses.write(updates.frame, batch_id)
            statuses_df = self.statuses.read(days=updates.metrics["days"])
            rules_df = self.valid_rules.read()
            affected_gates_df = (
                skew_aware_join(updates.frame, rules_df, "task_id", "inner")
                .select(*GATE_DAY_KEYS)
                .distinct()
            )
            checks_df = skew_aware_join(
                skew_aware_join(affected_gates_df, rules_df, "gate_id", "inner"),
                statuses_df,
                ["task_id", "ref_date"],
            )
            verdicts_df = checks_df.groupBy(*GATE_DAY_KEYS).agg(
                F.count_if(~is_status_allowed("status")).alias("failed_rules")
            )
            self.verdicts.write(
                verdicts_df.withColumn("passed", F.col("failed_rules") == 0), batch_id
            )

    def result(self) -> DataFrame:
        return self.verdicts.read()


class FailureBursts(StreamJob):
    """Sessionizes each task's failures into one row per burst, with consecutive failures at most ``gap`` apart.

    The table, which also stores isolated failures, is the job's only state. Each batch merges its failures
    with adjacent bursts, then retracts the old bursts and inserts the merged ones in a single write.
    """

    def __init__(
        self, spark: SparkSession, folder: str, gap: timedelta = timedelta(minutes=30)
    ):
        super().__init__(spark, folder)
        self.gap = gap
        is_long = F.datediff(day_of("last_at"), day_of("first_at")) > 1
        partition_day = F.when(is_long, F.lit(_LONG_BURST_PARTITION)).otherwise(
            day_of("last_at")
        )
        self.bursts = CounterTable(
            spark,
            f"{folder}/bursts",
            ["task_id", "first_at", "last_at"],
            day=partition_day,
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(F.col("status") == FAILED).select(
            "task_id",
            floor_div(
                epoch_micros("started_at"), self.gap // timedelta(microseconds=1)
            ).alias("slot"),
            F.col("started_at").alias("first_at"),
            F.col("started_at").alias("last_at"),
            F.lit(1).alias("failures"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Failures in one time slot always share a burst, so pre-aggregating leaves few rows to sort even in a retry storm.
        with save(
            _aggregate_bursts(batch_df, "slot"),
            days=collect_epoch_days(day_of("first_at")),
        ) as slots:
            existing_df = self._bursts_near(slots.frame, slots.metrics["days"])
            preceding_window = (
                Window.partitionBy("task_id")
                .orderBy("first_at")
                .rowsBetween(Window.unboundedPreceding, -1)
            )
            is_new_burst = F.col("first_at") - F.max("last_at").over(
                preceding_window
            ) > F.lit(self.gap)
            burst_id = F.count_if(is_new_burst).over(
                Window.partitionBy("task_id").orderBy("first_at")
            )
            merged_df = _aggregate_bursts(
                slots.frame.unionByName(existing_df).withColumn("burst", burst_id),
                "burst",
            )
            retractions_df = existing_df.withColumn("failures", -F.col("failures"))
            self.bursts.write(
                self.bursts.resolve(merged_df.unionByName(retractions_df)), batch_id
            )

    def result(self) -> DataFrame:
        return self.bursts.read().filter("failures > 1")

    def _bursts_near(self, slots_df: DataFrame, days: list[int]) -> DataFrame:
        if not self.bursts.log.current().number:
            return slots_df.limit(0)
        # An adjacent burst ends after (slot start - gap) and begins before (slot start + 2 * gap).
        day_offsets = range(-self.gap.days - 1, (2 * self.gap).days + 3)
        candidate_days = {day + offset for day in days for offset in day_offsets} | {
            epoch_day(_LONG_BURST_PARTITION)
        }
        tasks_df = slots_df.select("task_id").distinct()
        return self.bursts.read(
            candidate_days,
            lambda bursts_df: bursts_df.join(tasks_df, "task_id", "left_semi"),
        )


def _aggregate_bursts(failures_df: DataFrame, group_column: str) -> DataFrame:
    bursts_df = failures_df.groupBy("task_id", group_column).agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("failures").alias("failures"),
    )
    return bursts_df.drop(group_column)
