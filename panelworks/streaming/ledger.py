"""Streaming jobs for ledger events: current run state, hourly outcome counts and overdue run alerts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelworks.functions.times import hour_of
from panelworks.operators.journal import CLOSING_SEQ, OPENING_SEQ, get_latest_run_events
from panelworks.operators.reports import with_team
from panelworks.schemas import BIGINT, RUN_LOG, STRING, TIMESTAMP, struct
from panelworks.sources.parquet import ParquetTable
from panelworks.statuses import FAILED, SUCCESS
from panelworks.streaming.base import StreamJob
from panelworks.streaming.changelog import ChangelogTable, CounterTable, UpsertTable

_ALERT_SCHEMA = struct(
    log_id=STRING, task_id=BIGINT, opened_at=TIMESTAMP, closed_at=TIMESTAMP
)


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row of ``stream_df`` once, in the micro-batch where it first appears.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task, whereas an aggregation combines them
    map-side. In a stream, ``current_timestamp`` is the batch timestamp and stays the same on replay.
    """
    grouped = stream_df.withColumn("_batch_time", F.current_timestamp()).groupBy(
        *stream_df.columns
    )
    return (
        grouped.agg((F.min("_batch_time") == F.max("_batch_time")).alias("_new"))
        .filter("_new")
        .drop("_new")
    )


class _RunStateTable(ChangelogTable):
    def resolve(self, changes_df: DataFrame) -> DataFrame:
        return get_latest_run_events(changes_df, event_count=F.sum("event_count"))


class LedgerState(StreamJob):
    """Maintains each run's latest event by ``seq`` and its distinct event count."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.runs = _RunStateTable(spark, f"{folder}/runs", ["log_id"])

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_stream(stream_df.select(*RUN_LOG.names, "seq"))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.runs.write(
            get_latest_run_events(batch_df, event_count=F.count("*")), batch_id
        )

    def result(self) -> DataFrame:
        return self.runs.read()


class HourlyOutcomes(StreamJob):
    """Counts opened and closed runs per team and hour, ignoring duplicate events.

    Streaming joins can't split skewed keys, so each batch is aggregated by task before joining the task list.
    """

    def __init__(self, spark: SparkSession, folder: str, tasks_df: DataFrame):
        super().__init__(spark, folder)
        self.tasks = tasks_df
        self.counts = CounterTable(spark, f"{folder}/counts", ["team", "hour_start"])

    def changes(self, stream_df: DataFrame) -> DataFrame:
        events_df = stream_df.filter(F.col("seq").isin(OPENING_SEQ, CLOSING_SEQ))
        return deduplicate_stream(
            events_df.select("log_id", "seq", "task_id", "logged_at", "status")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        is_closed = F.col("seq") == CLOSING_SEQ
        status = F.col("status")
        task_counts_df = batch_df.groupBy(
            "task_id", hour_of("logged_at").alias("hour_start")
        ).agg(
            F.count_if(~is_closed).alias("opened"),
            F.count_if(is_closed & (status == SUCCESS)).alias("succeeded"),
            F.count_if(is_closed & (status == FAILED)).alias("failed"),
            F.count_if(
                is_closed & ~status.isin(SUCCESS, FAILED).eqNullSafe(True)
            ).alias("other_closed"),
        )
        self.counts.write(
            self.counts.resolve(with_team(task_counts_df, self.tasks).drop("task_id")),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.counts.read()


class OverdueRuns(StreamJob):
    """Alerts on runs that are not closed within ``timeout`` of opening.

    The current event time is the latest ``logged_at`` seen. A run can become overdue without a new event,
    so open runs are tracked in a watch list until event time passes their deadline. A late-arriving
    closing event that was logged within the deadline retracts the alert.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        timeout: timedelta = timedelta(minutes=30),
    ):
        super().__init__(spark, folder)
        self.allowance = timeout
        self.verdicts = UpsertTable(spark, f"{folder}/verdicts", ["log_id"])
        self.watched = ParquetTable(
            spark, f"{folder}/watched", struct(_ALERT_SCHEMA, clock=TIMESTAMP)
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return _merge_run_state(
            stream_df.selectExpr(
                "log_id",
                f"if(seq = {OPENING_SEQ}, task_id, NULL) AS task_id",
                f"if(seq = {OPENING_SEQ}, logged_at, NULL) AS opened_at",
                f"if(seq > {OPENING_SEQ}, logged_at, NULL) AS closed_at",
                "logged_at AS clock",
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Retain the run with the latest timestamp so event time never moves backwards.
        retained_df = (
            self._judged()
            .filter("closed_at IS NULL AND NOT overdue OR clock = now")
            .select(batch_df.columns)
        )
        self.watched.replace(
            _merge_run_state(batch_df.unionByName(retained_df)), batch_id
        )
        verdicts_df = self._judged().filter("overdue OR closed_at IS NOT NULL")
        self.verdicts.write(
            verdicts_df.select(*_ALERT_SCHEMA.names, "overdue"), batch_id
        )

    def result(self) -> DataFrame:
        return self.verdicts.read().filter("overdue").drop("overdue")

    def _judged(self) -> DataFrame:
        watched_df = self.watched.read()
        runs_df = watched_df.withColumn("now", watched_df.agg(F.max("clock")).scalar())
        return runs_df.withColumn(
            "overdue",
            F.coalesce("closed_at", "now") - F.col("opened_at") > F.lit(self.allowance),
        )


def _merge_run_state(updates_df: DataFrame) -> DataFrame:
    """Merge partial state updates into one row per run. Duplicate updates have no effect."""
    return updates_df.groupBy("log_id").agg(
        F.max("task_id").alias("task_id"),
        F.max("opened_at").alias("opened_at"),
        F.min("closed_at").alias("closed_at"),
        F.max("clock").alias("clock"),
    )
