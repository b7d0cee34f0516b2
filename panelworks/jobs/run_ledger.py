"""The ledger where jobs record their runs, and the outbox for run notifications."""

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelworks.operators.journal import CLOSING_SEQ, OPENING_SEQ, get_latest_run_events
from panelworks.operators.reports import compose_reports
from panelworks.schemas import BIGINT, RUN_EVENTS, RUN_LOG, STRING, struct
from panelworks.sources.parquet import ParquetTable
from panelworks.statuses import ERROR_PREFIX, FAILED, SUCCESS
from panelworks.workspace import create_small_dataframe

log = logging.getLogger(__name__)

JOURNAL_SCHEMA = struct(RUN_EVENTS, task_name=STRING, rows_loaded=BIGINT)
OUTBOX_SCHEMA = struct(log_id=STRING, outcome=STRING, subject=STRING, body=STRING)

_MAX_FOLDERS = 30


def _now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


@dataclass
class Run:
    """A single run of a task. Its status defaults to failed until it is marked successful."""

    task_id: int
    task_name: str
    message: str | None
    status: int = FAILED
    rows_loaded: int | None = None
    log_id: str = field(default_factory=lambda: str(uuid.uuid4()))
    started_at: datetime = field(default_factory=_now)

    def succeed(self) -> None:
        self.status = SUCCESS

    def fail(self, error: Exception) -> None:
        self.status, self.message = FAILED, f"{ERROR_PREFIX}{error}"
        log.warning("run %s of task %d failed: %s", self.log_id, self.task_id, error)

    def event(self, seq: int) -> dict:
        return {**asdict(self), "seq": seq, "logged_at": _now()}


class RunLedger:
    """An append-only journal and an outbox stored under ``path``. Supports concurrent writers."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.journal = ParquetTable(spark, f"{path}/journal", JOURNAL_SCHEMA)
        self.outbox = ParquetTable(spark, f"{path}/outbox", OUTBOX_SCHEMA)

    def open(self, *runs: Run) -> None:
        self.journal.append_records(run.event(OPENING_SEQ) for run in runs)

    def close(self, *runs: Run) -> None:
        """Write the closing events before the reports, so a reporting error can't mark a successful run as failed."""
        events = [run.event(CLOSING_SEQ) for run in runs]
        self.journal.append_records(events)
        note = F.expr("'Rows loaded: ' || rows_loaded")
        reports_df = compose_reports(
            create_small_dataframe(self.spark, events, JOURNAL_SCHEMA),
            F.col("task_name"),
            note,
        )
        self.outbox.append_records(report.asDict() for report in reports_df.collect())
        for table in (self.journal, self.outbox):
            table.compact(_MAX_FOLDERS)

    @contextmanager
    def recording(self, run: Run) -> Iterator[Run]:
        """Open ``run`` on entry and close it on exit, recording either success or the raised exception.

        If the process is killed or interrupted, the run stays open and is treated as failed.
        """
        self.open(run)
        try:
            yield run
        except Exception as error:
            run.fail(error)
            self.close(run)
            raise
        run.succeed()
        self.close(run)

    def runs(self) -> DataFrame:
        """Return the latest state of each run, in the schema expected by the gates and ledger queries."""
        return get_latest_run_events(self.journal.read()).select(
            *RUN_LOG.names, "rows_loaded"
        )
