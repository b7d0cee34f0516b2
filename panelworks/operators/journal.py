"""The ledger's append-only journal: seq 0 opens a run, seq 1 closes it, and later events correct it."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelworks.operators.joins import skew_aware_join
from panelworks.operators.latest import greatest_per_key
from panelworks.schemas import RUN_LOG
from panelworks.statuses import FAILED, LEDGER_STATUSES

OPENING_SEQ = 0
CLOSING_SEQ = 1

ABANDONED = "abandoned"

_INVALID_STATUS_PREDICATE = f"(status IN {LEDGER_STATUSES}) IS NOT TRUE"


def get_latest_run_events(events: DataFrame, **aggregates: Column) -> DataFrame:
    """Return the event with the highest ``seq`` for each run, regardless of logging or arrival order."""
    return greatest_per_key(events, ["log_id"], ["seq"], **aggregates)


def closed_runs(events: DataFrame) -> DataFrame:
    """Return one row per closed run, with ``started_at`` and ``logged_at`` as its start and end times."""
    closing_events = events.filter(F.col("seq") == CLOSING_SEQ)
    return closing_events.select(
        "log_id", "task_id", "started_at", "logged_at", "status"
    ).distinct()


def merge_events(run_log: DataFrame, events: DataFrame) -> DataFrame:
    """Upsert the latest journal events into the ledger. Existing runs keep their task ID and start time."""
    values = F.struct(*RUN_LOG.names[1:])
    existing_runs = run_log.select("log_id", values.alias("old"))
    latest_events = get_latest_run_events(events.select("seq", *RUN_LOG.names)).select(
        "log_id", values.alias("new")
    )
    return existing_runs.join(latest_events, "log_id", "full").selectExpr(
        "log_id",
        "coalesce(old, new).task_id AS task_id",
        "coalesce(old, new).started_at AS started_at",
        "coalesce(new, old).status AS status",
        "coalesce(new, old).message AS message",
        "CASE WHEN new IS NULL THEN 'kept' WHEN old IS NULL THEN 'inserted' ELSE 'updated' END AS outcome",
    )


def build_abandonment_events(events: DataFrame, timeout: timedelta) -> DataFrame:
    """Build closing events for runs that have only opening events and started more than ``timeout`` ago.

    The latest event timestamp is used as the current time, so results don't depend on when the job runs.
    """
    now = events.agg(F.max("logged_at")).scalar()
    runs = events.groupBy("log_id").agg(
        F.bool_and(F.col("seq") == OPENING_SEQ).alias("still_open"),
        F.max("task_id").alias("task_id"),
        F.max("started_at").alias("started_at"),
    )
    return runs.filter(
        F.col("still_open") & (now - F.col("started_at") > F.lit(timeout))
    ).select(
        "log_id",
        F.lit(CLOSING_SEQ).alias("seq"),
        "task_id",
        "started_at",
        now.alias("logged_at"),
        F.lit(FAILED).alias("status"),
        F.lit(ABANDONED).alias("message"),
    )


def find_integrity_violations(
    events: DataFrame, run_log: DataFrame, tasks: DataFrame
) -> DataFrame:
    """Return one row per run and ``problem`` found in its events. Valid runs produce no rows."""
    known_tasks = tasks.selectExpr("task_id", "true AS listed")
    suspect_events = skew_aware_join(
        events, _find_suspect_runs(events, known_tasks), "log_id", "left_semi"
    )
    distinct_events = suspect_events.select(
        "log_id", "seq", "task_id", "started_at", "logged_at", "status"
    ).distinct()
    event_summaries = skew_aware_join(
        distinct_events, known_tasks, "task_id"
    ).selectExpr(
        "log_id",
        "1L AS event_count",
        "seq AS first_seq",
        "seq AS last_seq",
        "logged_at AS earliest",
        "logged_at AS latest",
        "struct(task_id, started_at) AS identity",
        f"seq = {OPENING_SEQ} AS opened",
        "false AS identity_changed",
        "false AS time_reversed",
        f"{_INVALID_STATUS_PREDICATE} AS bad_status",
        "listed IS NULL AS unknown_task",
    )
    # seq is a 32-bit integer. Aggregating by its upper 16 bits first limits both stages to 65,536 rows per group.
    range_summaries = _merge_range_summaries(
        event_summaries, F.shiftright("first_seq", 16)
    )
    runs = _merge_range_summaries(range_summaries).join(
        run_log.selectExpr("log_id", "true AS exported"), "log_id", "left"
    )

    violation_predicates = {
        "never_opened": "NOT opened AND exported IS NULL",
        "seq_gap": "first_seq + event_count <= last_seq",
        "identity_changed": "identity_changed",
        "time_reversed": "time_reversed",
        "bad_status": "bad_status",
        "unknown_task": "unknown_task",
    }
    violations = F.array_compact(
        F.array(
            *(
                F.when(F.expr(predicate), name)
                for name, predicate in violation_predicates.items()
            )
        )
    )
    return runs.select("log_id", F.explode(violations).alias("problem"), "event_count")


def _find_suspect_runs(events: DataFrame, known_tasks: DataFrame) -> DataFrame:
    """Return runs that need full validation, skipping open or closed runs that simple min/max checks prove valid."""
    valid_run_predicate = f"""
        min(seq) = {OPENING_SEQ} AND max(seq) <= {CLOSING_SEQ} AND min_by(logged_at, seq) <= max_by(logged_at, seq)
        AND min(task_id) = max(task_id) AND min(started_at) = max(started_at) AND NOT bool_or({_INVALID_STATUS_PREDICATE})"""
    runs = events.groupBy("log_id").agg(
        F.expr(valid_run_predicate).alias("plain"), F.min("task_id").alias("task_id")
    )
    return (
        skew_aware_join(runs, known_tasks, "task_id")
        .filter("NOT plain OR listed IS NULL")
        .select("log_id")
    )


def _merge_range_summaries(summaries: DataFrame, *group_columns: Column) -> DataFrame:
    """Merge summaries of a run's disjoint seq ranges into summaries of larger ranges."""
    merged = summaries.groupBy("log_id", *group_columns).agg(
        F.sum("event_count").alias("event_count"),
        *(F.min(name).alias(name) for name in ("first_seq", "earliest", "identity")),
        *(F.max(name).alias(name) for name in ("last_seq", "latest")),
        *(
            F.bool_or(name).alias(name)
            for name in ("opened", "time_reversed", "bad_status", "unknown_task")
        ),
        F.expr("bool_or(identity_changed) OR min(identity) != max(identity)").alias(
            "identity_changed"
        ),
        F.expr("sort_array(collect_list(struct(first_seq, earliest, latest)))").alias(
            "parts"
        ),
    )
    is_out_of_order = F.expr(
        "array_contains(transform(parts, (p, i) -> p.earliest < get(parts, i - 1).latest), true)"
    )
    return merged.withColumn(
        "time_reversed", F.col("time_reversed") | is_out_of_order.eqNullSafe(True)
    )
