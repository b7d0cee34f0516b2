"""Ledger queries for the latest task statuses and the most recent runs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelworks.functions.times import day_of
from panelworks.operators.dates import broadcast_days, sorted_dates
from panelworks.operators.latest import greatest_per_key

# Runs are ordered by start time, with the log ID as a tiebreaker.
RUN_ORDER = ("started_at", "log_id")


def last_ledger_day(run_log: DataFrame) -> Column:
    """Return the latest run date. It serves as the current date, so results don't depend on when a job runs."""
    return run_log.agg(day_of(F.max("started_at"))).scalar()


def last_run_per_day(run_log: DataFrame, **aggregates: Column) -> DataFrame:
    """Return the latest run for each task and ``ref_date``, plus any ``aggregates`` over that day's runs.

    This is the only ledger scan that most queries need. It reduces even the most frequently run task
    to one row per day.
    """
    runs = run_log.select(
        "task_id", day_of("started_at").alias("ref_date"), *RUN_ORDER, "status"
    )
    return greatest_per_key(
        runs, ["task_id", "ref_date"], RUN_ORDER, **aggregates
    ).drop("started_at")


def latest_task_status(run_log: DataFrame) -> DataFrame:
    """Return the latest run's ID and status, and the number of ``runs``, for each task and run date."""
    return last_run_per_day(run_log, runs=F.count("*"))


def status_as_of(run_log: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the latest run as of end of day for each distinct ``task_id`` and ``ref_date`` in ``requests``.

    ``log_id``, ``status`` and ``run_date`` are null if the task had not run yet.
    """
    daily_runs = last_run_per_day(run_log).selectExpr(
        "task_id",
        "ref_date",
        "false AS asked",
        "struct(log_id, status, ref_date AS run_date) AS run",
    )
    request_keys = (
        requests.select("task_id", "ref_date")
        .distinct()
        .withColumn("asked", F.lit(True))
    )
    date_window = Window.partitionBy("task_id").orderBy("ref_date", "asked")
    forward_filled = daily_runs.unionByName(
        request_keys, allowMissingColumns=True
    ).withColumn("run", F.last("run", ignorenulls=True).over(date_window))
    return forward_filled.filter("asked").select("task_id", "ref_date", "run.*")


def status_on_dates(run_log: DataFrame, dates: DataFrame) -> DataFrame:
    """Return each task's latest run as of each ``ref_date`` in ``dates``, starting from its first run.

    A day's latest run applies to the range of sorted dates before the task's next run. Slicing that
    range produces only the output rows, avoiding a larger cross join of tasks and dates.
    """
    ref_dates = sorted_dates(dates, "ref_date")
    run_days = (
        run_log.select(day_of("started_at").alias("run_date"))
        .distinct()
        .withColumn("asked", ref_dates)
    )
    earlier_date_count = F.size(F.filter("asked", lambda day: day < F.col("run_date")))
    positions = run_days.select("run_date", earlier_date_count.alias("position"))

    runs = last_run_per_day(run_log).withColumnRenamed("ref_date", "run_date")
    next_position = F.lead("position").over(
        Window.partitionBy("task_id").orderBy("run_date")
    )
    run_ranges = runs.join(broadcast_days(positions), "run_date").withColumn(
        "next_position", next_position
    )
    slice_length = F.coalesce("next_position", F.size(ref_dates)) - F.col("position")
    runs_with_dates = run_ranges.withColumn(
        "answered", F.slice(ref_dates, F.col("position") + 1, slice_length)
    )
    return runs_with_dates.select(
        "task_id",
        F.explode("answered").alias("ref_date"),
        "log_id",
        "status",
        "run_date",
    )


def recent_runs(run_log: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` latest runs, ranked by ``recency``. Each Spark scan task emits at most ``k`` rows."""
    newest_first = [F.desc(name) for name in RUN_ORDER]
    latest_runs = run_log.orderBy(*newest_first).limit(k)
    return latest_runs.withColumn(
        "recency", F.row_number().over(Window.orderBy(*newest_first))
    )


def recent_runs_per_task(run_log: DataFrame, k: int = 10) -> DataFrame:
    """Return each task's ``k`` latest runs. Spark also applies the rank limit before the shuffle."""
    recency_window = Window.partitionBy("task_id").orderBy(
        *(F.desc(name) for name in RUN_ORDER)
    )
    return run_log.withColumn("recency", F.row_number().over(recency_window)).filter(
        F.col("recency") <= k
    )
