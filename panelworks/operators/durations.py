"""Run duration and concurrency metrics.

Overlaps are found with a sweep line over start and end events, which avoids a self-join of runs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelworks.functions.times import (
    HOUR,
    SECOND,
    epoch_micros,
    floor_div,
    from_epoch_micros,
    micros_between,
)
from panelworks.operators.joins import skew_aware_join
from panelworks.operators.journal import closed_runs
from panelworks.operators.medians import compute_median_bounds
from panelworks.operators.ordered import (
    highest,
    min_aggregate,
    with_running_aggregates,
    total,
)
from panelworks.statuses import SUCCESS


def get_run_durations(events: DataFrame) -> DataFrame:
    """Return closed runs with their duration in ``micros``, excluding negative durations."""
    return (
        closed_runs(events)
        .withColumn("micros", micros_between("started_at", "logged_at"))
        .filter("micros >= 0")
    )


def get_successful_runs(events: DataFrame) -> DataFrame:
    return get_run_durations(events).filter(F.col("status") == SUCCESS)


def find_slow_runs(events: DataFrame, factor: int = 3, min_runs: int = 5) -> DataFrame:
    """Find successful runs over ``factor`` times their task's exact median, given at least ``min_runs`` successes."""
    runs = get_successful_runs(events)
    medians = compute_median_bounds(runs, ["task_id"], "micros").filter(
        F.col("size") >= min_runs
    )
    twice_median = F.col("lower") + F.col("upper")
    return (
        skew_aware_join(runs, medians, "task_id", "inner")
        .filter(F.col("micros") * 2 > twice_median * factor)
        .select(
            "log_id",
            "task_id",
            (F.col("micros") / SECOND).alias("duration_seconds"),
            (twice_median / (2 * SECOND)).alias("median_seconds"),
            F.col("size").alias("task_runs"),
        )
    )


def overlapping_runs(events: DataFrame) -> DataFrame:
    """Find runs that started during other runs of the same task, with the latest end time of those other runs."""
    runs = get_run_durations(events).filter("micros > 0")
    endpoints = runs.selectExpr(
        "task_id",
        "log_id",
        "logged_at",
        "stack(2, started_at, 1, logged_at, -1) AS (instant, step)",
    )
    # On timestamp ties, end events sort first, then start events by ascending run duration.
    running_totals = with_running_aggregates(
        endpoints,
        ["task_id"],
        ["instant", "step", "logged_at", "log_id"],
        before={"ahead": total("step"), "latest_end": highest("logged_at")},
    )
    starts = running_totals.filter("step = 1")
    # Among runs with the same start time, only the last one's running count includes all the others.
    overlaps = (
        starts.filter("ahead > 0")
        .groupBy("task_id", "instant")
        .agg(
            F.max("ahead").alias("others_running"),
            F.max("logged_at").alias("last_starter_end"),
        )
    )
    tied_run_end = F.when(
        F.col("ahead") < F.col("others_running"), F.col("last_starter_end")
    )
    return skew_aware_join(starts, overlaps, ["task_id", "instant"], "inner").select(
        "log_id",
        "task_id",
        F.col("instant").alias("started_at"),
        "others_running",
        F.greatest("latest_end", tied_run_end).alias("busy_until"),
    )


def peak_concurrency(events: DataFrame) -> DataFrame:
    """Return the active run count, peak concurrency and total run time for each clock hour."""
    endpoints = (
        get_run_durations(events)
        .filter("micros > 0")
        .selectExpr("stack(2, started_at, 1, logged_at, -1) AS (instant, step)")
        .groupBy(F.lit("all").alias("tasks"), epoch_micros("instant").alias("since"))
        .agg(
            F.sum("step").alias("step"), F.count_if(F.col("step") == 1).alias("starts")
        )
    )
    running_totals = with_running_aggregates(
        endpoints,
        ["tasks"],
        ["since"],
        before={"ahead": total("step")},
        after={"until": min_aggregate("since")},
    )
    # Concurrency is constant between consecutive endpoints. Splitting these intervals into hourly
    # buckets, rather than the runs, means a thousand week-long runs cost no more than one.
    intervals = running_totals.withColumn(
        "level", F.col("ahead") + F.col("step")
    ).filter("level > 0")
    hours = F.sequence(
        floor_div(F.col("since"), HOUR), floor_div(F.col("until") - 1, HOUR)
    )
    hourly_intervals = intervals.withColumn("hour", F.explode(hours))
    hour_start = F.col("hour") * HOUR
    micros = F.least("until", hour_start + HOUR) - F.greatest("since", hour_start)
    run_count_increment = F.when(
        F.col("since") <= hour_start, F.col("level")
    ).otherwise(F.col("starts"))
    return hourly_intervals.groupBy(
        from_epoch_micros(hour_start).alias("hour_start")
    ).agg(
        F.sum(run_count_increment).alias("runs"),
        F.max("level").alias("peak_runs"),
        (
            F.sum(micros.cast("decimal(10)") * F.col("level")).cast("double") / SECOND
        ).alias("busy_seconds"),
    )
