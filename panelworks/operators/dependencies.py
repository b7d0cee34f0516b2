"""Analyze the task dependency graph, in which a gate's task depends on the task in each of its rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelworks.functions.times import MILLISECOND, floor_div
from panelworks.operators import graphs
from panelworks.operators.durations import get_successful_runs
from panelworks.operators.joins import skew_aware_join
from panelworks.operators.ledger import last_run_per_day
from panelworks.operators.medians import compute_median_bounds
from panelworks.statuses import FAILED
from panelworks.workspace import materialize


def waits(rules: DataFrame) -> DataFrame:
    """Return the distinct dependency edges, where task ``src`` depends on task ``dst``."""
    return (
        rules.filter("task_id IS NOT NULL")
        .selectExpr("gate_id AS src", "task_id AS dst")
        .distinct()
    )


def _all_tasks(rules: DataFrame, tasks: DataFrame) -> DataFrame:
    referenced_tasks = rules.filter("task_id IS NOT NULL").selectExpr(
        "explode(array(gate_id, task_id)) AS node"
    )
    return referenced_tasks.union(tasks.select("task_id")).distinct()


def dependency_closure(rules: DataFrame) -> DataFrame:
    """Return each task's direct and transitive dependencies with the shortest path length to each."""
    return graphs.transitive_closure(waits(rules)).selectExpr(
        "src AS task_id", "dst AS upstream_task_id", "hops"
    )


def dependency_levels(rules: DataFrame, tasks: DataFrame) -> DataFrame:
    """Return each task's topological level as ``wave``, or null if it is in or downstream of a cycle."""
    edges = waits(rules)
    nodes = _all_tasks(rules, tasks)
    path_lengths = graphs.longest_paths(edges, nodes.selectExpr("node", "1L AS weight"))
    out_degrees = edges.groupBy(F.col("src").alias("node")).count()
    return (
        nodes.join(out_degrees, "node", "left")
        .join(path_lengths, "node", "left")
        .selectExpr(
            "node AS task_id",
            "coalesce(count, 0) AS prerequisites",
            "int(length - 1) AS wave",
        )
    )


def dependency_cycles(rules: DataFrame) -> DataFrame:
    """Return the tasks in dependency cycles, grouped by strongly connected component."""
    return graphs.assign_group_ids(
        graphs.cyclic_components(waits(rules))
    ).withColumnRenamed("node", "task_id")


def failure_root_causes(rules: DataFrame, run_log: DataFrame) -> DataFrame:
    """Find the nearest upstream root-cause failure for each task whose last run of a day failed."""
    failed_last_runs = last_run_per_day(run_log).filter(F.col("status") == FAILED)
    failed = materialize(
        failed_last_runs.selectExpr("ref_date AS run_date", "task_id AS node")
    )
    outgoing_edges = skew_aware_join(
        failed.toDF("run_date", "src"),
        waits(rules).filter("src != dst"),
        "src",
        "inner",
    )
    edges = materialize(
        skew_aware_join(
            outgoing_edges,
            failed.toDF("run_date", "dst"),
            ["run_date", "dst"],
            "left_semi",
        )
    )
    # A failed task that depends on no other failed task is its own root cause.
    return failed.join(
        graphs.find_reachable_sinks(edges, within=["run_date"]),
        ["run_date", "node"],
        "left",
    ).selectExpr(
        "node AS task_id",
        "run_date",
        "if(sinks IS NULL, node, nearest) AS root_task_id",
        "if(sinks IS NULL, 0, hops) AS hops",
        "coalesce(sinks, 1) AS root_count",
    )


def critical_path(rules: DataFrame, tasks: DataFrame, events: DataFrame) -> DataFrame:
    """Return the median duration, earliest finish and critical dependency of each task not blocked by a cycle."""
    durations = get_successful_runs(events).select(
        F.col("task_id").alias("node"),
        floor_div(F.col("micros"), MILLISECOND).alias("millis"),
    )
    medians = _all_tasks(rules, tasks).join(
        compute_median_bounds(durations, ["node"], "millis"), "node", "left"
    )
    weights = materialize(medians.selectExpr("node", "coalesce(lower, 0) AS weight"))
    edges = waits(rules)
    finish_times = graphs.longest_paths(edges, weights)
    critical_dependencies = (
        skew_aware_join(edges, finish_times.toDF("dst", "finish"), "dst", "inner")
        .groupBy(F.col("src").alias("node"))
        .agg(F.min(F.struct(-F.col("finish"), "dst"))["dst"].alias("critical_task_id"))
    )
    return (
        finish_times.join(weights, "node")
        .join(critical_dependencies, "node", "left")
        .selectExpr(
            "node AS task_id",
            "weight AS usual_ms",
            "length AS finish_ms",
            "critical_task_id",
        )
    )
