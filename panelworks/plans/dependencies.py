"""Task dependency graph analysis jobs."""

from pyspark.sql import DataFrame, SparkSession

from panelworks.operators import dependencies
from panelworks.sources.datasets import read_table, read_tables


def dependency_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the direct and transitive upstream dependencies of each task."""
    return dependencies.dependency_closure(read_table(spark, data_dir, "gate_rules"))


def dependency_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tasks into topological levels. Tasks in the same level can run in parallel."""
    return dependencies.dependency_levels(
        *read_tables(spark, data_dir, "gate_rules", "log_tasks")
    )


def dependency_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of tasks with circular dependencies."""
    return dependencies.dependency_cycles(read_table(spark, data_dir, "gate_rules"))


def failure_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each day's failed tasks upstream to their root cause."""
    return dependencies.failure_root_causes(
        *read_tables(spark, data_dir, "gate_rules", "run_log")
    )


def critical_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each task's earliest finish time and critical upstream task from typical run durations."""
    return dependencies.critical_path(
        *read_tables(spark, data_dir, "gate_rules", "log_tasks", "run_events")
    )
