"""Jobs that analyze panel membership and how it changes across loads."""

from pyspark.sql import DataFrame, SparkSession

from panelworks.operators import history, panel, sketches
from panelworks.plans.outputs import OutputTables
from panelworks.sources.datasets import read_table


def snapshot_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each historical load for missing values, duplicate IDs and anomalous row count changes."""
    return history.check_load_quality(read_table(spark, data_dir, "snapshot_history"))


def shared_login_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find personal login URLs assigned to more than one participant."""
    return history.shared_login_urls(read_table(spark, data_dir, "snapshot_history"))


def participant_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the change history lost in full refreshes, and write it to the ``participant_versions`` table."""
    versions = history.participant_versions(
        read_table(spark, data_dir, "snapshot_history")
    )
    return OutputTables(spark, output_dir).replace("participant_versions", versions)


def panel_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returning and churned participants for each load."""
    return history.panel_churn(read_table(spark, data_dir, "snapshot_history"))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cohort's retention rate at every subsequent load."""
    return history.cohort_retention(read_table(spark, data_dir, "snapshot_history"))


def approx_panel_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct participant count per time zone over a trailing four-week window."""
    return sketches.estimate_panel_reach(
        read_table(spark, data_dir, "snapshot_history")
    )


def panel_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the current panel by tag and time zone, with subtotals and login URL coverage."""
    return panel.compute_panel_composition(
        read_table(spark, data_dir, "participant_snapshot")
    )


def signups_by_local_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sign-ups per day in each participant's local time zone, with running totals."""
    return panel.count_signups_by_local_day(
        read_table(spark, data_dir, "participant_records")
    )


def participant_devices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each participant's current devices to the ``devices`` table, with a participant count per device."""
    devices = panel.get_current_devices(
        read_table(spark, data_dir, "participant_records")
    )
    return OutputTables(spark, output_dir).replace("devices", devices)


def linked_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of participants connected by shared devices, such as households and duplicate registrations."""
    return panel.find_linked_participants(
        read_table(spark, data_dir, "participant_records")
    )
