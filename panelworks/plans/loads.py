"""Jobs that transform participant records and load them into the snapshot table."""

from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelworks.jobs.snapshot_upkeep import merge_records, update_by_key
from panelworks.operators import snapshots
from panelworks.plans.outputs import OutputTables
from panelworks.schemas import SNAPSHOT
from panelworks.sources import sinks
from panelworks.sources.datasets import read_with_merged_schema, read_table, read_tables
from panelworks.sources.jdbc import BATCH_ROWS

# Default import date for loads of decoded records.
FETCH_DATE = date(2024, 3, 21)

SETTINGS = ("locale", "tracker_mode", "reward_tier", "consent_version")


def first_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each record's login URL from the first matching configuration parameter."""
    records = read_table(spark, data_dir, "participant_records")
    return records.select(
        "record_id",
        "id",
        snapshots.extract_login_url(F.col("links")).alias("profile_url"),
    )


def configuration_parameters_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each record's login URL and other settings into columns, and deduplicate the result."""
    parameters = {
        "profile_url": snapshots.LOGIN_URL_PARAMETER,
        **{name: name for name in SETTINGS},
    }
    wide_records = snapshots.with_parameter_columns(
        read_table(spark, data_dir, "participant_records"), parameters
    )
    return wide_records.select("record_id", "id", *parameters).distinct()


def stamp_import_date(
    spark: SparkSession, data_dir: str, import_date: date = FETCH_DATE
) -> DataFrame:
    """Return the stored snapshot with a new import date, as a fallback when a day's pull can't be imported."""
    return snapshots.with_import_date(
        read_table(spark, data_dir, "participant_snapshot"), import_date
    )


def conform_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform decoded records to the snapshot schema, using each record's fetch date as its import date."""
    records = read_table(spark, data_dir, "participant_records").withColumns(
        {
            "fetched_at": F.col("fetched_at").cast("date"),
            "links": snapshots.extract_login_url(F.col("links")),
        }
    )
    renames = {"fetched_at": "import_date", "links": "profile_url"}
    return snapshots.conform_columns(records, SNAPSHOT.names, renames)


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    import_date: date = FETCH_DATE,
) -> DataFrame:
    """Overwrite the snapshot table with the decoded records and return it. Empty input leaves it unchanged."""
    records = read_table(spark, data_dir, "participant_records")
    target = OutputTables(spark, output_dir).participants(data_dir)
    with suppress(sinks.EmptyLoadError):
        sinks.full_refresh(snapshots.build_snapshot(records, import_date), target)
    return target.read()


def batched_append(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append all historical loads to the snapshot table without deduplicating, and return the table."""
    target = OutputTables(spark, output_dir).participants(data_dir)
    sinks.batched_append(
        read_with_merged_schema(spark, data_dir, "snapshot_history"), target
    )
    return target.read()


def keyed_update(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update tags and time zones in the snapshot table by ID, skipping IDs with conflicting records."""
    records = read_table(spark, data_dir, "participant_records")
    outputs = OutputTables(spark, output_dir)
    target = outputs.participants(data_dir)
    updates = records.select("id", "tags", "time_zone")
    return update_by_key(target, updates, ["id"], outputs.table("conflicting_updates"))


def snapshot_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each participant's latest record into the snapshot table, preserving unmatched target rows."""
    records = read_table(spark, data_dir, "participant_records")
    outputs = OutputTables(spark, output_dir)
    return merge_records(
        outputs.participants(data_dir), records, outputs.table("records_without_id")
    )


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the participants that a refresh would add, remove or change."""
    return snapshots.snapshot_diff(
        *read_tables(spark, data_dir, "participant_snapshot", "participant_records")
    )


def load_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows inserted by each historical load."""
    return snapshots.count_rows_per_load(
        read_table(spark, data_dir, "snapshot_history"), by=["import_date"]
    )


def load_batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the insert batches of each historical load for reconciliation against the database."""
    return snapshots.compute_insert_batches(
        read_table(spark, data_dir, "snapshot_history"), ["import_date"], BATCH_ROWS
    )
