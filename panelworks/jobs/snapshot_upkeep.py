"""Incremental updates and upserts to the snapshot table, avoiding a full reload."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from panelworks.functions.times import day_of
from panelworks.operators.joins import skew_aware_join
from panelworks.operators.merges import consolidate_updates, keyed_update, upsert
from panelworks.operators.snapshots import newest_records
from panelworks.schemas import PARTICIPANT_VALUE_COLUMNS, SNAPSHOT
from panelworks.sources.jdbc import JdbcTable
from panelworks.sources.parquet import ParquetTable
from panelworks.workspace import Saved, save


def update_by_key(
    target: ParquetTable, updates: DataFrame, keys: Sequence[str], rejects: ParquetTable
) -> DataFrame:
    """Update the target rows that match on ``keys`` with the non-key columns of ``updates``.

    Conflicting updates are written to ``rejects``. Returns the resulting rows with their ``outcome``.
    """
    with _quarantine_conflicts(updates, keys, rejects) as consolidated:
        return target.rewrite(
            lambda target_df: keyed_update(target_df, consolidated.frame, keys)
        )


def update_sql_table(
    target: JdbcTable, updates: DataFrame, keys: Sequence[str], rejects: ParquetTable
) -> None:
    """Update a JDBC table by key, like ``update_by_key``. Only non-conflicting updates are sent to the database."""
    with _quarantine_conflicts(updates, keys, rejects) as consolidated:
        target.update(
            consolidated.frame.filter("NOT conflict").select(*keys, "change.*"), keys
        )


def _quarantine_conflicts(
    updates: DataFrame, keys: Sequence[str], rejects: ParquetTable
) -> Saved:
    consolidated = save(consolidate_updates(updates, keys))
    rejects.append_new(
        skew_aware_join(
            updates, consolidated.frame.filter("conflict"), keys, "left_semi"
        ).distinct(),
        updates.columns,
    )
    return consolidated


def merge_records(
    target: ParquetTable, records: DataFrame, rejects: ParquetTable
) -> DataFrame:
    """Upsert each participant's latest record, using its fetch date as ``import_date``.

    Records with a null id are written to ``rejects``. Returns the resulting rows with their ``outcome``.
    """
    rejects.append_new(records.filter("id IS NULL"), ["record_id"])
    latest_df = newest_records(records, *PARTICIPANT_VALUE_COLUMNS).withColumn(
        "import_date", day_of("fetched_at")
    )
    return target.rewrite(
        lambda target_df: upsert(target_df, latest_df.select(SNAPSHOT.names), ["id"])
    )
