"""UPDATE and MERGE implemented as joins. Each returns the updated table with an ``outcome`` per row."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelworks.operators.joins import skew_aware_join


def consolidate_updates(updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Reduce updates to one row per non-null key, with a ``change`` struct of new values and a ``conflict`` flag."""
    change = F.struct(*(name for name in updates.columns if name not in keys))
    return (
        updates.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(
            F.max(change).alias("change"),
            (F.min(change) != F.max(change)).alias("conflict"),
        )
    )


def keyed_update(
    target: DataFrame, consolidated_updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply non-conflicting updates from ``consolidate_updates`` to all rows with a matching key.

    Null values overwrite existing ones, and no rows are inserted.
    """
    should_update = ~F.col("conflict")
    updated_columns = {
        name: F.when(should_update, F.col("change")[name]).otherwise(F.col(name))
        for name in consolidated_updates.schema["change"].dataType.names
    }
    outcome = (
        F.when(should_update, "updated")
        .when(F.col("conflict"), "conflict")
        .otherwise("untouched")
    )
    return (
        skew_aware_join(target, consolidated_updates, keys)
        .withColumns(updated_columns)
        .select(*target.columns, outcome.alias("outcome"))
    )


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace all matching ``target`` rows with the ``source`` row, or insert it. Source keys must be unique."""
    unmatched_target = skew_aware_join(
        target, source.select(*keys), keys, "left_anti"
    ).withColumn("outcome", F.lit("kept"))
    existing_keys = (
        target.select(*keys).distinct().withColumn("outcome", F.lit("updated"))
    )
    upserted = source.join(existing_keys, list(keys), "left").fillna(
        {"outcome": "inserted"}
    )
    return unmatched_target.unionByName(upserted).select(*target.columns, "outcome")
