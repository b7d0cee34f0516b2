"""Deduplication by key using map-side aggregation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the row that sorts last by ``order`` (nulls first) for each key, plus any ``aggregates``.

    Ties are broken by the remaining columns, so the result is deterministic. Each task shuffles
    one row per key. Streaming DataFrames are also supported.
    """
    columns = [name for name in df.columns if name not in aggregates]
    tiebreak_columns = [name for name in columns if name not in (*keys, *order)]
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    max_rows = df.groupBy(*keys).agg(
        F.max(F.struct(*order, *tiebreak_columns)).alias("_winner"), *agg_exprs
    )
    return max_rows.select(*keys, "_winner.*", *aggregates).select(
        *columns, *aggregates
    )
