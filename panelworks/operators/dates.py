"""Helpers for tables with one row per calendar day.

These tables have at most 36,525 rows per century regardless of data volume, so they are safe to
collect into a single array or broadcast.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def broadcast_days(daily_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a table whose size is bounded by one row per day."""
    return F.broadcast(daily_df)


def sorted_dates(df: DataFrame, column: str) -> Column:
    """Return a scalar subquery with the distinct non-null dates of ``column`` as an ascending array."""
    return (
        df.select(column).distinct().agg(F.sort_array(F.collect_list(column))).scalar()
    )


def with_adjacent_days(daily_df: DataFrame, column: str) -> DataFrame:
    """Add each day's zero-based ``position``, and the ``previous`` and ``next`` day's rows as structs."""
    row = F.struct(column, *(name for name in daily_df.columns if name != column))
    days = daily_df.agg(F.sort_array(F.collect_list(row)).alias("days"))
    with_neighbors = F.transform(
        "days",
        lambda day, position: F.struct(
            day.alias("current"),
            position.alias("position"),
            F.get("days", position - 1).alias("previous"),
            F.get("days", position + 1).alias("next"),
        ),
    )
    return days.select(F.inline(with_neighbors)).select(
        "current.*", "position", "previous", "next"
    )
