"""Exact medians of groups too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelworks.operators.ordered import with_running_aggregates, total


def compute_median_bounds(
    df: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Return each group's ``size`` and its ``lower`` and ``upper`` medians, which are equal for an odd size.

    Spark's exact ``median`` holds a whole group in memory. This uses two running totals instead:
    a value is a median if at most half of the values are smaller and at most half are larger.
    """
    value_counts = df.dropna(subset=[value_column]).groupBy(*keys, value_column).count()
    cumulative_counts = with_running_aggregates(
        value_counts,
        keys,
        [value_column],
        before={"below": total("count")},
        after={"above": total("count")},
    )
    grouped_medians = cumulative_counts.filter("abs(below - above) <= count").groupBy(
        *keys
    )
    return grouped_medians.agg(
        F.expr("max(below + count + above)").alias("size"),
        F.min(value_column).alias("lower"),
        F.max(value_column).alias("upper"),
    )
