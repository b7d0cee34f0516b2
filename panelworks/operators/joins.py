"""Join helpers that keep tasks balanced when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_FORCE_SHUFFLE_COLUMN = "_own_shuffle"


def skew_aware_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform ``left.join(right, on, how)`` so that adaptive query execution (AQE) can split skewed partitions.

    Spark broadcasts ``right`` if its runtime size allows. Otherwise it splits a skewed partition
    across tasks, but only when both sides come directly from a shuffle and nothing downstream
    relies on their partitioning. Aggregating ``right`` by ``on`` just before the join, or the result by
    ``on`` afterwards, silently disables this. An extra join key forces dedicated shuffles for the join.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    # Always 0, so it does not affect matching; the optimizer would remove a literal.
    dummy_key = F.expr(f"hash(`{join_keys[0]}`) & 0")
    joined = left.withColumn(_FORCE_SHUFFLE_COLUMN, dummy_key).join(
        right.withColumn(_FORCE_SHUFFLE_COLUMN, dummy_key),
        [*join_keys, _FORCE_SHUFFLE_COLUMN],
        how,
    )
    return joined.drop(_FORCE_SHUFFLE_COLUMN)


def hint_hash_join(table: DataFrame) -> DataFrame:
    """Mark a stored table as the build side of a shuffle hash join to avoid sorting the larger side.

    Tables small enough to broadcast are returned unchanged, since the hint would prevent the broadcast.
    """
    size_bytes = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    broadcast_threshold = table.sparkSession._jconf.autoBroadcastJoinThreshold()
    return table if size_bytes <= broadcast_threshold else table.hint("shuffle_hash")
