"""DataFrame helpers that handle data skew, where one key accounts for much of the corpus."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelworks.operators.joins import skew_aware_join
from panelworks.workspace import save

# Config key for the largest measured table size that ``broadcast_or_shuffle_join`` will broadcast.
MAX_BROADCAST_SETTING = "spark.panelworks.maxBroadcastBytes"

_DEFAULT_MAX_BROADCAST = str(64 << 20)
_SLICES_PER_PARTITION = 8


def column_named(name: str) -> Column:
    """Return the top-level column ``name``, escaping any special characters."""
    return F.col("`" + name.replace("`", "``") + "`")


def other_columns(df: DataFrame, excluded: Sequence[str]) -> list[Column]:
    return [column_named(name) for name in df.columns if name.lower() not in excluded]


def pack_passthrough_columns(columns: Sequence[str]) -> Column:
    """Pack the caller's ``columns`` into a ``carried`` struct to avoid name collisions with intermediate columns."""
    return F.struct(*map(column_named, columns)).alias("carried")


def unpack_passthrough_columns(df: DataFrame, *result_columns: str) -> DataFrame:
    """Select the passthrough columns followed by ``result_columns``, which replace any with the same name."""
    names = [
        name
        for name in df.schema["carried"].dataType.names
        if name.lower() not in result_columns
    ]
    return df.select(
        *(F.col("carried")[name].alias(name) for name in names), *result_columns
    )


def broadcast_or_shuffle_join(
    left: DataFrame, right: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Materialize ``right``, then use a broadcast join if it is small enough, or a skew-aware shuffle join otherwise."""
    saved = save(
        right,
        size=F.zeroifnull(F.sum(F.octet_length(F.to_json(F.struct(*right.columns))))),
    )
    if saved.metrics["size"] <= int(
        left.sparkSession.conf.get(MAX_BROADCAST_SETTING, _DEFAULT_MAX_BROADCAST)
    ):
        return left.join(F.broadcast(saved.frame), on, how)
    return skew_aware_join(left, saved.frame, on, how)


def get_slice_count(df: DataFrame) -> int:
    """Return the number of slices needed to distribute a table evenly across the shuffle partitions."""
    return _SLICES_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )


def with_exclusive_prefix_sum(
    df: DataFrame,
    value: Column,
    keys: Sequence[str],
    slice_by: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``value`` per ``keys``, ordered by ``slice_by`` and then ``order_by``.

    No task sorts more than one slice; adding the totals of the preceding slices makes the sums exact.
    ``df`` is read twice, and the key and slice columns must not be null.
    """

    def exclusive_sum(
        amount: Column, partition_columns: Sequence[str], sort_columns: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_columns)
            .orderBy(*sort_columns)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.zeroifnull(F.sum(amount).over(window))

    slice_keys = [*keys, *slice_by]
    totals = df.groupBy(*slice_keys).agg(F.sum(value).alias("total"))
    offsets = totals.select(
        *slice_keys, exclusive_sum(F.col("total"), keys, slice_by).alias("before")
    )
    return df.join(offsets, slice_keys).withColumn(
        "before", F.col("before") + exclusive_sum(value, slice_keys, order_by)
    )
