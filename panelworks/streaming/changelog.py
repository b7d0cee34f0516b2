"""Merge-on-read tables for streaming sinks: each micro-batch appends only its changes."""

from abc import ABC, abstractmethod
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelworks.sources.parquet import Transform, ParquetTable

_BATCH_COLUMN = "_batch"


class ChangelogTable(ABC):
    """A keyed table stored as a changelog, so write cost is proportional to batch size.

    Once the log exceeds ``max_batches``, the newest batches are compacted, which bounds both read cost
    and the number of changes per key. If ``day``, a date derived from the keys, is given, the log is
    partitioned by it, and each partition is read and compacted independently.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        max_batches: int = 16,
        day: Column | None = None,
    ):
        self.log = ParquetTable(spark, path, day=day)
        self.keys = list(keys)
        self.max_batches = max_batches

    @abstractmethod
    def resolve(self, changes_df: DataFrame) -> DataFrame:
        """Merge changelog entries into the smallest equivalent set of rows."""

    def write(self, changes_df: DataFrame, batch_id: int) -> None:
        """Write a batch's changes exactly once, even if the batch is replayed."""
        self.log.append(changes_df, batch_id)
        self.log.compact(self.max_batches, self.resolve)

    def read(
        self, days: Collection[int] | None = None, key_filter: Transform = lambda df: df
    ) -> DataFrame:
        """Return the current rows, optionally only for ``days``. ``key_filter`` is applied before changes are merged."""
        return self.resolve(key_filter(self.log.read(days=days))).drop(_BATCH_COLUMN)


class UpsertTable(ChangelogTable):
    """A changelog table that keeps each key's rows from the latest batch that wrote it."""

    def write(self, changes_df: DataFrame, batch_id: int) -> None:
        super().write(
            changes_df.withColumn(_BATCH_COLUMN, F.lit(batch_id).cast("bigint")),
            batch_id,
        )

    def resolve(self, changes_df: DataFrame) -> DataFrame:
        latest_batch_id = F.max(_BATCH_COLUMN).over(Window.partitionBy(*self.keys))
        return (
            changes_df.withColumn("_newest", latest_batch_id)
            .filter(F.col(_BATCH_COLUMN) == F.col("_newest"))
            .drop("_newest")
        )


class CounterTable(ChangelogTable):
    """A changelog table that sums counter deltas per key and drops keys whose counters are all zero."""

    def resolve(self, changes_df: DataFrame) -> DataFrame:
        counter_columns = [name for name in changes_df.columns if name not in self.keys]
        totals_df = changes_df.groupBy(*self.keys).agg(
            *(F.sum(name).alias(name) for name in counter_columns)
        )
        return totals_df.filter(" OR ".join(f"{name} != 0" for name in counter_columns))
