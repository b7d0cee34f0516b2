"""Base class and shared configuration for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from panelworks.session import temporary_settings

# Use RocksDB: without a watermark, state grows with the number of keys and would exhaust the heap.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count for progress metrics adds a read to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming job that maintains its output tables and checkpoint under ``folder``.

    No job sets a watermark, because rows may arrive days late and must still be processed. Results
    therefore don't depend on arrival order, batch boundaries or restarts.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def prepare(self) -> None:
        """Run setup before each start, such as validating and snapshotting static inputs."""

    def changes(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations. New and updated rows are passed to ``store``."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Called again for the same batch if a crash interrupted it."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def start(
        self,
        stream_df: DataFrame,
        once: bool = False,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start or resume the job on ``stream_df``. With ``once``, stop after processing all available data.

        ``state_partitions`` defaults to the session's shuffle partitions and can't change after the first start.
        """
        self.prepare()
        writer = (
            self.changes(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self.store)
        )
        writer = writer.option("checkpointLocation", f"{self.folder}/progress")
        overrides = (
            {"spark.sql.shuffle.partitions": str(state_partitions)}
            if state_partitions
            else {}
        )
        # A streaming query copies the session config when it starts.
        with temporary_settings(
            self.spark, defaults=_ROCKSDB_STATE_CONFIG, overrides=overrides
        ):
            return (writer.trigger(availableNow=True) if once else writer).start()
