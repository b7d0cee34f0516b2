"""Intermediate results stored in the cluster's shared checkpoint directory.

Materializing a result truncates its lineage, makes it resilient to executor loss, and gives the
optimizer accurate size statistics for choosing a join strategy.
"""

import io
import tempfile
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelworks.files import FileSystem
from panelworks.session import is_local

Records = Iterable[Mapping[str, Any]]

# Maps each shared root to this process's folder for intermediate results under that root.
_intermediate_folders: dict[str, tuple[SparkSession, str]] = {}


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local master may do without one."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="panelworks-"))
    return context.getCheckpointDir()


def new_folder_path(spark: SparkSession, prefix: str, parent: str | None = None) -> str:
    """Return a unique path under ``parent``, which defaults to the shared root."""
    return f"{parent or get_shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


@dataclass(frozen=True)
class Saved:
    """A result that this run wrote to its own folder. As a context manager, it deletes the folder on exit."""

    spark: SparkSession
    folder: str
    schema: StructType
    rows: int
    metrics: Mapping[str, Any]

    @cached_property
    def frame(self) -> DataFrame:
        df = self.spark.read.schema(self.schema).parquet(self.folder)
        return (
            df
            if len(df.columns) == len(self.schema)
            else df.drop(*df.columns[len(self.schema) :])
        )

    def discard(self) -> None:
        FileSystem(self.spark, self.folder).remove(self.folder)

    def __enter__(self) -> "Saved":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.discard()


def save(
    df: DataFrame,
    parent: str | None = None,
    partition_by: str | None = None,
    **metrics: Column,
) -> Saved:
    """Write ``df`` to a new folder, computing its row count and ``metrics`` in the same pass."""
    spark = df.sparkSession
    folder = new_folder_path(spark, "rows", parent or _get_intermediates_folder(spark))
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    observed_df = df.observe(observation, F.count("*").alias("rows"), *metric_columns)
    try:
        observed_df.write.parquet(folder, partitionBy=partition_by)
    except Exception:
        FileSystem(spark, folder).remove(folder)
        raise
    metric_values = observation.get
    return Saved(spark, folder, df.schema, metric_values.pop("rows"), metric_values)


def save_records(
    spark: SparkSession, records: Records, schema: StructType, parent: str
) -> Saved:
    """Write a few metadata records to a new folder from the driver, avoiding the overhead of a Spark job."""
    folder = new_folder_path(spark, "rows", parent)
    table = _to_arrow(records, schema)
    buffer = io.BytesIO()
    pq.write_table(table, buffer)
    FileSystem(spark, folder).create(f"{folder}/part-0.parquet", buffer.getvalue())
    return Saved(spark, folder, schema, table.num_rows, {})


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to shared storage and read it back. Filters on ``partition_by`` get partition pruning."""
    return save(df, partition_by=partition_by).frame


def read_saved_results(results: Sequence[Saved]) -> DataFrame:
    """Read saved results that share a schema in a single scan, since a union would grow the query plan."""
    return (
        results[0]
        .spark.read.schema(results[0].schema)
        .parquet(*(result.folder for result in results))
    )


def cleanup_intermediates() -> None:
    """Delete this process's intermediate results. Call this only after every result has been consumed."""
    while _intermediate_folders:
        spark, folder = _intermediate_folders.popitem()[1]
        FileSystem(spark, folder).remove(folder)


def _get_intermediates_folder(spark: SparkSession) -> str:
    root = get_shared_root(spark)
    return _intermediate_folders.setdefault(
        root, (spark, new_folder_path(spark, "intermediates", root))
    )[1]


def _to_arrow(records: Records, schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(records), to_arrow_schema(schema))


def create_small_dataframe(
    spark: SparkSession, records: Records, schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few metadata records via Arrow, so that it needs no Python worker."""
    return spark.createDataFrame(_to_arrow(records, schema), schema)
