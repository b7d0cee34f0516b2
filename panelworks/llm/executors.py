"""Helpers for running this package's batch functions on Spark executors."""

import gc
import io
import uuid
import zipfile
from collections.abc import Callable, Hashable, Iterator, Sequence
from pathlib import Path
from threading import Lock
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelworks.files import FileSystem
from panelworks.llm.frames import other_columns
from panelworks.llm.ragged import iter_text_chunks
from panelworks.session import limit_arrow_batch_size
from panelworks.workspace import get_shared_root

_prepared_applications: set[str] = set()
_prepare_lock = Lock()
_worker_cache: dict[Hashable, Any] = {}

Kept = TypeVar("Kept")


def prepare_executors(spark: SparkSession) -> None:
    """Ship the package to the executors, and limit the Arrow batch size unless the session already sets a limit."""
    limit_arrow_batch_size(spark)
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Make the package importable on all current and future executors. No-op if it was supplied as a zip file."""
    package_dir = Path(__file__).resolve().parents[1]
    sc = spark.sparkContext
    with _prepare_lock:
        if sc.applicationId in _prepared_applications or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(package_dir.parent)), module.read_bytes()
                )
        path = f"{get_shared_root(spark)}/{package_dir.name}-{uuid.uuid4().hex}.zip"
        fs = FileSystem(spark, path)
        fs.create(path, buffer.getvalue())
        sc.addPyFile(fs.qualify(path))
        _prepared_applications.add(sc.applicationId)


def map_batches(
    df: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    prepare_executors(df.sparkSession)
    operator_id = uuid.uuid4()

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        _begin_task(operator_id)
        return function(batches)

    return df.mapInArrow(process_partition, schema)


def with_text_columns(
    docs: DataFrame,
    compute: Callable[[pa.StringArray], Sequence[pa.Array | np.ndarray]],
    schema: str,
) -> DataFrame:
    """Add or replace the columns in ``schema`` by applying ``compute`` to chunks of ``text``.

    Only the text is sent to Python, and only once, regardless of how the new columns are used downstream.
    """
    prepare_executors(docs.sparkSession)
    operator_id = uuid.uuid4()
    output_schema = StructType.fromDDL(schema)
    arrow_type = pa.struct(to_arrow_schema(output_schema))

    @F.arrow_udf(output_schema)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        _begin_task(operator_id)
        for texts in batches:
            for chunk in iter_text_chunks(texts):
                yield pa.StructArray.from_arrays(
                    compute(chunk), output_schema.names
                ).cast(arrow_type)

    # The inline generator blocks predicate pushdown, which would evaluate the UDF a second time.
    return docs.select(
        *other_columns(docs, output_schema.names),
        F.inline(F.array(compute_udf("text"))),
    )


def get_or_build_in_worker(key: Hashable, build: Callable[[], Kept]) -> Kept:
    """Return the result of ``build``, cached across an operator's tasks until the Python worker runs another operator."""
    if key not in _worker_cache:
        _worker_cache[key] = build()
    return _worker_cache[key]


def _begin_task(operator_id: uuid.UUID) -> None:
    if operator_id not in _worker_cache:
        _worker_cache.clear()
        _worker_cache[operator_id] = None
        gc.collect()
    # Let Arrow reuse memory freed by NumPy. With separate allocators, a worker retains the peak memory of both.
    pa.set_memory_pool(pa.system_memory_pool())
    pa.system_memory_pool().release_unused()
