"""SparkSession creation and configuration helpers."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

DEFAULT_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    # Graph iterations and micro-batches repeatedly plan similar queries. To reduce that overhead, skip
    # call site capture for column expressions, shorten plan strings, and cache and share generated code.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
}
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_config_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit ``master`` under ``spark-submit``, which supplies it.

    ``DEFAULT_CONFIG`` applies only to keys that neither ``settings`` nor the cluster configuration sets.
    """
    builder = SparkSession.builder.appName("panelworks").config(
        map={**_STARTUP_CONFIG, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    defaults = dict(DEFAULT_CONFIG)
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
        # Local files are cheap to open, so even small files are worth splitting across cores.
        defaults["spark.sql.files.openCostInBytes"] = "512k"
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def temporary_settings(
    spark: SparkSession, defaults: Mapping[str, str], overrides: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``overrides``, plus ``defaults`` for unset keys, and restore the previous configuration on exit."""
    with _config_lock:
        previous_config = {
            key: spark.conf.get(key, None) for key in (*defaults, *overrides)
        }
        try:
            for key, value in previous_config.items():
                spark.conf.set(key, overrides.get(key) or value or defaults[key])
            yield
        finally:
            for key, value in previous_config.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already sets a limit.

    Spark's default suits narrow rows. With long strings, each task would hold several 64 MB copies off-heap.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, "8m")


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"
