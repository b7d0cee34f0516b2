"""Approximate aggregations that shuffle fixed-size, mergeable sketches instead of rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelworks.functions.text import null_to_empty
from panelworks.functions.times import SECOND, day_of
from panelworks.operators.durations import get_run_durations
from panelworks.operators.reports import with_team
from panelworks.statuses import FAILED
from panelworks.workspace import save

# 2^14 HyperLogLog registers give a standard error of 0.8 percent; small sets are counted almost exactly.
_REACH_PRECISION = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000
_QUANTILES = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}
# A frequent-items sketch with m counters has a count error of at most 3.5 / m of the total row count.
_COUNTERS_PER_ITEM = 10
# Merge the per-partition sketches in this many groups to avoid a single-task bottleneck.
_SKETCH_MERGE_PARTITIONS = 256


def estimate_panel_reach(history: DataFrame, days: int = 28) -> DataFrame:
    """Estimate distinct participants over the trailing ``days`` for each load and time zone."""
    load_sketches = (
        history.filter("id IS NOT NULL")
        .groupBy("import_date", null_to_empty("time_zone").alias("time_zone"))
        .agg(F.hll_sketch_agg("id", _REACH_PRECISION).alias("ids"))
    )
    trailing_window = (
        Window.partitionBy("time_zone")
        .orderBy(F.unix_date("import_date"))
        .rangeBetween(1 - days, 0)
    )
    return load_sketches.select(
        "import_date",
        "time_zone",
        F.hll_sketch_estimate(F.hll_union_agg("ids").over(trailing_window)).alias(
            "reach"
        ),
        F.count("*").over(trailing_window).alias("loads"),
    )


def estimate_duration_quantiles(events: DataFrame, tasks: DataFrame) -> DataFrame:
    """Count completed runs and estimate their p50, p95 and p99 durations per team and day."""
    quantiles = F.percentile_approx(
        F.col("micros") / SECOND, list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        with_team(get_run_durations(events), tasks)
        .groupBy("team", day_of("started_at").alias("run_date"))
        .agg(F.count("*").alias("runs"), quantiles.alias("quantiles"))
        .withColumns(
            {name: F.col("quantiles")[index] for index, name in enumerate(_QUANTILES)}
        )
        .drop("quantiles")
    )


def find_frequent_errors(run_log: DataFrame, inverse_support: int = 1_000) -> DataFrame:
    """Find messages that occur in at least ``1 / inverse_support`` of the failed runs that have a message.

    A sketch of message hashes selects fewer than ``10 * inverse_support`` candidates, including every
    heavy hitter. Only the candidates are counted, so the long tail of rare messages is never shuffled.
    """
    failures = run_log.filter(F.col("status") == FAILED).select("message").dropna()
    hashed_messages = failures.withColumn("item", F.xxhash64("message"))
    num_counters = inverse_support * _COUNTERS_PER_ITEM
    sketches = hashed_messages.groupBy(
        F.pmod(F.spark_partition_id(), F.lit(_SKETCH_MERGE_PARTITIONS)).alias("merger")
    ).agg(
        F.expr(f"approx_top_k(item, {num_counters}, {num_counters})").alias("items"),
        F.count("*").alias("failures"),
    )
    saved_sketches = save(sketches, failures=F.zeroifnull(F.sum("failures")))
    failure_count = saved_sketches.metrics["failures"]
    estimates = (
        saved_sketches.frame.select(F.inline("items"))
        .groupBy("item")
        .agg(F.sum("count").alias("estimate"))
    )
    candidates = estimates.filter(
        F.col("estimate") * (2 * inverse_support) >= failure_count
    )
    return (
        hashed_messages.join(F.broadcast(candidates), "item", "left_semi")
        .groupBy("message")
        .agg(F.count("*").alias("estimated_runs"))
        .filter(F.col("estimated_runs") * inverse_support >= failure_count)
    )
