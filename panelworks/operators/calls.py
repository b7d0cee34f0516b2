"""Validate and apply queued calls that insert or update runs in the ledger."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelworks.functions.json import (
    allow_repeated_keys,
    as_integer,
    as_string,
    as_text,
    decode_object,
)
from panelworks.operators.joins import skew_aware_join
from panelworks.operators.latest import greatest_per_key
from panelworks.schemas import RUN_LOG

INSERT = "insert"
UPDATE = "update"

# Keys required in every call. Order matters: only the first missing key is reported.
REQUIRED_KEYS = ("logTaskID", "statusFlag", "logMsg", "logID")


def validate_run_records(calls: DataFrame) -> DataFrame:
    """Return one row per call with its decoded arguments and first validation ``error``, if any.

    Checks only that the required keys are present and that updates specify a run ID. Values of the
    wrong JSON type decode to null.
    """
    allow_repeated_keys(calls.sparkSession)
    arguments = decode_object(
        F.col("args"), ", ".join(f"{key}: VARIANT" for key in REQUIRED_KEYS)
    )
    is_update_without_id = (F.col("call_kind") == UPDATE) & F.is_variant_null(
        "arguments.logID"
    )
    error = F.coalesce(
        F.when(F.isnull("arguments"), "bad arguments"),
        *(
            F.when(F.isnull(f"arguments.{key}"), f"{key} not found!")
            for key in REQUIRED_KEYS
        ),
        F.when(is_update_without_id, "logID is blank!"),
    )
    return (
        calls.distinct()
        .withColumn("arguments", arguments)
        .select(
            *calls.columns,
            as_text(F.col("arguments.logID")).alias("log_id"),
            as_integer(F.col("arguments.logTaskID")).alias("task_id"),
            as_integer(F.col("arguments.statusFlag"), "int").alias("status"),
            as_string(F.col("arguments.logMsg")).alias("message"),
            error.alias("error"),
        )
    )


def build_runs_from_inserts(inserts: DataFrame) -> DataFrame:
    """Build a run for each valid insert call. Its UUID is derived from the call, so retries are idempotent."""
    digest = F.sha1(
        F.concat_ws(" ", "call_id", F.col("called_at").cast("string"), "args")
    )
    name_based_uuid = F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12}).*", "$1-$2-5$3-8$4-$5"
    )
    return inserts.withColumns(
        {"log_id": name_based_uuid, "started_at": F.col("called_at")}
    ).select("call_id", *RUN_LOG.names)


def apply_updates(run_log: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply each run's latest valid update call to the ledger and add an ``updated`` flag.

    Run IDs are matched case-insensitively because databases format UUIDs in either case.
    """
    keyed_updates = updates.selectExpr(
        "lower(log_id) AS run_key",
        "called_at",
        "call_id",
        "struct(status, message) AS change",
    )
    latest_updates = greatest_per_key(
        keyed_updates, ["run_key"], ["called_at", "call_id"]
    )
    return skew_aware_join(
        run_log.withColumn("run_key", F.lower("log_id")), latest_updates, "run_key"
    ).selectExpr(
        "log_id",
        "task_id",
        "started_at",
        "if(change IS NULL, status, change.status) AS status",
        "if(change IS NULL, message, change.message) AS message",
        "change IS NOT NULL AS updated",
    )
