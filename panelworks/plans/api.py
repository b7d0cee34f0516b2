"""Jobs that fetch, decode and audit API responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelworks.operators import api_audit, responses
from panelworks.plans.outputs import OutputTables
from panelworks.session import temporary_settings
from panelworks.signing import Credentials
from panelworks.sources import rest
from panelworks.sources.datasets import read_table
from panelworks.sources.landing import land_responses, read_landed_responses
from panelworks.sources.sandbox import DEMO_CREDENTIALS, sandbox_endpoint
from panelworks.workspace import materialize, new_folder_path

_QUARANTINED = ("response_id", "pull_date", "page", "http_status", "verdict", "body")
# Let a task write two partition directories without sorting first; Spark sorts once this many files are open.
_UNSORTED_WRITE = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


def _scan_sandbox(spark: SparkSession, data_dir: str) -> rest.ScanResults:
    saved_pages = responses.counted_pages(read_table(spark, data_dir, "api_responses"))
    endpoint = sandbox_endpoint(connections=spark.sparkContext.defaultParallelism)
    return rest.run_scans(
        saved_pages.select("pull_date", "page", "http_status", "body"),
        endpoint,
        ["pull_date"],
    )


def rest_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch every saved pull from the sandbox and return its page counts and first failed page."""
    return _scan_sandbox(spark, data_dir).outcomes


def signed_rest_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fetch every saved pull from the sandbox and return the pages of pulls with only HTTP 200 responses.

    The other pulls are written to the ``failed_scans`` table, each with a failing HTTP status.
    """
    scans = _scan_sandbox(spark, data_dir)
    OutputTables(spark, output_dir).table("failed_scans").replace(
        scans.outcomes.filter("refused_pages > 0")
    )
    return scans.pages


def json_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return a flattened row, including the login URL, for each record in the valid saved responses.

    Invalid responses are written to the ``quarantine`` table with the reason.
    """
    raw_responses = read_table(spark, data_dir, "api_responses")
    OutputTables(spark, output_dir).table("quarantine").replace(
        responses.unusable_responses(raw_responses).select(*_QUARANTINED)
    )
    records = responses.json_records(raw_responses, strict=False).withColumn(
        "record", responses.flat_record(F.col("record"))
    )
    return records.select("response_id", "pull_date", "page", "item_no", "record.*")


def response_file_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land the saved responses as text files and parse them into one typed row per record.

    Invalid responses are written to the ``quarantine`` table with the reason.
    """
    outputs = OutputTables(spark, output_dir)
    landing_dir = new_folder_path(spark, "landing", parent=outputs.folder)
    land_responses(read_table(spark, data_dir, "api_responses"), landing_dir)
    decoded_df = responses.decode_outlines(read_landed_responses(spark, landing_dir))
    is_invalid = F.col("verdict") != responses.OK
    classified_df = decoded_df.withColumns(
        {"body": F.when(is_invalid, F.col("body")), "unusable": is_invalid}
    )
    with temporary_settings(spark, defaults=_UNSORTED_WRITE, overrides={}):
        parsed_df = materialize(classified_df, partition_by="unusable")
    outputs.table("quarantine").replace(
        parsed_df.filter("unusable").select(*_QUARANTINED)
    )
    return responses.explode_records(parsed_df.filter("NOT unusable")).select(
        "response_id", "item_no", "record.*"
    )


def response_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify every saved response and write the invalid ones to the ``quarantine`` table."""
    classified_df = materialize(
        api_audit.classify_responses(read_table(spark, data_dir, "api_responses"))
    )
    invalid_df = classified_df.filter(F.col("verdict") != responses.OK).select(
        *_QUARANTINED
    )
    OutputTables(spark, output_dir).table("quarantine").replace(invalid_df)
    return classified_df.drop("http_status", "body")


def pull_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each pull for missing pages, records without an id and ids duplicated across pages."""
    return api_audit.pull_completeness(read_table(spark, data_dir, "api_responses"))


def request_signature_audit(
    spark: SparkSession, data_dir: str, credentials: Credentials = DEMO_CREDENTIALS
) -> DataFrame:
    """Check each saved request's nonce, signature and clock skew to diagnose rejected calls."""
    return api_audit.audit_signatures(
        read_table(spark, data_dir, "api_responses"), credentials
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys and JSON types observed in each pull, flagging new ones."""
    return api_audit.detect_schema_drift(read_table(spark, data_dir, "api_responses"))
