"""Landing directories, which store raw API responses as text files before parsing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelworks.schemas import BIGINT, DATE, INT, STRING, struct

LANDED_RESPONSE_SCHEMA = struct(
    response_id=BIGINT, pull_date=DATE, page=INT, http_status=INT, body=STRING
)


def land_responses(responses: DataFrame, landing_dir: str) -> None:
    """Append responses to ``landing_dir`` as JSON Lines, partitioned by ``pull_date``.

    The body is stored as a string field, so malformed bodies are preserved and large files can be
    split across tasks. Nonces and signatures are not written.
    """
    responses.select(LANDED_RESPONSE_SCHEMA.names).write.partitionBy("pull_date").json(
        landing_dir, mode="append"
    )


def read_landed_responses(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read the responses in ``landing_dir``. A corrupt line fails the read instead of being silently lost."""
    return spark.read.option("maxStringLen", 2**31 - 1).json(
        landing_dir, LANDED_RESPONSE_SCHEMA, mode="FAILFAST"
    )


def read_body_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read ``pull_date=<day>/<page>.json`` bodies saved by another client, treating them as HTTP 200 responses."""
    files = spark.read.schema(struct(value=STRING, pull_date=DATE)).text(
        landing_dir, wholetext=True, pathGlobFilter="*.json"
    )
    page = F.substring_index("_metadata.file_name", ".", 1).cast("int")
    return files.select(
        F.xxhash64("_metadata.file_path").alias("response_id"),
        "pull_date",
        page.alias("page"),
        F.lit(200).alias("http_status"),
        F.col("value").alias("body"),
    )
