"""Audit stored API traffic for response validity, pull completeness, signatures and schema drift."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelworks.functions.hmac import hmac_sha256
from panelworks.functions.json import as_integer, json_type
from panelworks.functions.times import SECOND, epoch_micros, floor_div
from panelworks.operators.joins import skew_aware_join
from panelworks.operators.responses import (
    OK,
    counted_pages,
    decode_responses,
    json_records,
)
from panelworks.signing import NONCE_LETTERS, Credentials
from panelworks.workspace import materialize


def classify_responses(responses: DataFrame) -> DataFrame:
    """Return each response's verdict, record count, body (unless OK) and whether a refetch superseded it."""
    classified = decode_responses(responses, "STRUCT<>").select(
        "response_id",
        "pull_date",
        "page",
        "http_status",
        "verdict",
        F.array_size("records").alias("record_count"),
        F.when(F.col("verdict") != OK, F.col("body")).alias("body"),
    )
    latest_ids = responses.groupBy("pull_date", "page").agg(
        F.max("response_id").alias("newest_id")
    )
    return skew_aware_join(classified, latest_ids, ["pull_date", "page"]).select(
        *classified.columns, F.expr("response_id < newest_id").alias("superseded")
    )


def pull_completeness(responses: DataFrame) -> DataFrame:
    """Count missing pages, records without an ID and IDs duplicated across pages for each pull."""
    decoded = decode_responses(responses, "STRUCT<id: VARIANT>")
    ids = F.transform("records", lambda record: as_integer(record["id"]))
    pages = materialize(
        counted_pages(
            decoded.select("pull_date", "page", "response_id", ids.alias("ids"))
        )
    )

    is_usable = F.col("ids").isNotNull()
    expected_pages = F.greatest(F.max("page"), F.lit(0))
    page_stats = pages.groupBy("pull_date").agg(
        F.count_if(is_usable).alias("usable_pages"),
        (expected_pages - F.count_if(is_usable & (F.col("page") >= 1))).alias(
            "missing_pages"
        ),
        F.sum(F.array_size("ids")).alias("records"),
        F.sum(F.array_size(F.filter("ids", lambda value: value.isNull()))).alias(
            "missing_ids"
        ),
    )
    id_stats = (
        pages.select("pull_date", "page", F.explode("ids").alias("id"))
        .filter("id IS NOT NULL")
        .groupBy("pull_date", "id")
        .agg((F.min("page") != F.max("page")).alias("on_several_pages"))
        .groupBy("pull_date")
        .agg(
            F.count("*").alias("distinct_ids"),
            F.count_if("on_several_pages").alias("ids_on_several_pages"),
        )
    )
    return page_stats.join(id_stats, "pull_date", "left").fillna(0)


def audit_signatures(responses: DataFrame, credentials: Credentials) -> DataFrame:
    """Validate each stored request's nonce and signature, flag nonce reuse and measure clock skew."""
    nonce = F.col("nonce")
    message = F.encode(
        F.concat(F.col("signed_epoch").cast("string"), nonce), "ISO-8859-1"
    )
    expected_signature = hmac_sha256(responses.sparkSession, credentials.key, message)
    validated = responses.select(
        "response_id",
        "http_status",
        "nonce",
        nonce.rlike(rf"\A[A-Za-z]{{{NONCE_LETTERS}}}\z").alias("nonce_ok"),
        F.when(
            ~nonce.rlike(r"[^\x00-\xFF]"), F.col("signature") == expected_signature
        ).alias("signature_ok"),
        F.try_subtract(
            "signed_epoch", floor_div(epoch_micros("requested_at"), SECOND)
        ).alias("skew_seconds"),
    )
    reused_nonces = (
        responses.groupBy("nonce")
        .agg(F.min("response_id").alias("first_use"), F.count("*").alias("uses"))
        .filter("uses > 1")
    )
    return (
        skew_aware_join(validated, reused_nonces, "nonce")
        .withColumn("nonce_reused", F.expr("response_id > first_use"))
        .select(
            "response_id",
            "http_status",
            "nonce_ok",
            "signature_ok",
            "nonce_reused",
            "skew_seconds",
        )
        .fillna(False)
    )


def detect_schema_drift(responses: DataFrame) -> DataFrame:
    """Count records per pull, field and JSON type, and flag field/type pairs seen for the first time."""
    objects = json_records(responses, "MAP<STRING, VARIANT>", strict=False).filter(
        "record IS NOT NULL"
    )
    fields = objects.select(
        "pull_date", F.posexplode_outer("record").alias("position", "field", "value")
    )
    # Each object explodes to exactly one row at position 0 (null if empty), so this pass also counts objects.
    field_counts = materialize(
        fields.groupBy(
            "pull_date", "field", json_type(F.col("value")).alias("json_type")
        ).agg(
            F.count("*").alias("records"),
            F.count_if(F.zeroifnull("position") == 0).alias("first_rows"),
        )
    )
    pull_sizes = field_counts.groupBy("pull_date").agg(
        F.sum("first_rows").alias("objects")
    )
    first_seen = F.min("pull_date").over(Window.partitionBy("field", "json_type"))
    return skew_aware_join(
        field_counts.filter("field IS NOT NULL"), pull_sizes, "pull_date"
    ).select(
        "pull_date",
        "field",
        "json_type",
        "records",
        F.expr("records / objects").alias("share"),
        (F.col("pull_date") == first_seen).alias("is_new"),
    )
