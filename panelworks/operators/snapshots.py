"""Shaping decoded participant records into snapshot rows, and accounting for loads."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelworks.functions.arrays import first_match
from panelworks.functions.times import floor_div
from panelworks.operators.latest import greatest_per_key
from panelworks.schemas import PARTICIPANT_VALUE_COLUMNS, SNAPSHOT

# The configuration parameter that holds a participant's personal login URL.
LOGIN_URL_PARAMETER = "configurator_login_url"

_BATCHES_PER_BLOCK = 10_000


def extract_login_url(links: Column) -> Column:
    return first_match(links["configuration_parameters"], LOGIN_URL_PARAMETER)


def with_parameter_columns(
    records: DataFrame, parameters: Mapping[str, str]
) -> DataFrame:
    """Add a column for each entry of ``parameters``, which maps column names to parameter ids."""
    entries = F.col("links.configuration_parameters")
    return records.withColumns(
        {name: first_match(entries, key) for name, key in parameters.items()}
    )


def with_import_date(rows: DataFrame, import_date: date | None = None) -> DataFrame:
    """Give all rows one ``import_date``. Today is read once, so a load across midnight keeps one date."""
    return rows.withColumn("import_date", F.lit(import_date or date.today()))


def conform_columns(
    rows: DataFrame, columns: Sequence[str], renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Apply ``renames``, then keep exactly ``columns`` in that order. A missing one is an error."""
    renamed = rows.withColumnsRenamed(dict(renames or {}))
    missing = [name for name in columns if name not in renamed.columns]
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}")
    return renamed.select(*columns)


def build_snapshot(records: DataFrame, import_date: date | None = None) -> DataFrame:
    """One snapshot row per decoded record, without a shuffle."""
    required = conform_columns(
        records, ["id", "tags", "time_zone", "created_at", "links"]
    )
    with_url = required.withColumn("profile_url", extract_login_url(F.col("links")))
    return conform_columns(with_import_date(with_url, import_date), SNAPSHOT.names)


def newest_records(records: DataFrame, *columns: str) -> DataFrame:
    """Per participant, the record fetched last, reduced to ``columns``; these may name ``profile_url``."""
    identified = records.filter("id IS NOT NULL").withColumn(
        "profile_url", extract_login_url(F.col("links"))
    )
    narrow = identified.select("id", "record_id", "fetched_at", *columns)
    return greatest_per_key(narrow, ["id"], ["fetched_at", "record_id"])


def snapshot_diff(snapshot: DataFrame, records: DataFrame) -> DataFrame:
    """The participants that a refresh from ``records`` would add, remove or change, and in what."""
    stored = greatest_per_key(
        snapshot.filter("id IS NOT NULL"),
        ["id"],
        ["import_date", *PARTICIPANT_VALUE_COLUMNS],
    )
    old = stored.select("id", F.struct(*PARTICIPANT_VALUE_COLUMNS).alias("old"))
    new = newest_records(records, *PARTICIPANT_VALUE_COLUMNS).select(
        "id", F.struct(*PARTICIPANT_VALUE_COLUMNS).alias("new")
    )
    differing = [
        F.when(F.expr(f"old.{name} IS DISTINCT FROM new.{name}"), name)
        for name in PARTICIPANT_VALUE_COLUMNS
    ]
    change_kind = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .otherwise("changed")
    )
    return (
        old.join(new, "id", "full")
        .filter("old IS DISTINCT FROM new")
        .select(
            "id",
            change_kind.alias("change_kind"),
            F.when(change_kind == "changed", F.concat_ws(",", *differing)).alias(
                "changed_columns"
            ),
        )
    )


def count_rows_per_load(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``total_rows`` of each load, where the ``by`` columns tell loads apart."""
    return rows.groupBy(*by).agg(F.count("*").alias("total_rows"))


def compute_insert_batches(
    rows: DataFrame, by: Sequence[str], batch_rows: int
) -> DataFrame:
    """The insert batches that each load is cut into; only the last of a load may be short.

    They follow from the row count alone, so no row is numbered or sorted. A load's batch numbers
    are dealt out in blocks, so one huge load is listed by many tasks.
    """
    if batch_rows < 1:
        raise ValueError("batch_rows must be positive")
    loads = count_rows_per_load(rows, by).filter("total_rows > 0")
    last_batch = floor_div(F.col("total_rows") - 1, batch_rows) + 1
    blocks = loads.withColumn(
        "first_batch",
        F.explode(F.sequence(F.lit(1), last_batch, F.lit(_BATCHES_PER_BLOCK))),
    )
    block = F.sequence(
        "first_batch",
        F.least(F.col("first_batch") + (_BATCHES_PER_BLOCK - 1), last_batch),
    )
    spread = blocks.repartition(
        rows.sparkSession.sparkContext.defaultParallelism, *by, "first_batch"
    )
    rows_so_far = F.least(F.col("batch_no") * batch_rows, F.col("total_rows"))
    return spread.withColumn("batch_no", F.explode(block)).select(
        *by,
        "batch_no",
        (rows_so_far - (F.col("batch_no") - 1) * batch_rows).alias("batch_rows"),
        rows_so_far.alias("rows_so_far"),
        "total_rows",
    )
