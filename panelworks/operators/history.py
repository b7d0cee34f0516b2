"""Analysis of panel changes over time, based on historical snapshots.

Rows are first deduplicated by participant and load. Each participant's row count is then bounded
by the number of loads, so per-participant windows and arrays are safe.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelworks.functions.text import is_non_empty
from panelworks.operators.dates import broadcast_days, with_adjacent_days, sorted_dates
from panelworks.operators.latest import greatest_per_key
from panelworks.operators.ordered import get_min_slice_rows, get_sample_fraction
from panelworks.schemas import PARTICIPANT_VALUE_COLUMNS
from panelworks.workspace import materialize


def build_load_calendar(history: DataFrame) -> DataFrame:
    """Return each load's ``position`` and the dates of the previous and next loads."""
    loads = with_adjacent_days(history.select("import_date").distinct(), "import_date")
    return loads.selectExpr(
        "import_date",
        "position",
        "previous.import_date AS previous_date",
        "next.import_date AS next_date",
    )


def _sample_id_counts(history: DataFrame) -> DataFrame:
    """Count rows by ``import_date`` and sampled ``id``. Unsampled rows get a null ID, so every load appears."""
    is_sampled = F.rand(seed=0) < get_sample_fraction(history.sparkSession)
    return (
        history.select("import_date", F.when(is_sampled, F.col("id")).alias("id"))
        .groupBy("import_date", "id")
        .count()
    )


def _find_skewed_ids(sample_counts: DataFrame) -> list[int]:
    """Return IDs with too many rows for one task, largest first, capped at twice the shuffle partition count."""
    spark = sample_counts.sparkSession
    estimated_counts = (
        sample_counts.filter("id IS NOT NULL")
        .groupBy("id")
        .agg((F.sum("count") / get_sample_fraction(spark)).alias("rows"))
    )
    skewed_ids = estimated_counts.filter(
        F.col("rows") > get_min_slice_rows(spark)
    ).orderBy(F.desc("rows"))
    return [
        row.id
        for row in skewed_ids.take(
            2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
    ]


def get_participant_loads(history: DataFrame) -> DataFrame:
    """Return one row per participant and load, with the columns from ``build_load_calendar``.

    The output is partitioned by ``id`` and sorted by ``import_date``, so a matching window needs no
    further shuffle or sort. Only skewed IDs are deduplicated in a separate shuffle first. Which IDs
    are treated as skewed affects task balance, never the result.
    """

    def deduplicate_per_load(df: DataFrame) -> DataFrame:
        return greatest_per_key(df, ["id", "import_date"], PARTICIPANT_VALUE_COLUMNS)

    sample_counts = materialize(_sample_id_counts(history))
    rows_with_id = history.filter("id IS NOT NULL")
    is_skewed = F.col("id").isin(_find_skewed_ids(sample_counts))
    balanced = rows_with_id.filter(~is_skewed).unionByName(
        deduplicate_per_load(rows_with_id.filter(is_skewed))
    )
    return deduplicate_per_load(balanced.repartition("id")).join(
        broadcast_days(build_load_calendar(sample_counts)), "import_date"
    )


def participant_versions(history: DataFrame) -> DataFrame:
    """Build a type 2 slowly changing dimension: one row per range of consecutive loads with unchanged values."""
    load_window = Window.partitionBy("id").orderBy("import_date")
    values = F.struct(*PARTICIPANT_VALUE_COLUMNS)
    unbounded_window = load_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    flagged_loads = get_participant_loads(history).withColumns(
        {
            "changed": ~F.lag(values).over(load_window).eqNullSafe(values),
            "previous_end": F.lag("next_date").over(load_window),
            "last_end": F.last("next_date").over(unbounded_window),
        }
    )
    # A version ends with the record preceding the next version, or else with the participant's last record.
    return flagged_loads.filter(
        "changed OR previous_end IS DISTINCT FROM import_date"
    ).select(
        "id",
        F.row_number().over(load_window).alias("version_no"),
        F.col("import_date").alias("valid_from"),
        F.coalesce(F.lead("previous_end").over(load_window), "last_end").alias(
            "valid_to"
        ),
        *PARTICIPANT_VALUE_COLUMNS,
    )


def _collect_load_dates(history: DataFrame) -> DataFrame:
    """Collect each participant's distinct load ``dates`` in ascending order."""
    rows_with_id = history.filter("id IS NOT NULL")
    return rows_with_id.groupBy("id").agg(
        F.sort_array(F.collect_set("import_date")).alias("dates")
    )


def panel_churn(history: DataFrame) -> DataFrame:
    """For each load, count the participants who joined, stayed, returned or left since the previous load."""
    transitions = F.transform(
        "dates",
        lambda day, i: F.struct(
            day.alias("import_date"), F.get("dates", i - 1).alias("last_seen")
        ),
    )
    transition_counts = (
        _collect_load_dates(history)
        .select(F.inline(transitions))
        .groupBy("import_date", "last_seen")
        .count()
    )

    def count_ids(condition: str) -> Column:
        return F.zeroifnull(F.sum(F.when(F.expr(condition), F.col("count"))))

    loads = (
        build_load_calendar(history)
        .join(transition_counts, "import_date", "left")
        .groupBy("import_date")
        .agg(
            count_ids("true").alias("active_ids"),
            count_ids("last_seen IS NULL").alias("joined_ids"),
            count_ids("last_seen = previous_date").alias("stayed_ids"),
            count_ids("last_seen < previous_date").alias("returned_ids"),
        )
    )
    left_ids = F.zeroifnull("previous.active_ids") - F.col("stayed_ids")
    return with_adjacent_days(loads, "import_date").select(
        *loads.columns, left_ids.alias("left_ids")
    )


def cohort_retention(history: DataFrame) -> DataFrame:
    """Compute each cohort's retention at every load from its first onward, including zero counts."""
    retained_counts = (
        _collect_load_dates(history)
        .select(
            F.get("dates", 0).alias("cohort_date"),
            F.explode("dates").alias("import_date"),
        )
        .groupBy("cohort_date", "import_date")
        .count()
    )
    cohorts = retained_counts.groupBy("cohort_date").agg(
        F.map_from_entries(F.collect_list(F.struct("import_date", "count"))).alias(
            "present"
        )
    )
    cohort_loads = F.filter("loads", lambda day: day >= F.col("cohort_date"))
    retention_curve = F.transform(
        cohort_loads,
        lambda day: F.struct(
            day.alias("import_date"),
            F.try_element_at("present", "cohort_date").alias("cohort_size"),
            F.coalesce(F.try_element_at("present", day), F.lit(0)).alias("retained"),
        ),
    )
    return (
        cohorts.withColumn("loads", sorted_dates(history, "import_date"))
        .select("cohort_date", F.inline(retention_curve))
        .withColumn("retention", F.expr("retained / cohort_size"))
    )


def check_load_quality(history: DataFrame, tolerance_percent: int = 10) -> DataFrame:
    """Count missing values and duplicate IDs per load, and flag row count changes that exceed the tolerance."""
    values = F.struct(*PARTICIPANT_VALUE_COLUMNS)
    id_stats = history.groupBy("import_date", "id").agg(
        F.count("*").alias("copies"),
        F.count_if(~is_non_empty("profile_url")).alias("missing_urls"),
        (F.min(values) != F.max(values)).alias("conflicting"),
    )
    load_stats = id_stats.groupBy("import_date").agg(
        F.sum("copies").alias("row_count"),
        F.expr("sum(if(id IS NULL, copies, 0))").alias("null_ids"),
        F.sum("missing_urls").alias("missing_urls"),
        F.count("id").alias("distinct_ids"),
        F.expr("count(id) FILTER (WHERE copies > 1)").alias("repeated_ids"),
        F.expr("count(id) FILTER (WHERE conflicting)").alias("conflicting_ids"),
    )
    previous_rows = F.col("previous.row_count")
    exceeds_tolerance = (
        F.abs(F.col("row_count") - previous_rows) * 100
        > previous_rows * tolerance_percent
    )
    return with_adjacent_days(load_stats, "import_date").select(
        *load_stats.columns,
        previous_rows.alias("previous_rows"),
        F.coalesce(exceeds_tolerance, F.lit(False)).alias("suspect"),
    )


def shared_login_urls(history: DataFrame) -> DataFrame:
    """Find login URLs assigned to more than one participant, within a load or across loads."""
    url_assignments = history.filter(
        F.col("id").isNotNull() & is_non_empty("profile_url")
    )
    # Use grouping sets to count participants and dates in a single scan.
    url_groups = url_assignments.groupingSets(
        [("profile_url", "id"), ("profile_url", "import_date")],
        "profile_url",
        "id",
        "import_date",
    ).agg((F.min("id") != F.max("id")).alias("shared"))
    return (
        url_groups.groupBy("profile_url")
        .agg(
            F.count("id").alias("holders"),
            F.min("id").alias("least_id"),
            F.min("import_date").alias("first_date"),
            F.max("import_date").alias("last_date"),
            F.count_if("shared").alias("shared_dates"),
        )
        .filter("holders > 1")
    )
