"""Panel composition: participant tags, time zones, sign-up dates and devices."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelworks.functions.text import (
    is_non_empty,
    null_to_empty,
    parse_instant,
    tag_list,
)
from panelworks.operators.graphs import connected_components, assign_group_ids
from panelworks.operators.joins import skew_aware_join
from panelworks.operators.latest import greatest_per_key
from panelworks.operators.snapshots import newest_records


def compute_panel_composition(snapshot: DataFrame) -> DataFrame:
    """Count distinct participants, and those with a login URL, by tag and time zone, by each alone, and overall."""
    participant_tags = (
        snapshot.filter("id IS NOT NULL")
        .select(
            "id",
            F.explode_outer(tag_list("tags")).alias("tag"),
            "time_zone",
            is_non_empty("profile_url").alias("has_url"),
        )
        .fillna("")
    )
    # After fillna, a null can only mean that the grouping set excludes the column.
    grouping_sets = [
        ("id", "tag", "time_zone"),
        ("id", "tag"),
        ("id", "time_zone"),
        ("id",),
    ]
    participants = participant_tags.groupingSets(
        grouping_sets, "id", "tag", "time_zone"
    ).agg(F.bool_or("has_url").alias("has_url"))
    # A placeholder row with a null id ensures a grand total row even when the panel is empty.
    placeholder_df = snapshot.sparkSession.sql("SELECT false AS has_url")
    grain = (
        F.when(F.isnull("tag") & F.isnull("time_zone"), "total")
        .when(F.isnull("tag"), "zone")
        .when(F.isnull("time_zone"), "tag")
        .otherwise("tag_zone")
    )
    return (
        participants.unionByName(placeholder_df, allowMissingColumns=True)
        .groupBy(
            grain.alias("grain"),
            null_to_empty("tag").alias("tag"),
            null_to_empty("time_zone").alias("time_zone"),
        )
        .agg(
            F.count("id").alias("participants"), F.count_if("has_url").alias("with_url")
        )
    )


def _valid_time_zone_or_utc(spark: SparkSession) -> Column:
    """Return ``time_zone`` if it is a regional IANA id known to the JVM, which does the conversion, else UTC."""
    jvm = spark._jvm
    zone_ids = jvm.java.lang.String.join(
        ",", jvm.java.time.ZoneId.getAvailableZoneIds()
    ).split(",")
    regional_zone_ids = tuple(
        sorted(
            zone_id
            for zone_id in zone_ids
            if "/" in zone_id and not zone_id.startswith("SystemV/")
        )
    )
    return F.expr(f"if(time_zone IN {regional_zone_ids}, time_zone, 'UTC')")


def count_signups_by_local_day(records: DataFrame) -> DataFrame:
    """Count sign-ups per time zone and local date, with running totals. Unparseable timestamps are excluded."""
    signups = newest_records(records, "time_zone", "created_at").select(
        _valid_time_zone_or_utc(records.sparkSession).alias("zone_name"),
        parse_instant("created_at").alias("signed_up_at"),
    )
    local_date = F.convert_timezone(
        F.lit("UTC"), F.col("zone_name"), "signed_up_at"
    ).cast("date")
    daily_counts = signups.groupBy("zone_name", local_date.alias("local_date")).agg(
        F.count("signed_up_at").alias("signups")
    )
    running_total = F.sum("signups").over(
        Window.partitionBy("zone_name").orderBy("local_date")
    )
    return daily_counts.filter("signups > 0").withColumn(
        "signups_so_far", running_total
    )


def get_current_devices(records: DataFrame) -> DataFrame:
    """Return one row per device in each participant's latest record, with the device's holder count."""
    device_entries = (
        newest_records(records, "devices")
        .select("id", F.posexplode("devices").alias("position", "device"))
        .filter("device.id IS NOT NULL")
        .selectExpr(
            "id", "device.id AS device_id", "-position AS earliness", "device.platform"
        )
    )
    devices = greatest_per_key(device_entries, ["id", "device_id"], ["earliness"])
    holder_counts = devices.groupBy("device_id").agg(F.count("*").alias("holders"))
    return skew_aware_join(
        devices, holder_counts.filter("holders > 1"), "device_id"
    ).selectExpr(
        "id",
        "device_id",
        "1 - earliness AS item_no",
        "platform",
        "coalesce(holders, 1) AS holders",
    )


def find_linked_participants(records: DataFrame) -> DataFrame:
    """Assign each participant to a connected component, linking them by shared devices across all records."""
    records_with_id = records.filter("id IS NOT NULL")
    participant_devices = (
        records_with_id.select("id", F.explode("devices.id").alias("device_id"))
        .dropna()
        .distinct()
    )
    shared_devices = (
        participant_devices.groupBy("device_id")
        .agg(F.min("id").alias("first_holder"), F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    # An edge from each holder to the lowest id connects a device's holders without generating all pairs.
    edges = skew_aware_join(
        participant_devices, shared_devices, "device_id", "inner"
    ).selectExpr("id AS src", "first_holder AS dst")
    groups = assign_group_ids(connected_components(edges)).withColumnRenamed(
        "node", "id"
    )
    return (
        records_with_id.select("id")
        .distinct()
        .join(groups, "id", "left")
        .selectExpr(
            "id",
            "coalesce(group_id, id) AS group_id",
            "coalesce(group_size, 1) AS group_size",
        )
    )
