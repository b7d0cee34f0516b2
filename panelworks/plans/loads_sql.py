"""DuckDB reference queries for the jobs in ``loads``."""

from panelworks.plans.shared_sql import RECORDS_WITH_URL

FIRST_MATCH = f"WITH {RECORDS_WITH_URL} SELECT record_id, id, profile_url FROM records"

CONFIGURATION_PARAMETERS_WIDE = f"""
WITH {RECORDS_WITH_URL}
SELECT DISTINCT record_id, id, profile_url,
       [p.contents FOR p IN links.configuration_parameters IF p.id = 'locale'][1] AS locale,
       [p.contents FOR p IN links.configuration_parameters IF p.id = 'tracker_mode'][1] AS tracker_mode,
       [p.contents FOR p IN links.configuration_parameters IF p.id = 'reward_tier'][1] AS reward_tier,
       [p.contents FOR p IN links.configuration_parameters IF p.id = 'consent_version'][1] AS consent_version
FROM records"""

STAMP_IMPORT_DATE = (
    "SELECT * REPLACE (DATE '2024-03-21' AS import_date) FROM participant_snapshot"
)

CONFORM_COLUMNS = f"""
WITH {RECORDS_WITH_URL}
SELECT fetched_at::DATE AS import_date, id, tags, time_zone, created_at, profile_url FROM records"""

FULL_REFRESH = f"""
WITH {RECORDS_WITH_URL}
SELECT DATE '2024-03-21' AS import_date, id, tags, time_zone, created_at, profile_url FROM records
UNION ALL
SELECT * FROM participant_snapshot WHERE NOT EXISTS (FROM records)"""

BATCHED_APPEND = (
    "SELECT * FROM participant_snapshot UNION ALL SELECT * FROM snapshot_history"
)

KEYED_UPDATE = """
WITH combinations AS (SELECT DISTINCT id, tags, time_zone FROM participant_records WHERE id IS NOT NULL),
updates AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS versions FROM combinations
    QUALIFY row_number() OVER (PARTITION BY id) = 1)
SELECT import_date, id, if(versions = 1, u.tags, t.tags) AS tags,
       if(versions = 1, u.time_zone, t.time_zone) AS time_zone, created_at, profile_url,
       CASE WHEN versions = 1 THEN 'updated' WHEN versions > 1 THEN 'conflict' ELSE 'untouched' END AS outcome
FROM participant_snapshot t LEFT JOIN updates u USING (id)"""

SNAPSHOT_UPSERT = f"""
WITH {RECORDS_WITH_URL}
SELECT fetched_at::DATE AS import_date, id, tags, time_zone, created_at, profile_url,
       if(id IN (SELECT id FROM participant_snapshot), 'updated', 'inserted') AS outcome
FROM newest_records
UNION ALL
SELECT *, 'kept' FROM participant_snapshot ANTI JOIN newest_records USING (id)"""

SNAPSHOT_DIFF = f"""
WITH {RECORDS_WITH_URL},
stored AS (
    SELECT * FROM participant_snapshot WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY import_date DESC, tags DESC, time_zone DESC, created_at DESC, profile_url DESC) = 1),
compared AS (
    SELECT id, CASE WHEN o.id IS NULL THEN 'added' WHEN n.id IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
           concat_ws(',', if(o.tags IS DISTINCT FROM n.tags, 'tags', NULL),
                     if(o.time_zone IS DISTINCT FROM n.time_zone, 'time_zone', NULL),
                     if(o.created_at IS DISTINCT FROM n.created_at, 'created_at', NULL),
                     if(o.profile_url IS DISTINCT FROM n.profile_url, 'profile_url', NULL)) AS differing
    FROM stored o FULL JOIN newest_records n USING (id))
SELECT id, change_kind, if(change_kind = 'changed', differing, NULL) AS changed_columns
FROM compared WHERE change_kind <> 'changed' OR differing <> ''"""

LOAD_ROW_COUNT = (
    "SELECT import_date, count(*) AS total_rows FROM snapshot_history GROUP BY 1"
)

LOAD_BATCH_AUDIT = """
WITH numbered AS (
    SELECT import_date, row_number() OVER one_load AS row_no, count(*) OVER one_load AS total_rows
    FROM snapshot_history WINDOW one_load AS (PARTITION BY import_date))
SELECT import_date, (row_no + 49) // 50 AS batch_no, count(*) AS batch_rows, max(row_no) AS rows_so_far, total_rows
FROM numbered GROUP BY ALL"""
