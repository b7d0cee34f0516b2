"""DuckDB reference queries for the jobs in ``panel``."""

from panelworks.plans.shared_sql import RECORDS_WITH_URL, UPPER_TO_LOWER

_LOAD_CTES = """
loads AS (
    SELECT import_date, row_number() OVER by_date AS load_no, lead(import_date) OVER by_date AS next_date
    FROM (SELECT DISTINCT import_date FROM snapshot_history) WINDOW by_date AS (ORDER BY import_date)),
sightings AS (
    SELECT * FROM snapshot_history JOIN loads USING (import_date) WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id, import_date ORDER BY tags DESC, time_zone DESC, created_at DESC, profile_url DESC) = 1)"""

SNAPSHOT_QUALITY = """
WITH marked AS (
    SELECT *, count(*) OVER same_id AS copies,
           count(DISTINCT (tags, time_zone, created_at, profile_url)) OVER same_id AS versions
    FROM snapshot_history WINDOW same_id AS (PARTITION BY import_date, id))
SELECT import_date, count(*) AS row_count, count(*) - count(id) AS null_ids,
       count(*) FILTER (coalesce(profile_url, '') = '') AS missing_urls, count(DISTINCT id) AS distinct_ids,
       count(DISTINCT id) FILTER (copies > 1) AS repeated_ids,
       count(DISTINCT id) FILTER (versions > 1) AS conflicting_ids,
       lag(count(*)) OVER (ORDER BY import_date) AS previous_rows,
       coalesce(10 * abs(row_count - previous_rows) > previous_rows, false) AS suspect
FROM marked GROUP BY 1"""

SHARED_LOGIN_URLS = """
WITH held AS (
    SELECT *, count(DISTINCT id) OVER (PARTITION BY profile_url, import_date) AS holders_that_day
    FROM snapshot_history WHERE id IS NOT NULL AND profile_url <> '')
SELECT profile_url, count(DISTINCT id) AS holders, min(id) AS least_id, min(import_date) AS first_date,
       max(import_date) AS last_date, count(DISTINCT import_date) FILTER (holders_that_day > 1) AS shared_dates
FROM held GROUP BY 1 HAVING holders > 1"""

PARTICIPANT_HISTORY = f"""
WITH {_LOAD_CTES},
islands AS (
    SELECT *, load_no - row_number() OVER (
        PARTITION BY id, tags, time_zone, created_at, profile_url ORDER BY load_no) AS island
    FROM sightings)
SELECT id, (row_number() OVER (PARTITION BY id ORDER BY min(load_no)))::INT AS version_no,
       min(import_date) AS valid_from, last(next_date ORDER BY load_no) AS valid_to,
       tags, time_zone, created_at, profile_url
FROM islands GROUP BY id, island, tags, time_zone, created_at, profile_url"""

PANEL_CHURN = f"""
WITH {_LOAD_CTES},
moves AS (
    SELECT import_date, id, load_no = min(load_no) OVER (PARTITION BY id) AS joined,
           EXISTS (FROM sightings p WHERE p.id = s.id AND p.load_no = s.load_no - 1) AS stayed
    FROM sightings s),
leavers AS (SELECT s.next_date FROM sightings s ANTI JOIN sightings n ON n.id = s.id AND n.load_no = s.load_no + 1)
SELECT import_date, count(id) AS active_ids, count(id) FILTER (joined) AS joined_ids,
       count(id) FILTER (stayed) AS stayed_ids, count(id) FILTER (NOT joined AND NOT stayed) AS returned_ids,
       (SELECT count(*) FROM leavers WHERE leavers.next_date = import_date) AS left_ids
FROM loads LEFT JOIN moves USING (import_date) GROUP BY 1"""

COHORT_RETENTION = f"""
WITH {_LOAD_CTES}, members AS (SELECT id, min(import_date) AS cohort_date FROM sightings GROUP BY 1)
SELECT cohort_date, l.import_date, count(*) AS cohort_size, count(s.id) AS retained, count(s.id) / count(*) AS retention
FROM members m JOIN loads l ON l.import_date >= cohort_date
LEFT JOIN sightings s ON s.id = m.id AND s.import_date = l.import_date
GROUP BY 1, 2"""

# The exact counts that ``approx_panel_reach`` estimates.
EXACT_PANEL_REACH = """
WITH seen AS (
    SELECT DISTINCT import_date, coalesce(time_zone, '') AS time_zone, id FROM snapshot_history WHERE id IS NOT NULL)
SELECT z.import_date, time_zone, count(DISTINCT id) AS reach, count(DISTINCT s.import_date) AS loads
FROM (SELECT DISTINCT import_date, time_zone FROM seen) z JOIN seen s USING (time_zone)
WHERE z.import_date - s.import_date BETWEEN 0 AND 27 GROUP BY 1, 2"""

PANEL_COMPOSITION = f"""
WITH listed AS (
    SELECT id, coalesce(time_zone, '') AS time_zone, if(profile_url <> '', id, NULL) AS id_with_url,
           [translate(trim(piece, ' '), {UPPER_TO_LOWER})
            FOR piece IN string_split(tags, ',') IF trim(piece, ' ') <> ''] AS labels
    FROM participant_snapshot WHERE id IS NOT NULL),
tagged AS (SELECT *, unnest(if(len(labels) > 0, labels, [''])) AS tag FROM listed)
SELECT ['tag_zone', 'tag', 'zone', 'total'][grouping(t.tag, t.time_zone) + 1] AS grain,
       coalesce(t.tag, '') AS tag, coalesce(t.time_zone, '') AS time_zone,
       count(DISTINCT id) AS participants, count(DISTINCT id_with_url) AS with_url
FROM tagged t GROUP BY CUBE (t.tag, t.time_zone)"""

SIGNUPS_BY_LOCAL_DAY = rf"""
WITH {RECORDS_WITH_URL},
signups AS (
    SELECT if(time_zone IN (SELECT name FROM pg_timezone_names() WHERE name LIKE '%/%' AND name NOT LIKE 'SystemV/%'),
              time_zone, 'UTC') AS zone_name,
           try_cast(created_at AS TIMESTAMPTZ) AS instant
    FROM newest_records
    WHERE regexp_full_match(
        created_at, '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{{1,6}})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)'))
SELECT zone_name, timezone(zone_name, instant)::DATE AS local_date, count(*) AS signups,
       (sum(count(*)) OVER (PARTITION BY zone_name ORDER BY local_date))::BIGINT AS signups_so_far
FROM signups WHERE instant IS NOT NULL GROUP BY 1, 2"""

PARTICIPANT_DEVICES = f"""
WITH {RECORDS_WITH_URL},
entries AS (SELECT id, unnest(devices) AS device, generate_subscripts(devices, 1)::INT AS item_no FROM newest_records),
firsts AS (
    SELECT id, device.id AS device_id, item_no, device.platform FROM entries WHERE device.id IS NOT NULL
    QUALIFY item_no = min(item_no) OVER (PARTITION BY id, device.id))
SELECT *, count(*) OVER (PARTITION BY device_id) AS holders FROM firsts"""

LINKED_PARTICIPANTS = """
WITH RECURSIVE holdings AS (
    SELECT DISTINCT id, unnest([device.id FOR device IN devices]) AS device_id
    FROM participant_records WHERE id IS NOT NULL),
reached AS (
    SELECT id, id AS other FROM participant_records WHERE id IS NOT NULL
    UNION
    SELECT r.id, b.id FROM reached r JOIN holdings a ON a.id = r.other JOIN holdings b USING (device_id))
SELECT id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY 1"""
