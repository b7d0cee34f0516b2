"""DuckDB reference queries for the jobs in ``imports``."""

from panelworks.plans.shared_sql import RECORDS_WITH_URL, RESPONSE_RECORDS

_VALIDATED_PULLS = f"""{RESPONSE_RECORDS},
page_checks AS (SELECT pull_date, list(verdict) AS verdicts FROM judged WHERE NOT superseded GROUP BY 1),
record_checks AS (
    SELECT pull_date, count(*) AS records,
           bool_or(json_exists(item, '$.id')) AND bool_or(json_exists(item, '$.tags'))
           AND bool_or(json_exists(item, '$.time_zone')) AND bool_or(json_exists(item, '$.created_at')) AS complete
    FROM elements WHERE NOT superseded GROUP BY 1),
pulls AS (
    SELECT pull_date, records,
           CASE WHEN 'http_error' IN verdicts THEN 'http_error' WHEN 'bad_json' IN verdicts THEN 'bad_json'
                WHEN 'no_list' IN verdicts THEN 'no_list' WHEN records IS NULL THEN 'empty'
                WHEN complete IS NOT TRUE THEN 'missing_field' END AS failure
    FROM page_checks LEFT JOIN record_checks USING (pull_date))"""

PARTICIPANT_IMPORT = f"""
WITH {_VALIDATED_PULLS},
imported AS (SELECT pull_date FROM pulls WHERE failure IS NULL AND pull_date = (SELECT max(pull_date) FROM pulls))
SELECT pull_date AS import_date, id, tags, time_zone, created_at, profile_url
FROM response_records JOIN imported USING (pull_date) WHERE NOT superseded
UNION ALL
SELECT * FROM participant_snapshot WHERE NOT EXISTS (FROM imported)"""

PARTICIPANT_IMPORT_TO_DATABASE = PARTICIPANT_IMPORT

PARTICIPANT_IMPORT_BACKFILL = f"""
WITH {_VALIDATED_PULLS}
SELECT pull_date, if(failure IS NULL, 1, 2) AS status, failure, if(failure IS NULL, records, 0) AS rows_loaded,
       coalesce(max(pull_date) FILTER (failure IS NULL) OVER so_far,
                (SELECT max(import_date) FROM participant_snapshot)) AS target_date,
       coalesce(arg_max(records, pull_date) FILTER (failure IS NULL) OVER so_far,
                (SELECT count(*) FROM participant_snapshot)) AS target_rows
FROM pulls WINDOW so_far AS (ORDER BY pull_date)"""

PARTICIPANT_IMPORT_FROM_API = f"""
WITH {_VALIDATED_PULLS},
runs AS (
    SELECT pull_date, if(failure IS NULL, 1, 2) AS status,
           max(pull_date) FILTER (failure IS NULL) OVER (ORDER BY pull_date) AS loaded
    FROM pulls)
SELECT runs.pull_date, status, loaded AS import_date, id, tags, time_zone, created_at, profile_url
FROM runs JOIN response_records r ON r.pull_date = loaded AND NOT superseded
UNION ALL
SELECT pull_date, status, s.* FROM runs, participant_snapshot s WHERE loaded IS NULL"""

PARTICIPANT_IMPORT_RESTART = f"""
WITH {RECORDS_WITH_URL},
attempts AS (
    SELECT attempt::INT AS attempt, if(attempt > 1 AND EXISTS (FROM records), 1, 2) AS status
    FROM range(1, 4) numbers(attempt)),
targets AS (
    SELECT 2 AS status, max(import_date) AS target_date, count(*) AS target_rows,
           count(DISTINCT id) AS target_ids, count(profile_url) AS target_urls
    FROM participant_snapshot
    UNION ALL
    SELECT 1, DATE '2024-03-21', count(*), count(DISTINCT id), count(profile_url) FROM records)
SELECT attempt, status, attempt::BIGINT AS ledger_runs, target_date, target_rows, target_ids, target_urls
FROM attempts JOIN targets USING (status)"""
