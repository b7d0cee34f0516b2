"""DuckDB SQL fragments shared by the ``*_sql`` modules.

The SQL favors simplicity, using whole-partition windows and pairwise joins, so that it validates the
Spark jobs with an independent implementation.
"""

CLASSIFIED_RESPONSES = """
parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN body ELSE 'null' END::JSON AS document,
           response_id < max(response_id) OVER (PARTITION BY pull_date, page) AS superseded
    FROM api_responses),
judged AS (
    SELECT *, CASE WHEN http_status <> 200 THEN 'http_error'
                   WHEN json_type(document) <> 'OBJECT' THEN 'bad_json'
                   WHEN json_type(document, '$.participants') IS DISTINCT FROM 'ARRAY' THEN 'no_list'
                   ELSE 'ok' END AS verdict
    FROM parsed)"""

RESPONSE_RECORDS = f"""{CLASSIFIED_RESPONSES},
elements AS (
    SELECT response_id, pull_date, page, superseded,
           unnest(items) AS item, generate_subscripts(items, 1)::INT AS item_no
    FROM (SELECT *, json_extract(document, '$.participants[*]') AS items FROM judged WHERE verdict = 'ok')),
response_records AS (
    SELECT *,
           CASE WHEN json_type(item, '$.id') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(item ->> '$.id' AS BIGINT) END AS id,
           item ->> '$.tags' AS tags,
           item ->> '$.time_zone' AS time_zone,
           item ->> '$.created_at' AS created_at,
           [entry ->> '$.contents' FOR entry IN json_extract(item, '$.links.configuration_parameters[*]')
            IF (entry ->> '$.id') = 'configurator_login_url'][1] AS profile_url
    FROM elements)"""

RECORDS_WITH_URL = """
records AS (
    SELECT *, [entry.contents FOR entry IN links.configuration_parameters
               IF entry.id = 'configurator_login_url'][1] AS profile_url
    FROM participant_records),
newest_records AS (
    SELECT * FROM records WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, record_id DESC) = 1)"""

LATEST_RUNS = """
last_runs AS (
    SELECT task_id, started_at::DATE AS ref_date, log_id, status,
           count(*) OVER task_day AS runs, count(*) FILTER (status = 2) OVER task_day AS failures
    FROM run_log
    WINDOW task_day AS (PARTITION BY task_id, started_at::DATE)
    QUALIFY row_number() OVER (task_day ORDER BY started_at DESC, log_id DESC) = 1)"""

VALID_RULES = """
invalid_gates AS (
    SELECT DISTINCT gate_id FROM gate_rules
    WHERE task_id IS NULL OR allowed_status IS NULL
       OR len([1 FOR code IN allowed_status IF code IS NULL OR code NOT IN (-1, 1, 2, 3)]) > 0),
valid_rules AS (SELECT * FROM gate_rules ANTI JOIN invalid_gates USING (gate_id))"""

CLOSED_RUNS = """
closed_runs AS (
    SELECT DISTINCT log_id, task_id, started_at, logged_at, status,
           epoch_us(logged_at) - epoch_us(started_at) AS micros
    FROM run_events WHERE seq = 1)"""

LATEST_EVENTS = """
last_events AS (
    SELECT *, count(*) OVER (PARTITION BY log_id) AS event_count FROM (SELECT DISTINCT * FROM run_events)
    QUALIFY seq = max(seq) OVER (PARTITION BY log_id))"""

UPPER_TO_LOWER = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"
