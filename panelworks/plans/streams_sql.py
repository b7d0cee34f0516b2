"""DuckDB reference queries for the final output tables of the jobs in ``streams``."""

from panelworks.plans.shared_sql import (
    LATEST_EVENTS,
    LATEST_RUNS,
    RECORDS_WITH_URL,
    RESPONSE_RECORDS,
    VALID_RULES,
)

STREAM_RESPONSE_INGEST = f"""
WITH {RESPONSE_RECORDS}
SELECT response_id, item_no, pull_date AS import_date, id, tags, time_zone, created_at, profile_url
FROM response_records"""

STREAM_PARTICIPANT_STATE = f"""
WITH {RECORDS_WITH_URL}
SELECT id, record_id, fetched_at, tags, time_zone, created_at, profile_url FROM newest_records"""

STREAM_LEDGER_STATE = f"""
WITH {LATEST_EVENTS} SELECT log_id, task_id, started_at, status, message, seq, event_count FROM last_events"""

STREAM_OVERDUE_RUNS = """
WITH runs AS (
    SELECT DISTINCT log_id, task_id, logged_at AS opened_at,
           (SELECT min(logged_at) FROM run_events c WHERE c.log_id = o.log_id AND c.seq > 0) AS closed_at
    FROM run_events o WHERE seq = 0)
SELECT * FROM runs
WHERE coalesce(closed_at, (SELECT max(logged_at) FROM run_events)) > opened_at + INTERVAL 30 MINUTE"""

STREAM_HOURLY_OUTCOMES = """
SELECT coalesce(team, '') AS team, date_trunc('hour', logged_at) AS hour_start, count(*) FILTER (seq = 0) AS opened,
       count(*) FILTER (seq = 1 AND status = 1) AS succeeded, count(*) FILTER (seq = 1 AND status = 2) AS failed,
       count(*) FILTER (seq = 1 AND coalesce(status, 0) NOT IN (1, 2)) AS other_closed
FROM (SELECT DISTINCT * FROM run_events WHERE seq IN (0, 1)) LEFT JOIN log_tasks USING (task_id) GROUP BY 1, 2"""

STREAM_GATE_VERDICTS = f"""
WITH {VALID_RULES}, {LATEST_RUNS},
gate_days AS (SELECT DISTINCT gate_id, ref_date FROM valid_rules JOIN last_runs USING (task_id))
SELECT gate_id, ref_date, count(*) FILTER (coalesce(status, -1) NOT IN allowed_status) AS failed_rules,
       failed_rules = 0 AS passed
FROM gate_days JOIN valid_rules USING (gate_id) LEFT JOIN last_runs USING (task_id, ref_date) GROUP BY 1, 2"""

STREAM_FAILURE_BURSTS = """
WITH failures AS (
    SELECT *, started_at > lag(started_at) OVER (PARTITION BY task_id ORDER BY started_at) + INTERVAL 30 MINUTE
               AS after_pause
    FROM run_log WHERE status = 2),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY task_id ORDER BY started_at) AS burst FROM failures)
SELECT task_id, min(started_at) AS first_at, max(started_at) AS last_at, count(*) AS failures
FROM numbered GROUP BY task_id, burst HAVING count(*) > 1"""
