"""DuckDB reference queries for the jobs in ``ledger``."""

from panelworks.plans.shared_sql import LATEST_EVENTS, LATEST_RUNS

_VALIDATED_CALLS = """
parsed_calls AS (
    SELECT DISTINCT *, CASE WHEN json_valid(args) THEN args ELSE 'null' END::JSON AS a FROM ledger_calls),
checked_calls AS (
    SELECT call_id, call_kind, called_at, a ->> '$.logID' AS run_id,
           CASE WHEN json_type(a, '$.logTaskID') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(a ->> '$.logTaskID' AS BIGINT) END AS task_id,
           CASE WHEN json_type(a, '$.statusFlag') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(a ->> '$.statusFlag' AS INT) END AS status,
           CASE WHEN json_type(a, '$.logMsg') = 'VARCHAR' THEN a ->> '$.logMsg' END AS message,
           CASE WHEN json_type(a) <> 'OBJECT' THEN 'bad arguments'
                WHEN NOT json_exists(a, '$.logTaskID') THEN 'logTaskID not found!'
                WHEN NOT json_exists(a, '$.statusFlag') THEN 'statusFlag not found!'
                WHEN NOT json_exists(a, '$.logMsg') THEN 'logMsg not found!'
                WHEN NOT json_exists(a, '$.logID') THEN 'logID not found!'
                WHEN call_kind = 'update' AND run_id IS NULL THEN 'logID is blank!' END AS error
    FROM parsed_calls)"""

VALIDATE_RUN_RECORDS = (
    f"WITH {_VALIDATED_CALLS} SELECT call_id, call_kind, error FROM checked_calls"
)

# New run IDs are random, so this query covers only the remaining columns of ``open_runs``.
OPENED_RUNS_WITHOUT_IDS = f"""
WITH {_VALIDATED_CALLS}
SELECT call_id, task_id, called_at AS started_at, status, message
FROM checked_calls WHERE call_kind = 'insert' AND error IS NULL"""

CLOSE_RUNS = f"""
WITH {_VALIDATED_CALLS},
last_calls AS (
    SELECT * FROM checked_calls WHERE call_kind = 'update' AND error IS NULL
    QUALIFY row_number() OVER (PARTITION BY lower(run_id) ORDER BY called_at DESC, call_id DESC) = 1)
SELECT r.log_id, r.task_id, r.started_at, if(call_id IS NULL, r.status, c.status) AS status,
       if(call_id IS NULL, r.message, c.message) AS message, call_id IS NOT NULL AS updated
FROM run_log r LEFT JOIN last_calls c ON lower(c.run_id) = lower(r.log_id)"""

LEDGER_COMPACTION = f"""
WITH {LATEST_EVENTS}
SELECT *, 'kept' AS outcome FROM run_log ANTI JOIN last_events USING (log_id)
UNION ALL
SELECT log_id, r.task_id, r.started_at, e.status, e.message, 'updated'
FROM run_log r JOIN last_events e USING (log_id)
UNION ALL
SELECT log_id, task_id, started_at, status, message, 'inserted' FROM last_events ANTI JOIN run_log USING (log_id)"""

CRASHED_RUN_SWEEP = """
WITH clocked AS (SELECT *, max(logged_at) OVER () AS sweep_time FROM run_events)
SELECT DISTINCT log_id, 1 AS seq, task_id, started_at, sweep_time AS logged_at, 2 AS status, 'abandoned' AS message
FROM clocked
WHERE log_id NOT IN (SELECT log_id FROM run_events WHERE seq <> 0) AND started_at < sweep_time - INTERVAL 6 HOUR"""

LEDGER_INTEGRITY_AUDIT = """
WITH problems AS (
    SELECT log_id, 'never_opened' AS problem FROM run_events ANTI JOIN run_log USING (log_id)
    GROUP BY 1 HAVING NOT bool_or(seq = 0)
    UNION
    SELECT log_id, 'seq_gap' FROM run_events GROUP BY 1 HAVING max(seq)::BIGINT - min(seq) >= count(DISTINCT seq)
    UNION
    SELECT log_id, 'identity_changed' FROM run_events GROUP BY 1 HAVING count(DISTINCT (task_id, started_at)) > 1
    UNION
    SELECT log_id, 'time_reversed' FROM run_events a JOIN run_events b USING (log_id)
    WHERE a.seq < b.seq AND b.logged_at < a.logged_at
    UNION
    SELECT log_id, 'bad_status' FROM run_events WHERE status IS NULL OR status NOT IN (1, 2, 3)
    UNION
    SELECT log_id, 'unknown_task' FROM run_events ANTI JOIN log_tasks USING (task_id))
SELECT log_id, problem, count(DISTINCT seq) AS event_count FROM problems JOIN run_events USING (log_id) GROUP BY ALL"""

LATEST_TASK_STATUS = (
    f"WITH {LATEST_RUNS} SELECT task_id, ref_date, log_id, status, runs FROM last_runs"
)

LATEST_TASK_STATUS_AS_OF = f"""
WITH {LATEST_RUNS}
SELECT task_id, d.ref_date, log_id, status, r.ref_date AS run_date
FROM last_runs r JOIN (SELECT DISTINCT ref_date FROM gate_requests) d ON r.ref_date <= d.ref_date
QUALIFY r.ref_date = max(r.ref_date) OVER (PARTITION BY task_id, d.ref_date)"""

RECENT_RUNS = """
SELECT *, (row_number() OVER (ORDER BY started_at DESC, log_id DESC))::INT AS recency
FROM run_log QUALIFY recency <= 10"""

RECENT_RUNS_PER_TASK = """
SELECT *, (row_number() OVER (PARTITION BY task_id ORDER BY started_at DESC, log_id DESC))::INT AS recency
FROM run_log QUALIFY recency <= 10"""

RUN_REPORT = """
WITH named AS (
    SELECT *, coalesce(task_name, 'task ' || task_id) AS name,
           CASE status WHEN 1 THEN 'OK' WHEN 2 THEN 'ERROR' ELSE 'UNKNOWN' END AS outcome
    FROM run_log LEFT JOIN log_tasks USING (task_id))
SELECT log_id, outcome, '[' || outcome || '] ' || name || ' Import - ' || strftime(started_at, '%d %B %Y') AS subject,
       concat_ws(chr(10),
                 'The ' || name || CASE outcome WHEN 'OK' THEN ' table was refreshed.'
                                                WHEN 'ERROR' THEN ' import did not complete.'
                                                ELSE ' import ended in neither success nor failure.' END,
                 if(outcome = 'OK', NULL, message),
                 'This report was made automatically. Please do not reply.') AS body
FROM named"""

DAILY_OUTCOME_DIGEST = f"""
WITH {LATEST_RUNS}
SELECT coalesce(team, '') AS team, ref_date AS run_date, sum(runs)::BIGINT AS runs,
       count(*) FILTER (status = 1) AS ok_tasks, count(*) FILTER (status = 2) AS error_tasks,
       count(*) FILTER (status IS NULL OR status NOT IN (1, 2)) AS other_tasks,
       count(*) FILTER (status = 1 AND failures > 0) AS recovered_tasks,
       first(task_id ORDER BY failures DESC, task_id) FILTER (failures > 0) AS worst_task_id
FROM last_runs LEFT JOIN log_tasks USING (task_id) GROUP BY 1, 2"""
