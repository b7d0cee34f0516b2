"""DuckDB reference queries for the jobs in ``gates``."""

from panelworks.plans.shared_sql import LATEST_RUNS, VALID_RULES

_RULE_CHECKS = f"""{VALID_RULES}, {LATEST_RUNS},
gate_days AS (
    SELECT DISTINCT gate_id, ref_date FROM gate_requests ANTI JOIN invalid_gates USING (gate_id)
    WHERE ref_date IS NOT NULL),
checks AS (
    SELECT gate_id, ref_date, rule_name, task_id, log_id, coalesce(r.status, -1) AS status,
           coalesce(r.status, -1) IN allowed_status AS passed
    FROM gate_days JOIN valid_rules USING (gate_id) LEFT JOIN last_runs r USING (task_id, ref_date))"""

_REQUEST_RESULTS = f"""{_RULE_CHECKS},
answers AS (
    SELECT q.*, (SELECT count(*) FROM gate_rules g WHERE g.gate_id = q.gate_id) AS rule_count,
           (SELECT count(*) FROM checks c WHERE c.gate_id = q.gate_id AND c.ref_date = q.ref_date AND NOT passed)
               AS failures,
           CASE WHEN gate_id IN (FROM invalid_gates) THEN 'invalid rule'
                WHEN ref_date IS NULL THEN 'no date' END AS error
    FROM gate_requests q)"""

VALIDATE_RULES = """
WITH screened AS (
    SELECT *, list_sort(list_distinct([code FOR code IN allowed_status IF code NOT IN (-1, 1, 2, 3)]))::VARCHAR[]
              || if(list_count(allowed_status) < len(allowed_status), ['null'], []) AS illegal
    FROM gate_rules)
SELECT gate_id, rule_name, task_id, nullif(array_to_string(illegal, ','), '') AS invalid_status,
       CASE WHEN task_id IS NULL THEN 'logTaskID not found' WHEN allowed_status IS NULL THEN 'allowedStatus not found'
            WHEN len(illegal) > 0 THEN 'Invalid allowedStatus' END AS error
FROM screened"""

PREREQUISITE_CHECK = f"WITH {_RULE_CHECKS} SELECT * FROM checks"

PREREQUISITE_VERDICT = f"""
WITH {_RULE_CHECKS}
SELECT gate_id, ref_date, count(*) FILTER (NOT checks.passed) AS failed_rules, failed_rules = 0 AS passed
FROM gate_days LEFT JOIN checks USING (gate_id, ref_date) GROUP BY 1, 2"""

PREREQUISITE_GATE_AS_OF = f"""
WITH {_RULE_CHECKS},
wanted AS (SELECT * FROM gate_days LEFT JOIN valid_rules USING (gate_id))
SELECT gate_id, w.ref_date, count(*) FILTER (coalesce(status, -1) NOT IN allowed_status) AS failed_rules,
       failed_rules = 0 AS passed, max(w.ref_date - r.ref_date)::INT AS max_age_days
FROM wanted w ASOF LEFT JOIN last_runs r ON w.task_id = r.task_id AND w.ref_date >= r.ref_date GROUP BY 1, 2"""

PREREQUISITE_GATE = f"""
WITH {_REQUEST_RESULTS}
SELECT request_id, gate_id, ref_date, rule_count, if(error IS NULL, failures, NULL) AS failed_rules,
       if(error IS NULL, failures = 0, NULL) AS passed, error
FROM answers"""

RUN_DECISIONS = f"""
WITH {_REQUEST_RESULTS}
SELECT request_id, gate_id, ref_date,
       CASE WHEN error IS NOT NULL OR coalesce(include_weekend, 2) NOT IN (0, 1) THEN 'invalid'
            WHEN ref_date IN (SELECT holiday_date FROM holidays) OR include_weekend = 1 AND isodow(ref_date) > 5
                THEN 'skip'
            WHEN failures > 0 THEN 'wait' ELSE 'run' END AS decision
FROM answers"""

GATE_BLOCKERS = f"""
WITH {_RULE_CHECKS},
per_task AS (SELECT gate_id, ref_date, task_id, bool_or(NOT passed) AS blocks FROM checks GROUP BY ALL),
ranked AS (SELECT *, count(*) FILTER (blocks) OVER (PARTITION BY gate_id, ref_date) AS blockers FROM per_task)
SELECT task_id, count(*) AS checks, count(*) FILTER (blocks) AS blocked,
       count(*) FILTER (blocks AND blockers = 1) AS sole_blocker,
       count(DISTINCT gate_id) FILTER (blocks) AS gates_blocked
FROM ranked GROUP BY 1"""

GATE_OPEN_TIMES = f"""
WITH {_RULE_CHECKS},
moments AS (
    SELECT task_id, started_at::DATE AS ref_date, started_at, status FROM run_log
    QUALIFY log_id = max(log_id) OVER (PARTITION BY task_id, started_at)),
instants AS (
    SELECT gate_id, ref_date, ref_date::TIMESTAMP AS instant FROM gate_days
    UNION
    SELECT gate_id, ref_date, started_at
    FROM gate_days JOIN valid_rules USING (gate_id) JOIN moments USING (task_id, ref_date)),
wanted AS (SELECT * FROM instants LEFT JOIN valid_rules USING (gate_id)),
states AS (
    SELECT gate_id, w.ref_date, instant, count(*) FILTER (coalesce(status, -1) NOT IN allowed_status) AS unmet
    FROM wanted w
    ASOF LEFT JOIN moments m ON w.task_id = m.task_id AND w.ref_date = m.ref_date AND instant >= started_at
    GROUP BY ALL)
SELECT gate_id, ref_date, min(instant) FILTER (unmet = 0) AS opened_at FROM states GROUP BY ALL"""

GATE_VIOLATIONS = f"""
WITH {VALID_RULES},
moments AS (SELECT * FROM run_log QUALIFY log_id = max(log_id) OVER (PARTITION BY task_id, started_at)),
wanted AS (
    SELECT r.log_id, rule_name, r.task_id, g.task_id AS upstream_task_id, started_at, allowed_status
    FROM run_log r JOIN valid_rules g ON g.gate_id = r.task_id)
SELECT w.log_id, rule_name, w.task_id, upstream_task_id, m.log_id AS upstream_log_id,
       coalesce(m.status, -1) AS upstream_status
FROM wanted w
ASOF LEFT JOIN moments m
  ON upstream_task_id = m.task_id AND w.started_at::DATE = m.started_at::DATE AND w.started_at > m.started_at
WHERE upstream_status NOT IN allowed_status"""

CLOSED_GATE_REASONS = f"""
WITH {_RULE_CHECKS}
SELECT gate_id, ref_date, 'invalid rule' AS cause,
       arg_min(error || ' in ' || rule_name || '!', rule_name) AS explanation
FROM gate_requests JOIN ({VALIDATE_RULES}) USING (gate_id)
WHERE ref_date IS NOT NULL AND error IS NOT NULL GROUP BY 1, 2
UNION ALL
SELECT gate_id, ref_date, 'unmet rule',
       string_agg('LogTask ''' || rule_name || ''' : ' || checks.task_id || ' logStatus ' || status
                  || ' does not match with allowed status: ' || allowed_status::VARCHAR || '!',
                  chr(10) ORDER BY rule_name)
FROM checks JOIN gate_rules USING (gate_id, rule_name) WHERE NOT passed GROUP BY 1, 2"""

CATCH_UP_PLAN = f"""
WITH RECURSIVE {LATEST_RUNS},
pending AS (
    SELECT ref_date AS run_date, task_id, coalesce(status, -1) AS ledger_status
    FROM (FROM log_tasks, (SELECT DISTINCT ref_date FROM last_runs)) due LEFT JOIN last_runs USING (task_id, ref_date)
    WHERE cadence = 'daily' AND coalesce(status, -1) IN (-1, 2)
      AND EXISTS (FROM last_runs r WHERE r.task_id = due.task_id AND r.ref_date <= due.ref_date)
      AND (include_weekend IN (0, 1) AND ref_date IN (SELECT holiday_date FROM holidays)
           OR include_weekend = 1 AND isodow(ref_date) > 5) IS NOT TRUE),
rules AS (
    SELECT run_date, gate_id, g.task_id, coalesce(status, -1) AS status,
           if(error IS NULL, allowed_status, []) AS allowed
    FROM pending p JOIN gate_rules g ON g.gate_id = p.task_id JOIN ({VALIDATE_RULES}) USING (gate_id, rule_name)
    LEFT JOIN last_runs r ON r.task_id = g.task_id AND r.ref_date = run_date),
states AS (
    SELECT 0 AS rounds, *, NULL::INT AS round_no FROM pending
    UNION ALL
    SELECT s.rounds + 1, s.run_date, s.task_id, s.ledger_status,
           coalesce(s.round_no, if(bool_and(if(u.round_no IS NULL, status, 1) IN allowed) IS FALSE, NULL, s.rounds + 1))
    FROM (FROM states QUALIFY rounds = coalesce(max(round_no) OVER (), 0)) s
    LEFT JOIN rules ON rules.run_date = s.run_date AND gate_id = s.task_id
    LEFT JOIN states u ON u.run_date = s.run_date AND u.task_id = rules.task_id
    GROUP BY s.rounds, s.run_date, s.task_id, s.ledger_status, s.round_no)
SELECT run_date, task_id, ledger_status, max(round_no) AS round_no FROM states GROUP BY ALL"""
