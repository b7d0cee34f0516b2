"""DuckDB reference queries for the jobs in ``dependencies``."""

from panelworks.plans.shared_sql import CLOSED_RUNS, LATEST_RUNS

_GRAPH_CTES = """
waits AS (SELECT DISTINCT gate_id AS src, task_id AS dst FROM gate_rules WHERE task_id IS NOT NULL),
tasks AS (SELECT task_id FROM (SELECT task_id FROM log_tasks UNION SELECT unnest([src, dst]) FROM waits)),
closure(src, dst, hops) USING KEY (src, dst) AS (
    SELECT src, dst, 1 FROM waits
    UNION ALL
    SELECT DISTINCT c.src, w.dst, c.hops + 1 FROM closure c JOIN waits w ON c.dst = w.src
    ANTI JOIN recurring.closure known ON known.src = c.src AND known.dst = w.dst),
clear_tasks AS (
    SELECT task_id FROM tasks
    WHERE task_id NOT IN (SELECT src FROM closure WHERE dst IN (SELECT src FROM closure WHERE src = dst)))"""

DEPENDENCY_CLOSURE = f"WITH RECURSIVE {_GRAPH_CTES} SELECT src AS task_id, dst AS upstream_task_id, hops FROM closure"

DEPENDENCY_LEVELS = f"""
WITH RECURSIVE {_GRAPH_CTES},
chains AS (
    SELECT task_id, 0 AS depth FROM clear_tasks
    UNION
    SELECT src, depth + 1 FROM chains JOIN waits ON dst = task_id WHERE src IN (FROM clear_tasks))
SELECT task_id, (SELECT count(*) FROM waits WHERE src = t.task_id) AS prerequisites,
       (SELECT max(depth) FROM chains c WHERE c.task_id = t.task_id) AS wave
FROM tasks t"""

DEPENDENCY_CYCLES = f"""
WITH RECURSIVE {_GRAPH_CTES}
SELECT a.src AS task_id, min(a.dst) AS group_id, count(*) AS group_size
FROM closure a JOIN closure b ON a.src = b.dst AND a.dst = b.src GROUP BY 1"""

FAILURE_ROOT_CAUSES = f"""
WITH RECURSIVE {_GRAPH_CTES}, {LATEST_RUNS},
failed AS (SELECT task_id, ref_date AS run_date FROM last_runs WHERE status = 2),
kept AS (
    SELECT a.run_date, src, dst FROM waits JOIN failed a ON a.task_id = src
    JOIN failed b ON b.task_id = dst AND a.run_date = b.run_date WHERE src <> dst),
reached(task_id, run_date, root, hops) USING KEY (task_id, run_date, root) AS (
    SELECT task_id, run_date, task_id, 0 FROM failed f ANTI JOIN kept k ON src = task_id AND k.run_date = f.run_date
    UNION ALL
    SELECT DISTINCT src, r.run_date, r.root, r.hops + 1
    FROM reached r JOIN kept k ON dst = r.task_id AND k.run_date = r.run_date
    ANTI JOIN recurring.reached known ON known.task_id = src AND known.run_date = r.run_date AND known.root = r.root)
SELECT task_id, run_date, first(root ORDER BY hops, root) AS root_task_id, min(hops) AS hops, count(root) AS root_count
FROM failed LEFT JOIN reached USING (task_id, run_date) GROUP BY 1, 2"""

CRITICAL_PATH = f"""
WITH RECURSIVE {_GRAPH_CTES}, {CLOSED_RUNS},
usual AS (
    SELECT task_id, coalesce(list(micros // 1000 ORDER BY micros)[(count(*) + 1) // 2], 0) AS usual_ms
    FROM clear_tasks LEFT JOIN (FROM closed_runs WHERE status = 1 AND micros >= 0) USING (task_id) GROUP BY 1),
chains AS (
    SELECT task_id, usual_ms AS finish_ms FROM usual
    UNION
    SELECT src, usual_ms + finish_ms FROM chains c JOIN waits ON dst = c.task_id JOIN usual u ON u.task_id = src),
finishes AS (SELECT task_id, max(finish_ms) AS finish_ms FROM chains GROUP BY 1)
SELECT task_id, usual_ms, finish_ms,
       (SELECT first(dst ORDER BY f.finish_ms DESC, dst) FROM waits JOIN finishes f ON f.task_id = dst
        WHERE src = usual.task_id) AS critical_task_id
FROM usual JOIN finishes USING (task_id)"""
