"""DuckDB reference queries for the jobs in ``reliability``."""

from panelworks.plans.shared_sql import CLOSED_RUNS, UPPER_TO_LOWER

TASK_FAILURE_TREND = """
WITH daily AS (
    SELECT task_id, started_at::DATE AS run_date, count(*) AS runs, count(*) FILTER (status = 2) AS failures
    FROM run_log GROUP BY ALL)
SELECT d.*, sum(e.runs)::BIGINT AS runs_7d, sum(e.failures)::BIGINT AS failures_7d,
       sum(e.failures) / sum(e.runs) AS failure_rate_7d
FROM daily d JOIN daily e ON d.task_id = e.task_id AND d.run_date - e.run_date BETWEEN 0 AND 6
GROUP BY ALL"""

OUTAGE_EPISODES = """
WITH numbered AS (
    SELECT *, count(*) FILTER (status = 1) OVER by_time AS successes, row_number() OVER by_time AS place,
           lead(started_at) OVER by_time AS next_start
    FROM run_log WHERE status IN (1, 2) WINDOW by_time AS (PARTITION BY task_id ORDER BY started_at, log_id))
SELECT first(log_id ORDER BY place) AS first_log_id, task_id, min(started_at) AS began_at, count(*) AS failed_runs,
       last(next_start ORDER BY place) AS recovered_at,
       (epoch_us(recovered_at) - epoch_us(began_at)) / 1e6 AS recovery_seconds
FROM numbered WHERE status = 2 GROUP BY task_id, successes"""

ERROR_SIGNATURES = rf"""
WITH failures AS (
    SELECT *, regexp_replace(translate(split_part(message, chr(10), 2), {UPPER_TO_LOWER}), '[0-9]+', '#', 'g') AS line
    FROM run_log WHERE status = 2)
SELECT if(starts_with(message, 'An error occurred:' || chr(10)),
          trim(regexp_replace(line, '[ \t\r]+', ' ', 'g'), ' '), '(no error text)') AS signature,
       count(*) AS runs, count(DISTINCT task_id) AS task_count,
       min(started_at) AS first_seen, max(started_at) AS last_seen
FROM failures GROUP BY 1"""

APPROX_FREQUENT_ERRORS = """
SELECT message, count(*) AS estimated_runs FROM run_log WHERE status = 2 AND message IS NOT NULL
GROUP BY 1 QUALIFY 1000 * count(*) >= sum(count(*)) OVER ()"""

SLOW_RUNS = f"""
WITH {CLOSED_RUNS}
SELECT log_id, task_id, micros / 1e6 AS duration_seconds, median(micros) OVER task / 1e6 AS median_seconds,
       count(*) OVER task AS task_runs
FROM closed_runs WHERE status = 1 AND micros >= 0
WINDOW task AS (PARTITION BY task_id) QUALIFY task_runs >= 5 AND micros > 3 * median(micros) OVER task"""

OVERLAPPING_RUNS = f"""
WITH {CLOSED_RUNS}, runs AS (SELECT * FROM closed_runs WHERE micros > 0)
SELECT a.log_id, a.task_id, a.started_at, count(*) AS others_running, max(b.logged_at) AS busy_until
FROM runs a JOIN runs b
  ON a.task_id = b.task_id AND a.log_id <> b.log_id AND b.started_at <= a.started_at AND a.started_at < b.logged_at
GROUP BY ALL"""

PEAK_CONCURRENCY = f"""
WITH {CLOSED_RUNS},
run_hours AS (
    SELECT *, unnest(range(date_trunc('hour', started_at), logged_at, INTERVAL 1 HOUR)) AS hour_start
    FROM closed_runs WHERE micros > 0),
pieces AS (
    SELECT log_id, hour_start, greatest(started_at, hour_start) AS since,
           least(logged_at, hour_start + INTERVAL 1 HOUR) AS until
    FROM run_hours),
crowds AS (
    SELECT a.*, count(*) AS in_progress
    FROM pieces a JOIN pieces b ON a.hour_start = b.hour_start AND b.since <= a.since AND a.since < b.until
    GROUP BY ALL)
SELECT hour_start, count(*) AS runs, max(in_progress) AS peak_runs,
       sum(epoch_us(until) - epoch_us(since)) / 1e6 AS busy_seconds
FROM crowds GROUP BY 1"""

# Exact durations used to validate the estimates from ``approx_duration_quantiles``.
SORTED_DURATIONS = f"""
WITH {CLOSED_RUNS}
SELECT coalesce(team, '') AS team, started_at::DATE AS run_date, list(micros / 1e6 ORDER BY micros) AS seconds
FROM closed_runs LEFT JOIN log_tasks USING (task_id) WHERE micros >= 0 GROUP BY 1, 2"""
