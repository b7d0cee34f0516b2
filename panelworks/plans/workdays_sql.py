"""DuckDB reference queries for the jobs in ``workdays``."""

_IS_HOLIDAY = "EXISTS (FROM holidays WHERE holiday_date = day)"
_IS_DAY_OFF = f"""coalesce(include_weekend IN (0, 1) AND {_IS_HOLIDAY} OR include_weekend = 1 AND isodow(day) > 5, false)"""
_LATEST_RUN_DATE = "(SELECT max(started_at)::DATE FROM run_log)"

HOLIDAY_FLAG = f"""
WITH runs AS (SELECT log_id, started_at::DATE AS day, 1 AS include_weekend FROM run_log)
SELECT log_id, day AS run_date, {_IS_DAY_OFF} AS is_holiday,
       CASE WHEN {_IS_HOLIDAY} THEN 'holiday' WHEN isodow(day) > 5 THEN 'weekend' END AS reason
FROM runs"""

HOLIDAY_GATE = f"""
SELECT request_id, ref_date, include_weekend,
       CASE WHEN include_weekend IN (0, 1) AND day IS NOT NULL THEN {_IS_DAY_OFF} END AS is_holiday,
       if(include_weekend IN (0, 1), NULL, 'invalid include_weekend') AS error
FROM (SELECT *, ref_date AS day FROM gate_requests)"""

NEXT_WORKING_DAY = f"""
WITH questions AS (
    SELECT DISTINCT ref_date, include_weekend, (SELECT 3 * count(*) + 4 FROM holidays) AS reach
    FROM gate_requests WHERE include_weekend IN (0, 1)),
nearby AS (SELECT ref_date, include_weekend, ref_date + unnest(range(-reach, reach))::INT AS day FROM questions),
answers AS (
    SELECT ref_date, include_weekend, min(day) FILTER (day >= ref_date) AS next_date,
           max(day) FILTER (day < ref_date) AS previous_date
    FROM nearby WHERE NOT {_IS_DAY_OFF} GROUP BY ALL)
SELECT request_id, ref_date, next_date, previous_date, (next_date - ref_date)::INT AS days_deferred
FROM gate_requests LEFT JOIN answers USING (ref_date, include_weekend)"""

HOLIDAY_RUN_AUDIT = f"""
SELECT log_id, task_id, day AS run_date, status, if({_IS_HOLIDAY}, 'holiday', 'weekend') AS reason
FROM (SELECT *, started_at::DATE AS day FROM run_log JOIN log_tasks USING (task_id))
WHERE {_IS_DAY_OFF}"""

MISSED_RUNS = f"""
WITH run_days AS (SELECT DISTINCT task_id, started_at::DATE AS last_run_date FROM run_log),
spans AS (
    SELECT task_id, include_weekend, min(last_run_date) AS first_day
    FROM run_days JOIN log_tasks USING (task_id) WHERE cadence = 'daily' GROUP BY ALL),
days AS (SELECT task_id, include_weekend, first_day + unnest(range({_LATEST_RUN_DATE} - first_day + 1))::INT AS day FROM spans),
due AS (SELECT * FROM days WHERE NOT {_IS_DAY_OFF})
SELECT due.task_id, day AS missed_date, last_run_date
FROM due ASOF JOIN run_days r ON due.task_id = r.task_id AND day >= last_run_date
WHERE day - last_run_date > 0"""

TASK_FRESHNESS = f"""
WITH successes AS (
    SELECT task_id, include_weekend, max(started_at) FILTER (status = 1) AS last_success_at
    FROM log_tasks LEFT JOIN run_log USING (task_id) GROUP BY ALL),
days AS (
    SELECT task_id, include_weekend,
           last_success_at::DATE + unnest(range(1, {_LATEST_RUN_DATE} - last_success_at::DATE + 1))::INT AS day
    FROM successes),
stale AS (SELECT task_id, count(*) AS working_days FROM days WHERE NOT {_IS_DAY_OFF} GROUP BY 1)
SELECT task_id, last_success_at,
       (SELECT count(*) FROM run_log r
        WHERE r.task_id = s.task_id AND (last_success_at IS NULL OR started_at > last_success_at)) AS runs_since,
       if(last_success_at IS NULL, NULL, coalesce(working_days, 0))::INT AS stale_days
FROM successes s LEFT JOIN stale USING (task_id)"""
