-- Attempts of the newest run in start order.
SELECT CAST(row_number() OVER (ORDER BY start_time, execution_order, attempt) AS INTEGER) AS step,
       task_name, attempt, execution_order, status, start_time, end_time, duration_seconds
FROM task_states
WHERE run_id = (SELECT run_id FROM job_runs ORDER BY start_time DESC NULLS LAST, run_id DESC LIMIT 1)
