-- Per run header: outcomes of each task's highest attempt.
WITH last AS (
  SELECT run_id, task_name, arg_max_null(status, attempt) AS status, arg_max_null(end_time, attempt) AS end_time
  FROM task_states GROUP BY run_id, task_name),
per_run AS (
  SELECT run_id, count(*) AS total, count(*) FILTER (WHERE status = 'SUCCESS') AS ok,
         count(*) FILTER (WHERE status = 'FAILED') AS failed, count(*) FILTER (WHERE status = 'SKIPPED') AS skipped,
         count(*) FILTER (WHERE status = 'RUNNING') AS running,
         count(*) FILTER (WHERE status = 'FAILED' AND task_name IN ('silver', 'gold')) AS critical_failed,
         max(end_time) AS last_end,
         string_agg(DISTINCT task_name, ',' ORDER BY task_name) FILTER (WHERE status = 'FAILED') AS failed_list
  FROM last GROUP BY run_id),
j AS (
  SELECT r.run_id, r.environment, r.run_mode, CAST(r.start_time AS TIMESTAMP) AS start_time, p.*
  FROM job_runs r LEFT JOIN per_run p ON p.run_id = r.run_id)
SELECT run_id, environment, run_mode,
       CAST(coalesce(total, 0) AS INTEGER) AS total_tasks, CAST(coalesce(ok, 0) AS INTEGER) AS successful_tasks,
       CAST(coalesce(failed, 0) AS INTEGER) AS failed_tasks, CAST(coalesce(skipped, 0) AS INTEGER) AS skipped_tasks,
       CAST(coalesce(running, 0) AS INTEGER) AS running_tasks,
       CASE WHEN total IS NULL OR running > 0 THEN 'RUNNING' WHEN critical_failed > 0 THEN 'FAILED' ELSE 'SUCCESS' END AS status,
       start_time,
       CASE WHEN total IS NOT NULL AND running = 0 THEN last_end END AS end_time,
       CAST((epoch_us(CASE WHEN total IS NOT NULL AND running = 0 THEN last_end END) - epoch_us(start_time)) // 1000000 AS BIGINT) AS duration_seconds,
       coalesce(failed_list, '') AS failed_task_list
FROM j
