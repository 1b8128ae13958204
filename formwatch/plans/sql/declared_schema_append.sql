-- Run headers in the fixed run-audit schema.
SELECT run_id, execution_date, environment, run_mode, CAST(NULL AS INTEGER) AS total_tasks,
       CAST(NULL AS INTEGER) AS successful_tasks, CAST(NULL AS INTEGER) AS failed_tasks, CAST(NULL AS INTEGER) AS skipped_tasks,
       'RUNNING' AS status, CAST(start_time AS TIMESTAMP) AS start_time, CAST(end_time AS TIMESTAMP) AS end_time,
       CAST(NULL AS BIGINT) AS duration_seconds, CAST(NULL AS VARCHAR) AS error_summary,
       TIMESTAMP '2025-01-01 06:00:00' AS created_at, TIMESTAMP '2025-01-01 06:00:00' AS updated_at
FROM job_runs
