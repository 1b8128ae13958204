-- Five newest runs.
SELECT run_id, environment, start_time, status, total_tasks, successful_tasks, failed_tasks, skipped_tasks
FROM run_summary ORDER BY start_time DESC NULLS LAST, run_id DESC LIMIT 5
