-- Tasks with at least one failed attempt.
SELECT run_id, task_name, count(*) FILTER (WHERE status = 'FAILED') AS failed_attempts,
       arg_max_null(status, attempt) AS last_status
FROM task_states GROUP BY run_id, task_name HAVING count(*) FILTER (WHERE status = 'FAILED') > 0
