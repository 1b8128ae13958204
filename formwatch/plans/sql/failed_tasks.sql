-- Failed attempts.
SELECT run_id, task_name, attempt, error_type, error_message FROM task_states WHERE status = 'FAILED'
