-- One error record per failed attempt event.
SELECT run_id || '_' || task_name || '_' || CAST(epoch_us(event_time) // 1000000 AS VARCHAR) AS error_id,
       run_id, task_name, attempt, error_type, error_message, stack_trace AS full_traceback,
       'ERROR' AS severity, false AS is_resolved, CAST(event_time AS TIMESTAMP) AS created_at
FROM (SELECT DISTINCT * FROM task_events WHERE status = 'FAILED')
