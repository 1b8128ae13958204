-- Current state of every task attempt, folded from the task event log.
SELECT run_id, task_name, attempt, task_type, execution_order, status,
       CAST(start_time AS TIMESTAMP) AS start_time,
       CAST(end_time AS TIMESTAMP) AS end_time,
       CASE WHEN status = 'SKIPPED' THEN CAST(0 AS BIGINT)
            ELSE CAST((epoch_us(end_time) - epoch_us(start_time)) // 1000000 AS BIGINT) END AS duration_seconds,
       rows_processed, rows_inserted, rows_updated, error_type, error_message
FROM (
  SELECT run_id, task_name, attempt,
         arg_max_null(task_type, (event_time, seq)) AS task_type,
         arg_max_null(execution_order, (event_time, seq)) AS execution_order,
         arg_max_null(status, (event_time, seq)) AS status,
         min(event_time) AS start_time,
         CASE WHEN arg_max_null(status, (event_time, seq)) IN ('SUCCESS', 'FAILED', 'SKIPPED') THEN max(event_time) END AS end_time,
         arg_max_null(rows_processed, (event_time, seq)) AS rows_processed,
         arg_max_null(rows_inserted, (event_time, seq)) AS rows_inserted,
         arg_max_null(rows_updated, (event_time, seq)) AS rows_updated,
         arg_max_null(error_type, (event_time, seq)) AS error_type,
         arg_max_null(error_message, (event_time, seq)) AS error_message
  FROM task_events GROUP BY run_id, task_name, attempt
)
