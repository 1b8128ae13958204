-- Repair history rows.
SELECT original_run_id || '_repair_' || CAST(epoch_us(attempted_at) // 1000000 AS VARCHAR) AS repair_id,
       original_run_id, original_task_name, repair_type,
       CASE WHEN completed_at IS NOT NULL THEN 'COMPLETED' ELSE 'PENDING' END AS repair_status,
       rows_reprocessed, CAST(attempted_at AS TIMESTAMP) AS attempted_at, CAST(completed_at AS TIMESTAMP) AS completed_at,
       notes, CAST(attempted_at AS TIMESTAMP) AS created_at
FROM repair_log
