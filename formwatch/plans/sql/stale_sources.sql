-- Pairs without a mark or behind 2024-12-31.
WITH cur AS (
  SELECT source_table, target_table,
         arg_max_null(last_processed_date, (updated_at, last_processed_timestamp)) AS d
  FROM load_marks GROUP BY source_table, target_table),
pairs AS (
  SELECT source_table, target_table FROM cur
  UNION SELECT 'bronze.task_events', 'audit.task_runs')
SELECT p.source_table, p.target_table, c.d AS last_processed_date,
       CASE WHEN c.d IS NULL THEN 'no mark' ELSE 'behind' END AS reason
FROM pairs p LEFT JOIN cur c USING (source_table, target_table)
WHERE c.d IS NULL OR c.d < DATE '2024-12-31'
