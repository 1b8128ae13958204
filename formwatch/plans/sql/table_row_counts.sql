-- Rows of each input table.
SELECT 'insider_filings' AS table_name, count(*) AS row_count FROM insider_filings
UNION ALL
SELECT 'holding_reports' AS table_name, count(*) AS row_count FROM holding_reports
UNION ALL
SELECT 'task_events' AS table_name, count(*) AS row_count FROM task_events
UNION ALL
SELECT 'job_runs' AS table_name, count(*) AS row_count FROM job_runs
UNION ALL
SELECT 'check_results' AS table_name, count(*) AS row_count FROM check_results
UNION ALL
SELECT 'repair_log' AS table_name, count(*) AS row_count FROM repair_log
UNION ALL
SELECT 'load_marks' AS table_name, count(*) AS row_count FROM load_marks
