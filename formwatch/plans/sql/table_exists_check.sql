-- Every input table exists; one name that does not.
SELECT 'insider_filings' AS table_name, 'table_exists' AS check_name, 'PASS' AS status, 'exists' AS expected, CAST(count(*) AS VARCHAR) AS actual, 'Check ''table_exists'' on insider_filings ' || CASE WHEN ('PASS') = 'PASS' THEN 'passed' ELSE 'failed' END || ': actual ' || coalesce(CAST(count(*) AS VARCHAR), 'NULL') || ', expected ' || 'exists' AS message, 'ERROR' AS severity FROM insider_filings
UNION ALL
SELECT 'holding_reports' AS table_name, 'table_exists' AS check_name, 'PASS' AS status, 'exists' AS expected, CAST(count(*) AS VARCHAR) AS actual, 'Check ''table_exists'' on holding_reports ' || CASE WHEN ('PASS') = 'PASS' THEN 'passed' ELSE 'failed' END || ': actual ' || coalesce(CAST(count(*) AS VARCHAR), 'NULL') || ', expected ' || 'exists' AS message, 'ERROR' AS severity FROM holding_reports
UNION ALL
SELECT 'task_events' AS table_name, 'table_exists' AS check_name, 'PASS' AS status, 'exists' AS expected, CAST(count(*) AS VARCHAR) AS actual, 'Check ''table_exists'' on task_events ' || CASE WHEN ('PASS') = 'PASS' THEN 'passed' ELSE 'failed' END || ': actual ' || coalesce(CAST(count(*) AS VARCHAR), 'NULL') || ', expected ' || 'exists' AS message, 'ERROR' AS severity FROM task_events
UNION ALL
SELECT 'job_runs' AS table_name, 'table_exists' AS check_name, 'PASS' AS status, 'exists' AS expected, CAST(count(*) AS VARCHAR) AS actual, 'Check ''table_exists'' on job_runs ' || CASE WHEN ('PASS') = 'PASS' THEN 'passed' ELSE 'failed' END || ': actual ' || coalesce(CAST(count(*) AS VARCHAR), 'NULL') || ', expected ' || 'exists' AS message, 'ERROR' AS severity FROM job_runs
UNION ALL
SELECT 'check_results' AS table_name, 'table_exists' AS check_name, 'PASS' AS status, 'exists' AS expected, CAST(count(*) AS VARCHAR) AS actual, 'Check ''table_exists'' on check_results ' || CASE WHEN ('PASS') = 'PASS' THEN 'passed' ELSE 'failed' END || ': actual ' || coalesce(CAST(count(*) AS VARCHAR), 'NULL') || ', expected ' || 'exists' AS message, 'ERROR' AS severity FROM check_results
UNION ALL
SELECT 'repair_log' AS table_name, 'table_exists' AS check_name, 'PASS' AS status, 'exists' AS expected, CAST(count(*) AS VARCHAR) AS actual, 'Check ''table_exists'' on repair_log ' || CASE WHEN ('PASS') = 'PASS' THEN 'passed' ELSE 'failed' END || ': actual ' || coalesce(CAST(count(*) AS VARCHAR), 'NULL') || ', expected ' || 'exists' AS message, 'ERROR' AS severity FROM repair_log
UNION ALL
SELECT 'load_marks' AS table_name, 'table_exists' AS check_name, 'PASS' AS status, 'exists' AS expected, CAST(count(*) AS VARCHAR) AS actual, 'Check ''table_exists'' on load_marks ' || CASE WHEN ('PASS') = 'PASS' THEN 'passed' ELSE 'failed' END || ': actual ' || coalesce(CAST(count(*) AS VARCHAR), 'NULL') || ', expected ' || 'exists' AS message, 'ERROR' AS severity FROM load_marks
UNION ALL
SELECT 'silver_fact_risk_indicators' AS table_name, 'table_exists' AS check_name, 'FAIL' AS status, 'exists' AS expected, CAST(NULL AS VARCHAR) AS actual, 'Check ''table_exists'' on silver_fact_risk_indicators ' || CASE WHEN ('FAIL') = 'PASS' THEN 'passed' ELSE 'failed' END || ': actual ' || coalesce(CAST(NULL AS VARCHAR), 'NULL') || ', expected ' || 'exists' AS message, 'ERROR' AS severity
