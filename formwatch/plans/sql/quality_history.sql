-- The check history after one run of the standard checks is appended.
SELECT run_id, table_name, check_name, check_type, expected_value, actual_value, status, message, execution_date,
       CAST(created_at AS TIMESTAMP) AS created_at FROM check_results
UNION ALL
SELECT 'quality_check_suite', table_name, check_name, CAST(NULL AS VARCHAR), expected, actual, status,
       substring(message, 1, 200), DATE '2024-12-31', TIMESTAMP '2025-01-01 06:00:00' FROM suite_results
