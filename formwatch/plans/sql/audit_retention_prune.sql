-- Check history of the last 90 days.
SELECT run_id, table_name, check_name, check_type, expected_value, actual_value, status, message, execution_date, CAST(created_at AS TIMESTAMP) AS created_at FROM check_results WHERE execution_date >= DATE '2024-12-31' - 90
