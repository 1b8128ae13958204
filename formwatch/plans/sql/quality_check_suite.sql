-- The standard checks as stored in the history (messages cut to 200 characters).
SELECT table_name, check_name, status, substring(message, 1, 200) AS message, 'ERROR' AS severity FROM suite_results
