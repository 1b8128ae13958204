-- Row bounds of both silver facts.
SELECT 'silver_fact_insider_transactions' AS table_name, 'row_count' AS check_name, CASE WHEN count(*) >= 100 THEN 'PASS' ELSE 'FAIL' END AS status, '>= 100' AS expected, CAST(count(*) AS VARCHAR) AS actual, 'Check ''row_count'' on silver_fact_insider_transactions ' || CASE WHEN (CASE WHEN count(*) >= 100 THEN 'PASS' ELSE 'FAIL' END) = 'PASS' THEN 'passed' ELSE 'failed' END || ': actual ' || coalesce(CAST(count(*) AS VARCHAR), 'NULL') || ', expected ' || '>= 100' AS message, 'ERROR' AS severity FROM silver_trades
UNION ALL
SELECT 'silver_fact_institutional_holdings' AS table_name, 'row_count' AS check_name, CASE WHEN count(*) >= 50 THEN 'PASS' ELSE 'FAIL' END AS status, '>= 50' AS expected, CAST(count(*) AS VARCHAR) AS actual, 'Check ''row_count'' on silver_fact_institutional_holdings ' || CASE WHEN (CASE WHEN count(*) >= 50 THEN 'PASS' ELSE 'FAIL' END) = 'PASS' THEN 'passed' ELSE 'failed' END || ': actual ' || coalesce(CAST(count(*) AS VARCHAR), 'NULL') || ', expected ' || '>= 50' AS message, 'ERROR' AS severity FROM silver_holdings
