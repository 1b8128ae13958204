-- Rows missing a key before the NULL-key drop.
SELECT 'insider_filings' AS table_name, 'null_cik' AS check_name, CASE WHEN count(*) FILTER (WHERE cik IS NULL) = 0 THEN 'PASS' ELSE 'FAIL' END AS status, '0' AS expected, CAST(count(*) FILTER (WHERE cik IS NULL) AS VARCHAR) AS actual, 'Check ''null_cik'' on insider_filings ' || CASE WHEN (CASE WHEN count(*) FILTER (WHERE cik IS NULL) = 0 THEN 'PASS' ELSE 'FAIL' END) = 'PASS' THEN 'passed' ELSE 'failed' END || ': actual ' || coalesce(CAST(count(*) FILTER (WHERE cik IS NULL) AS VARCHAR), 'NULL') || ', expected ' || '0' AS message, 'ERROR' AS severity FROM typed_trades
UNION ALL
SELECT 'insider_filings' AS table_name, 'null_cik_and_price' AS check_name, CASE WHEN count(*) FILTER (WHERE cik IS NULL AND price_per_share IS NULL) = 0 THEN 'PASS' ELSE 'FAIL' END AS status, '0' AS expected, CAST(count(*) FILTER (WHERE cik IS NULL AND price_per_share IS NULL) AS VARCHAR) AS actual, 'Check ''null_cik_and_price'' on insider_filings ' || CASE WHEN (CASE WHEN count(*) FILTER (WHERE cik IS NULL AND price_per_share IS NULL) = 0 THEN 'PASS' ELSE 'FAIL' END) = 'PASS' THEN 'passed' ELSE 'failed' END || ': actual ' || coalesce(CAST(count(*) FILTER (WHERE cik IS NULL AND price_per_share IS NULL) AS VARCHAR), 'NULL') || ', expected ' || '0' AS message, 'ERROR' AS severity FROM typed_trades
