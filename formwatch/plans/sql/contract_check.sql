-- The declared trade contract, check by check, and its verdict.
WITH m AS (SELECT count(*) AS n, count(*) FILTER (WHERE company_name IS NULL) AS n_company_name, count(*) FILTER (WHERE filing_date IS NULL) AS n_filing_date FROM silver_trades),
r AS (
SELECT 'silver_fact_insider_transactions' AS table_name, 'table_exists' AS check_name, 'PASS' AS status, 'exists' AS expected, CAST(n AS VARCHAR) AS actual, 'Check ''table_exists'' on silver_fact_insider_transactions ' || CASE WHEN ('PASS') = 'PASS' THEN 'passed' ELSE 'failed' END || ': actual ' || coalesce(CAST(n AS VARCHAR), 'NULL') || ', expected ' || 'exists' AS message, 'ERROR' AS severity FROM m
UNION ALL
SELECT 'silver_fact_insider_transactions' AS table_name, 'required_columns' AS check_name, 'FAIL' AS status, 'transaction_id, company_name, filing_date, insider_name, transaction_amount, shares' AS expected, 'transaction_amount, transaction_id' AS actual, 'Check ''required_columns'' on silver_fact_insider_transactions ' || CASE WHEN ('FAIL') = 'PASS' THEN 'passed' ELSE 'failed' END || ': actual ' || coalesce('transaction_amount, transaction_id', 'NULL') || ', expected ' || 'transaction_id, company_name, filing_date, insider_name, transaction_amount, shares' AS message, 'ERROR' AS severity FROM m
UNION ALL
SELECT 'silver_fact_insider_transactions' AS table_name, 'null_rate_transaction_id' AS check_name, 'FAIL' AS status, '<= 5.0' AS expected, CAST(NULL AS VARCHAR) AS actual, 'Check ''null_rate_transaction_id'' on silver_fact_insider_transactions ' || CASE WHEN ('FAIL') = 'PASS' THEN 'passed' ELSE 'failed' END || ': actual ' || coalesce(CAST(NULL AS VARCHAR), 'NULL') || ', expected ' || '<= 5.0' AS message, 'ERROR' AS severity FROM m
UNION ALL
SELECT 'silver_fact_insider_transactions' AS table_name, 'null_rate_company_name' AS check_name, CASE WHEN n_company_name * 100.0 <= 5.0 * n THEN 'PASS' ELSE 'FAIL' END AS status, '<= 5.0' AS expected, CAST(CAST(coalesce((CASE WHEN (n) = 0 THEN NULL ELSE sign(n_company_name * 100) * sign(n) * CAST((2 * 100 * abs(n_company_name * 100) + abs(n)) // (2 * abs(n)) AS DOUBLE) / 100 END), 0.0) AS DECIMAL(38,2)) AS VARCHAR) AS actual, 'Check ''null_rate_company_name'' on silver_fact_insider_transactions ' || CASE WHEN (CASE WHEN n_company_name * 100.0 <= 5.0 * n THEN 'PASS' ELSE 'FAIL' END) = 'PASS' THEN 'passed' ELSE 'failed' END || ': actual ' || coalesce(CAST(CAST(coalesce((CASE WHEN (n) = 0 THEN NULL ELSE sign(n_company_name * 100) * sign(n) * CAST((2 * 100 * abs(n_company_name * 100) + abs(n)) // (2 * abs(n)) AS DOUBLE) / 100 END), 0.0) AS DECIMAL(38,2)) AS VARCHAR), 'NULL') || ', expected ' || '<= 5.0' AS message, 'ERROR' AS severity FROM m
UNION ALL
SELECT 'silver_fact_insider_transactions' AS table_name, 'null_rate_filing_date' AS check_name, CASE WHEN n_filing_date * 100.0 <= 5.0 * n THEN 'PASS' ELSE 'FAIL' END AS status, '<= 5.0' AS expected, CAST(CAST(coalesce((CASE WHEN (n) = 0 THEN NULL ELSE sign(n_filing_date * 100) * sign(n) * CAST((2 * 100 * abs(n_filing_date * 100) + abs(n)) // (2 * abs(n)) AS DOUBLE) / 100 END), 0.0) AS DECIMAL(38,2)) AS VARCHAR) AS actual, 'Check ''null_rate_filing_date'' on silver_fact_insider_transactions ' || CASE WHEN (CASE WHEN n_filing_date * 100.0 <= 5.0 * n THEN 'PASS' ELSE 'FAIL' END) = 'PASS' THEN 'passed' ELSE 'failed' END || ': actual ' || coalesce(CAST(CAST(coalesce((CASE WHEN (n) = 0 THEN NULL ELSE sign(n_filing_date * 100) * sign(n) * CAST((2 * 100 * abs(n_filing_date * 100) + abs(n)) // (2 * abs(n)) AS DOUBLE) / 100 END), 0.0) AS DECIMAL(38,2)) AS VARCHAR), 'NULL') || ', expected ' || '<= 5.0' AS message, 'ERROR' AS severity FROM m
UNION ALL
SELECT 'silver_fact_insider_transactions' AS table_name, 'row_count' AS check_name, CASE WHEN n >= 100 THEN 'PASS' ELSE 'FAIL' END AS status, '>= 100' AS expected, CAST(n AS VARCHAR) AS actual, 'Check ''row_count'' on silver_fact_insider_transactions ' || CASE WHEN (CASE WHEN n >= 100 THEN 'PASS' ELSE 'FAIL' END) = 'PASS' THEN 'passed' ELSE 'failed' END || ': actual ' || coalesce(CAST(n AS VARCHAR), 'NULL') || ', expected ' || '>= 100' AS message, 'ERROR' AS severity FROM m)
SELECT * FROM r
UNION ALL
SELECT 'silver_fact_insider_transactions' AS table_name, 'contract' AS check_name, CASE WHEN count(*) FILTER (WHERE status <> 'PASS') = 0 THEN 'PASS' ELSE 'FAIL' END AS status, 'all pass' AS expected, CAST(count(*) FILTER (WHERE status <> 'PASS') AS VARCHAR) AS actual, 'Check ''contract'' on silver_fact_insider_transactions ' || CASE WHEN (CASE WHEN count(*) FILTER (WHERE status <> 'PASS') = 0 THEN 'PASS' ELSE 'FAIL' END) = 'PASS' THEN 'passed' ELSE 'failed' END || ': actual ' || coalesce(CAST(count(*) FILTER (WHERE status <> 'PASS') AS VARCHAR), 'NULL') || ', expected ' || 'all pass' AS message, 'ERROR' AS severity FROM r
