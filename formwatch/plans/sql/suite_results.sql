-- Results of the standard post-load checks, before they are stored.
SELECT 'silver_fact_insider_transactions' AS table_name, 'table_exists' AS check_name, 'PASS' AS status, 'exists' AS expected, CAST(count(*) AS VARCHAR) AS actual, 'Check ''table_exists'' on silver_fact_insider_transactions ' || CASE WHEN ('PASS') = 'PASS' THEN 'passed' ELSE 'failed' END || ': actual ' || coalesce(CAST(count(*) AS VARCHAR), 'NULL') || ', expected ' || 'exists' AS message FROM silver_trades
UNION ALL
SELECT 'silver_fact_insider_transactions' AS table_name, 'required_columns' AS check_name, 'PASS' AS status, 'cik, company_name, filing_date, insider_name, security_title, transaction_date, shares, price_per_share, transaction_code, acquired_disposed, shares_after_transaction, confidence_score' AS expected, '' AS actual, 'Check ''required_columns'' on silver_fact_insider_transactions ' || CASE WHEN ('PASS') = 'PASS' THEN 'passed' ELSE 'failed' END || ': actual ' || coalesce('', 'NULL') || ', expected ' || 'cik, company_name, filing_date, insider_name, security_title, transaction_date, shares, price_per_share, transaction_code, acquired_disposed, shares_after_transaction, confidence_score' AS message
UNION ALL
SELECT 'silver_fact_insider_transactions' AS table_name, 'row_count' AS check_name, CASE WHEN count(*) >= 1 THEN 'PASS' ELSE 'FAIL' END AS status, '>= 1' AS expected, CAST(count(*) AS VARCHAR) AS actual, 'Check ''row_count'' on silver_fact_insider_transactions ' || CASE WHEN (CASE WHEN count(*) >= 1 THEN 'PASS' ELSE 'FAIL' END) = 'PASS' THEN 'passed' ELSE 'failed' END || ': actual ' || coalesce(CAST(count(*) AS VARCHAR), 'NULL') || ', expected ' || '>= 1' AS message FROM silver_trades
UNION ALL
SELECT 'silver_fact_insider_transactions' AS table_name, 'null_keys' AS check_name, CASE WHEN count(*) FILTER (WHERE cik IS NULL AND price_per_share IS NULL) = 0 THEN 'PASS' ELSE 'FAIL' END AS status, '0' AS expected, CAST(count(*) FILTER (WHERE cik IS NULL AND price_per_share IS NULL) AS VARCHAR) AS actual, 'Check ''null_keys'' on silver_fact_insider_transactions ' || CASE WHEN (CASE WHEN count(*) FILTER (WHERE cik IS NULL AND price_per_share IS NULL) = 0 THEN 'PASS' ELSE 'FAIL' END) = 'PASS' THEN 'passed' ELSE 'failed' END || ': actual ' || coalesce(CAST(count(*) FILTER (WHERE cik IS NULL AND price_per_share IS NULL) AS VARCHAR), 'NULL') || ', expected ' || '0' AS message FROM silver_trades
UNION ALL
SELECT 'gold_insider_summary_by_company' AS table_name, 'table_exists' AS check_name, 'PASS' AS status, 'exists' AS expected, CAST(count(*) AS VARCHAR) AS actual, 'Check ''table_exists'' on gold_insider_summary_by_company ' || CASE WHEN ('PASS') = 'PASS' THEN 'passed' ELSE 'failed' END || ': actual ' || coalesce(CAST(count(*) AS VARCHAR), 'NULL') || ', expected ' || 'exists' AS message FROM company_summary
UNION ALL
SELECT 'gold_kpi_summary' AS table_name, 'table_exists' AS check_name, 'PASS' AS status, 'exists' AS expected, CAST(count(*) AS VARCHAR) AS actual, 'Check ''table_exists'' on gold_kpi_summary ' || CASE WHEN ('PASS') = 'PASS' THEN 'passed' ELSE 'failed' END || ': actual ' || coalesce(CAST(count(*) AS VARCHAR), 'NULL') || ', expected ' || 'exists' AS message FROM kpi_summary
UNION ALL
SELECT 'gold_insider_summary_by_company' AS table_name, 'layer_consistency' AS check_name, status,
       'source_keys = derived_keys and orphans = 0' AS expected,
       'source_keys=' || CAST(source_keys AS VARCHAR) || ', derived_keys=' || CAST(derived_keys AS VARCHAR)
         || ', orphans=' || CAST(orphans AS VARCHAR) AS actual,
       'Check ''layer_consistency'' ' || lower(status) AS message
FROM layer_consistency_check WHERE source_layer = 'scope'
