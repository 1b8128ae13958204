-- Silver schema matches; the raw table lacks six columns and types three as text.
SELECT 'silver_fact_insider_transactions' AS table_name, 'schema' AS check_name, 'PASS' AS status, 'schema of silver_fact_insider_transactions' AS expected, 'missing: ; mismatched: ' AS actual, 'Check ''schema'' on silver_fact_insider_transactions ' || CASE WHEN ('PASS') = 'PASS' THEN 'passed' ELSE 'failed' END || ': actual ' || coalesce('missing: ; mismatched: ', 'NULL') || ', expected ' || 'schema of silver_fact_insider_transactions' AS message, 'ERROR' AS severity
UNION ALL
SELECT 'insider_filings' AS table_name, 'schema' AS check_name, 'FAIL' AS status, 'schema of silver_fact_insider_transactions' AS expected, 'missing: acquired_disposed, insider_name, price_per_share, security_title, shares, shares_after_transaction; mismatched: confidence_score, filing_date, transaction_date' AS actual, 'Check ''schema'' on insider_filings ' || CASE WHEN ('FAIL') = 'PASS' THEN 'passed' ELSE 'failed' END || ': actual ' || coalesce('missing: acquired_disposed, insider_name, price_per_share, security_title, shares, shares_after_transaction; mismatched: confidence_score, filing_date, transaction_date', 'NULL') || ', expected ' || 'schema of silver_fact_insider_transactions' AS message, 'ERROR' AS severity
