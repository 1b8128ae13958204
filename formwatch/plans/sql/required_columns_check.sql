-- Required columns of silver trades; the declared contract's list lacks two.
SELECT 'silver_fact_insider_transactions' AS table_name, 'required_columns' AS check_name, 'PASS' AS status, 'cik, company_name, filing_date, insider_name, security_title, transaction_date, shares, price_per_share, transaction_code, acquired_disposed, shares_after_transaction, confidence_score' AS expected, '' AS actual, 'Check ''required_columns'' on silver_fact_insider_transactions ' || CASE WHEN ('PASS') = 'PASS' THEN 'passed' ELSE 'failed' END || ': actual ' || coalesce('', 'NULL') || ', expected ' || 'cik, company_name, filing_date, insider_name, security_title, transaction_date, shares, price_per_share, transaction_code, acquired_disposed, shares_after_transaction, confidence_score' AS message, 'ERROR' AS severity
UNION ALL
SELECT 'silver_fact_insider_transactions' AS table_name, 'contract_required_columns' AS check_name, 'FAIL' AS status, 'transaction_id, company_name, filing_date, insider_name, transaction_amount, shares' AS expected, 'transaction_amount, transaction_id' AS actual, 'Check ''contract_required_columns'' on silver_fact_insider_transactions ' || CASE WHEN ('FAIL') = 'PASS' THEN 'passed' ELSE 'failed' END || ': actual ' || coalesce('transaction_amount, transaction_id', 'NULL') || ', expected ' || 'transaction_id, company_name, filing_date, insider_name, transaction_amount, shares' AS message, 'ERROR' AS severity
