-- Repeated (cik, cusip, filing_date) among fully keyed holdings.
SELECT 'silver_fact_institutional_holdings' AS table_name, 'unique_cik_cusip_filing_date' AS check_name, CASE WHEN (count(*) - count(DISTINCT (cik, cusip, filing_date))) = 0 THEN 'PASS' ELSE 'FAIL' END AS status, '0' AS expected, CAST((count(*) - count(DISTINCT (cik, cusip, filing_date))) AS VARCHAR) AS actual, 'Check ''unique_cik_cusip_filing_date'' on silver_fact_institutional_holdings ' || CASE WHEN (CASE WHEN (count(*) - count(DISTINCT (cik, cusip, filing_date))) = 0 THEN 'PASS' ELSE 'FAIL' END) = 'PASS' THEN 'passed' ELSE 'failed' END || ': actual ' || coalesce(CAST((count(*) - count(DISTINCT (cik, cusip, filing_date))) AS VARCHAR), 'NULL') || ', expected ' || '0' AS message, 'ERROR' AS severity FROM silver_holdings WHERE cik IS NOT NULL AND cusip IS NOT NULL AND filing_date IS NOT NULL
