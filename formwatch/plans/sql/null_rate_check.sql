-- NULL share per column of silver trades.
WITH m AS (SELECT count(*) AS n, count(*) FILTER (WHERE cik IS NULL) AS n_cik, count(*) FILTER (WHERE company_name IS NULL) AS n_company_name, count(*) FILTER (WHERE filing_date IS NULL) AS n_filing_date, count(*) FILTER (WHERE insider_name IS NULL) AS n_insider_name, count(*) FILTER (WHERE security_title IS NULL) AS n_security_title, count(*) FILTER (WHERE price_per_share IS NULL) AS n_price_per_share, count(*) FILTER (WHERE acquired_disposed IS NULL) AS n_acquired_disposed, count(*) FILTER (WHERE confidence_score IS NULL) AS n_confidence_score FROM silver_trades)
SELECT 'silver_fact_insider_transactions' AS table_name, 'null_rate_cik' AS check_name, CASE WHEN n_cik * 100.0 <= 5.0 * n THEN 'PASS' ELSE 'FAIL' END AS status, '<= 5.0' AS expected, CAST(CAST(coalesce((CASE WHEN (n) = 0 THEN NULL ELSE sign(n_cik * 100) * sign(n) * CAST((2 * 100 * abs(n_cik * 100) + abs(n)) // (2 * abs(n)) AS DOUBLE) / 100 END), 0.0) AS DECIMAL(38,2)) AS VARCHAR) AS actual, 'Check ''null_rate_cik'' on silver_fact_insider_transactions ' || CASE WHEN (CASE WHEN n_cik * 100.0 <= 5.0 * n THEN 'PASS' ELSE 'FAIL' END) = 'PASS' THEN 'passed' ELSE 'failed' END || ': actual ' || coalesce(CAST(CAST(coalesce((CASE WHEN (n) = 0 THEN NULL ELSE sign(n_cik * 100) * sign(n) * CAST((2 * 100 * abs(n_cik * 100) + abs(n)) // (2 * abs(n)) AS DOUBLE) / 100 END), 0.0) AS DECIMAL(38,2)) AS VARCHAR), 'NULL') || ', expected ' || '<= 5.0' AS message, 'ERROR' AS severity FROM m
UNION ALL
SELECT 'silver_fact_insider_transactions' AS table_name, 'null_rate_company_name' AS check_name, CASE WHEN n_company_name * 100.0 <= 5.0 * n THEN 'PASS' ELSE 'FAIL' END AS status, '<= 5.0' AS expected, CAST(CAST(coalesce((CASE WHEN (n) = 0 THEN NULL ELSE sign(n_company_name * 100) * sign(n) * CAST((2 * 100 * abs(n_company_name * 100) + abs(n)) // (2 * abs(n)) AS DOUBLE) / 100 END), 0.0) AS DECIMAL(38,2)) AS VARCHAR) AS actual, 'Check ''null_rate_company_name'' on silver_fact_insider_transactions ' || CASE WHEN (CASE WHEN n_company_name * 100.0 <= 5.0 * n THEN 'PASS' ELSE 'FAIL' END) = 'PASS' THEN 'passed' ELSE 'failed' END || ': actual ' || coalesce(CAST(CAST(coalesce((CASE WHEN (n) = 0 THEN NULL ELSE sign(n_company_name * 100) * sign(n) * CAST((2 * 100 * abs(n_company_name * 100) + abs(n)) // (2 * abs(n)) AS DOUBLE) / 100 END), 0.0) AS DECIMAL(38,2)) AS VARCHAR), 'NULL') || ', expected ' || '<= 5.0' AS message, 'ERROR' AS severity FROM m
UNION ALL
SELECT 'silver_fact_insider_transactions' AS table_name, 'null_rate_filing_date' AS check_name, CASE WHEN n_filing_date * 100.0 <= 5.0 * n THEN 'PASS' ELSE 'FAIL' END AS status, '<= 5.0' AS expected, CAST(CAST(coalesce((CASE WHEN (n) = 0 THEN NULL ELSE sign(n_filing_date * 100) * sign(n) * CAST((2 * 100 * abs(n_filing_date * 100) + abs(n)) // (2 * abs(n)) AS DOUBLE) / 100 END), 0.0) AS DECIMAL(38,2)) AS VARCHAR) AS actual, 'Check ''null_rate_filing_date'' on silver_fact_insider_transactions ' || CASE WHEN (CASE WHEN n_filing_date * 100.0 <= 5.0 * n THEN 'PASS' ELSE 'FAIL' END) = 'PASS' THEN 'passed' ELSE 'failed' END || ': actual ' || coalesce(CAST(CAST(coalesce((CASE WHEN (n) = 0 THEN NULL ELSE sign(n_filing_date * 100) * sign(n) * CAST((2 * 100 * abs(n_filing_date * 100) + abs(n)) // (2 * abs(n)) AS DOUBLE) / 100 END), 0.0) AS DECIMAL(38,2)) AS VARCHAR), 'NULL') || ', expected ' || '<= 5.0' AS message, 'ERROR' AS severity FROM m
UNION ALL
SELECT 'silver_fact_insider_transactions' AS table_name, 'null_rate_insider_name' AS check_name, CASE WHEN n_insider_name * 100.0 <= 5.0 * n THEN 'PASS' ELSE 'FAIL' END AS status, '<= 5.0' AS expected, CAST(CAST(coalesce((CASE WHEN (n) = 0 THEN NULL ELSE sign(n_insider_name * 100) * sign(n) * CAST((2 * 100 * abs(n_insider_name * 100) + abs(n)) // (2 * abs(n)) AS DOUBLE) / 100 END), 0.0) AS DECIMAL(38,2)) AS VARCHAR) AS actual, 'Check ''null_rate_insider_name'' on silver_fact_insider_transactions ' || CASE WHEN (CASE WHEN n_insider_name * 100.0 <= 5.0 * n THEN 'PASS' ELSE 'FAIL' END) = 'PASS' THEN 'passed' ELSE 'failed' END || ': actual ' || coalesce(CAST(CAST(coalesce((CASE WHEN (n) = 0 THEN NULL ELSE sign(n_insider_name * 100) * sign(n) * CAST((2 * 100 * abs(n_insider_name * 100) + abs(n)) // (2 * abs(n)) AS DOUBLE) / 100 END), 0.0) AS DECIMAL(38,2)) AS VARCHAR), 'NULL') || ', expected ' || '<= 5.0' AS message, 'ERROR' AS severity FROM m
UNION ALL
SELECT 'silver_fact_insider_transactions' AS table_name, 'null_rate_security_title' AS check_name, CASE WHEN n_security_title * 100.0 <= 5.0 * n THEN 'PASS' ELSE 'FAIL' END AS status, '<= 5.0' AS expected, CAST(CAST(coalesce((CASE WHEN (n) = 0 THEN NULL ELSE sign(n_security_title * 100) * sign(n) * CAST((2 * 100 * abs(n_security_title * 100) + abs(n)) // (2 * abs(n)) AS DOUBLE) / 100 END), 0.0) AS DECIMAL(38,2)) AS VARCHAR) AS actual, 'Check ''null_rate_security_title'' on silver_fact_insider_transactions ' || CASE WHEN (CASE WHEN n_security_title * 100.0 <= 5.0 * n THEN 'PASS' ELSE 'FAIL' END) = 'PASS' THEN 'passed' ELSE 'failed' END || ': actual ' || coalesce(CAST(CAST(coalesce((CASE WHEN (n) = 0 THEN NULL ELSE sign(n_security_title * 100) * sign(n) * CAST((2 * 100 * abs(n_security_title * 100) + abs(n)) // (2 * abs(n)) AS DOUBLE) / 100 END), 0.0) AS DECIMAL(38,2)) AS VARCHAR), 'NULL') || ', expected ' || '<= 5.0' AS message, 'ERROR' AS severity FROM m
UNION ALL
SELECT 'silver_fact_insider_transactions' AS table_name, 'null_rate_price_per_share' AS check_name, CASE WHEN n_price_per_share * 100.0 <= 5.0 * n THEN 'PASS' ELSE 'FAIL' END AS status, '<= 5.0' AS expected, CAST(CAST(coalesce((CASE WHEN (n) = 0 THEN NULL ELSE sign(n_price_per_share * 100) * sign(n) * CAST((2 * 100 * abs(n_price_per_share * 100) + abs(n)) // (2 * abs(n)) AS DOUBLE) / 100 END), 0.0) AS DECIMAL(38,2)) AS VARCHAR) AS actual, 'Check ''null_rate_price_per_share'' on silver_fact_insider_transactions ' || CASE WHEN (CASE WHEN n_price_per_share * 100.0 <= 5.0 * n THEN 'PASS' ELSE 'FAIL' END) = 'PASS' THEN 'passed' ELSE 'failed' END || ': actual ' || coalesce(CAST(CAST(coalesce((CASE WHEN (n) = 0 THEN NULL ELSE sign(n_price_per_share * 100) * sign(n) * CAST((2 * 100 * abs(n_price_per_share * 100) + abs(n)) // (2 * abs(n)) AS DOUBLE) / 100 END), 0.0) AS DECIMAL(38,2)) AS VARCHAR), 'NULL') || ', expected ' || '<= 5.0' AS message, 'ERROR' AS severity FROM m
UNION ALL
SELECT 'silver_fact_insider_transactions' AS table_name, 'null_rate_acquired_disposed' AS check_name, CASE WHEN n_acquired_disposed * 100.0 <= 5.0 * n THEN 'PASS' ELSE 'FAIL' END AS status, '<= 5.0' AS expected, CAST(CAST(coalesce((CASE WHEN (n) = 0 THEN NULL ELSE sign(n_acquired_disposed * 100) * sign(n) * CAST((2 * 100 * abs(n_acquired_disposed * 100) + abs(n)) // (2 * abs(n)) AS DOUBLE) / 100 END), 0.0) AS DECIMAL(38,2)) AS VARCHAR) AS actual, 'Check ''null_rate_acquired_disposed'' on silver_fact_insider_transactions ' || CASE WHEN (CASE WHEN n_acquired_disposed * 100.0 <= 5.0 * n THEN 'PASS' ELSE 'FAIL' END) = 'PASS' THEN 'passed' ELSE 'failed' END || ': actual ' || coalesce(CAST(CAST(coalesce((CASE WHEN (n) = 0 THEN NULL ELSE sign(n_acquired_disposed * 100) * sign(n) * CAST((2 * 100 * abs(n_acquired_disposed * 100) + abs(n)) // (2 * abs(n)) AS DOUBLE) / 100 END), 0.0) AS DECIMAL(38,2)) AS VARCHAR), 'NULL') || ', expected ' || '<= 5.0' AS message, 'ERROR' AS severity FROM m
UNION ALL
SELECT 'silver_fact_insider_transactions' AS table_name, 'null_rate_confidence_score' AS check_name, CASE WHEN n_confidence_score * 100.0 <= 5.0 * n THEN 'PASS' ELSE 'FAIL' END AS status, '<= 5.0' AS expected, CAST(CAST(coalesce((CASE WHEN (n) = 0 THEN NULL ELSE sign(n_confidence_score * 100) * sign(n) * CAST((2 * 100 * abs(n_confidence_score * 100) + abs(n)) // (2 * abs(n)) AS DOUBLE) / 100 END), 0.0) AS DECIMAL(38,2)) AS VARCHAR) AS actual, 'Check ''null_rate_confidence_score'' on silver_fact_insider_transactions ' || CASE WHEN (CASE WHEN n_confidence_score * 100.0 <= 5.0 * n THEN 'PASS' ELSE 'FAIL' END) = 'PASS' THEN 'passed' ELSE 'failed' END || ': actual ' || coalesce(CAST(CAST(coalesce((CASE WHEN (n) = 0 THEN NULL ELSE sign(n_confidence_score * 100) * sign(n) * CAST((2 * 100 * abs(n_confidence_score * 100) + abs(n)) // (2 * abs(n)) AS DOUBLE) / 100 END), 0.0) AS DECIMAL(38,2)) AS VARCHAR), 'NULL') || ', expected ' || '<= 5.0' AS message, 'ERROR' AS severity FROM m
