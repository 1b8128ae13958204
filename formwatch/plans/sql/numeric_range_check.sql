-- Scores within [0, 100].
SELECT 'silver_fact_insider_transactions' AS table_name, 'range_confidence_score' AS check_name, CASE WHEN count(*) FILTER (WHERE confidence_score IS NOT NULL AND NOT (confidence_score BETWEEN 0 AND 100)) = 0 THEN 'PASS' ELSE 'FAIL' END AS status, '[0, 100]' AS expected, 'violations=' || CAST(count(*) FILTER (WHERE confidence_score IS NOT NULL AND NOT (confidence_score BETWEEN 0 AND 100)) AS VARCHAR) || ', min=' || coalesce(CAST(min(confidence_score) AS VARCHAR), 'NULL') || ', max=' || coalesce(CAST(max(confidence_score) AS VARCHAR), 'NULL') AS actual, 'Check ''range_confidence_score'' on silver_fact_insider_transactions ' || CASE WHEN (CASE WHEN count(*) FILTER (WHERE confidence_score IS NOT NULL AND NOT (confidence_score BETWEEN 0 AND 100)) = 0 THEN 'PASS' ELSE 'FAIL' END) = 'PASS' THEN 'passed' ELSE 'failed' END || ': actual ' || coalesce('violations=' || CAST(count(*) FILTER (WHERE confidence_score IS NOT NULL AND NOT (confidence_score BETWEEN 0 AND 100)) AS VARCHAR) || ', min=' || coalesce(CAST(min(confidence_score) AS VARCHAR), 'NULL') || ', max=' || coalesce(CAST(max(confidence_score) AS VARCHAR), 'NULL'), 'NULL') || ', expected ' || '[0, 100]' AS message, 'ERROR' AS severity FROM silver_trades
UNION ALL
SELECT 'silver_fact_institutional_holdings' AS table_name, 'range_conviction_score' AS check_name, CASE WHEN count(*) FILTER (WHERE conviction_score IS NOT NULL AND NOT (conviction_score BETWEEN 0 AND 100)) = 0 THEN 'PASS' ELSE 'FAIL' END AS status, '[0, 100]' AS expected, 'violations=' || CAST(count(*) FILTER (WHERE conviction_score IS NOT NULL AND NOT (conviction_score BETWEEN 0 AND 100)) AS VARCHAR) || ', min=' || coalesce(CAST(min(conviction_score) AS VARCHAR), 'NULL') || ', max=' || coalesce(CAST(max(conviction_score) AS VARCHAR), 'NULL') AS actual, 'Check ''range_conviction_score'' on silver_fact_institutional_holdings ' || CASE WHEN (CASE WHEN count(*) FILTER (WHERE conviction_score IS NOT NULL AND NOT (conviction_score BETWEEN 0 AND 100)) = 0 THEN 'PASS' ELSE 'FAIL' END) = 'PASS' THEN 'passed' ELSE 'failed' END || ': actual ' || coalesce('violations=' || CAST(count(*) FILTER (WHERE conviction_score IS NOT NULL AND NOT (conviction_score BETWEEN 0 AND 100)) AS VARCHAR) || ', min=' || coalesce(CAST(min(conviction_score) AS VARCHAR), 'NULL') || ', max=' || coalesce(CAST(max(conviction_score) AS VARCHAR), 'NULL'), 'NULL') || ', expected ' || '[0, 100]' AS message, 'ERROR' AS severity FROM silver_holdings
