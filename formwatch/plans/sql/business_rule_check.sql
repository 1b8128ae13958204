-- Violations of the side and score rules.
SELECT 'side_is_a_or_d' AS rule_name, 'silver_fact_insider_transactions' AS table_name, count(*) AS rows,
       count(*) FILTER (WHERE acquired_disposed IS NULL OR acquired_disposed NOT IN ('A', 'D')) AS violations,
       CASE WHEN count(*) FILTER (WHERE acquired_disposed IS NULL OR acquired_disposed NOT IN ('A', 'D')) = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM silver_trades
UNION ALL
SELECT 'confidence_in_range', 'silver_fact_insider_transactions', count(*),
       count(*) FILTER (WHERE confidence_score IS NOT NULL AND NOT (confidence_score BETWEEN 0 AND 100)),
       CASE WHEN count(*) FILTER (WHERE confidence_score IS NOT NULL AND NOT (confidence_score BETWEEN 0 AND 100)) = 0 THEN 'PASS' ELSE 'FAIL' END
FROM silver_trades
UNION ALL
SELECT 'conviction_in_range', 'silver_fact_institutional_holdings', count(*),
       count(*) FILTER (WHERE conviction_score IS NOT NULL AND NOT (conviction_score BETWEEN 0 AND 100)),
       CASE WHEN count(*) FILTER (WHERE conviction_score IS NOT NULL AND NOT (conviction_score BETWEEN 0 AND 100)) = 0 THEN 'PASS' ELSE 'FAIL' END
FROM silver_holdings
