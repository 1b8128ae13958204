-- Row count of each gold view.
SELECT 'company_summary' AS view_name, (SELECT count(*) FROM company_summary) AS row_count
UNION ALL
SELECT 'high_activity_insiders' AS view_name, (SELECT count(*) FROM high_activity_insiders) AS row_count
UNION ALL
SELECT 'scored_transactions' AS view_name, (SELECT count(*) FROM scored_transactions) AS row_count
UNION ALL
SELECT 'insider_sentiment' AS view_name, (SELECT count(*) FROM insider_sentiment) AS row_count
UNION ALL
SELECT 'security_conviction' AS view_name, (SELECT count(*) FROM security_conviction) AS row_count
UNION ALL
SELECT 'kpi_summary' AS view_name, (SELECT count(*) FROM kpi_summary) AS row_count
UNION ALL
SELECT 'trade_signals' AS view_name, (SELECT count(*) FROM trade_signals) AS row_count
UNION ALL
SELECT 'insider_positions' AS view_name, (SELECT count(*) FROM insider_positions) AS row_count
