-- Row counts of the layers.
SELECT 'Total Holdings' AS metric, (SELECT count(*) FROM silver_holdings) AS value
UNION ALL SELECT 'Total Transactions', (SELECT count(*) FROM silver_trades)
UNION ALL SELECT 'Total Sentiments', (SELECT count(*) FROM company_days)
