-- Row counts of the five rewritten tables.
SELECT 'trades' AS table_name, (SELECT count(*) FROM silver_trades) AS row_count
UNION ALL SELECT 'holdings', (SELECT count(*) FROM silver_holdings)
UNION ALL SELECT 'companies', (SELECT count(DISTINCT cik) FROM (SELECT cik FROM silver_trades UNION ALL SELECT cik FROM silver_holdings))
UNION ALL SELECT 'insiders', (SELECT count(*) FROM (SELECT DISTINCT insider_name, cik FROM silver_trades WHERE insider_name IS NOT NULL))
UNION ALL SELECT 'institutions', (SELECT count(DISTINCT cik) FROM silver_holdings)
