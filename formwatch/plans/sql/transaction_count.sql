-- Silver trade rows.
SELECT count(*) AS value FROM silver_trades
