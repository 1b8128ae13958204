-- Silver trades.
SELECT * FROM silver_trades
