-- Distinct silver trade rows.
SELECT DISTINCT * FROM silver_trades
