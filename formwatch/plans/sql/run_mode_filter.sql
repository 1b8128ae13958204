-- Incremental run: filing dates in the last seven days up to 2024-12-31.
SELECT * FROM silver_trades WHERE filing_date BETWEEN DATE '2024-12-31' - 7 AND DATE '2024-12-31'
