-- Distinct titles.
SELECT DISTINCT security_title AS option FROM silver_trades WHERE security_title IS NOT NULL
