-- Distinct company names.
SELECT DISTINCT company_name AS option FROM silver_trades
