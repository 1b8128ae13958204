-- Distinct holders.
SELECT count(DISTINCT cik) AS value FROM silver_holdings
