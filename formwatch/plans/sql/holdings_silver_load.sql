-- Silver holdings.
SELECT * FROM silver_holdings
