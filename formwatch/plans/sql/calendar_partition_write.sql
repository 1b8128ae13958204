-- Silver trades with filing year and month.
SELECT *, CAST(year(filing_date) AS INTEGER) AS year, CAST(month(filing_date) AS INTEGER) AS month FROM silver_trades
