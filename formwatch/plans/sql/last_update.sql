-- Latest filing date.
SELECT 'Last Dashboard Refresh' AS metric, max(filing_date) AS value FROM silver_trades
