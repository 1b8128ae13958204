-- Days since the latest filing.
SELECT 'Data Age (Days)' AS metric, CAST(DATE '2024-12-31' - max(filing_date) AS INTEGER) AS value FROM silver_trades
