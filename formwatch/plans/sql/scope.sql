-- Recent, confident trades: filed on or after 2024-12-31 minus 365 days, score at least 50.
SELECT * FROM silver_trades
WHERE filing_date >= DATE '2024-12-31' - 365 AND confidence_score >= 50
