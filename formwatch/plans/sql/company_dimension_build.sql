-- Companies of both sources: one row per cik with its smallest name and load stamps.
SELECT cik, min(company_name) AS company_name, DATE '2024-12-31' AS load_date,
       TIMESTAMP '2025-01-01 06:00:00' AS load_timestamp
FROM (SELECT cik, company_name FROM silver_trades UNION ALL SELECT cik, company_name FROM silver_holdings)
WHERE cik IS NOT NULL GROUP BY cik
