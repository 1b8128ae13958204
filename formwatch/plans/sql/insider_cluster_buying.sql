-- Distinct insiders buying each company within the trailing 30 days of each buy day.
WITH b AS (
  SELECT DISTINCT company_name, insider_name, transaction_date AS day
  FROM silver_trades WHERE confidence_score >= 50 AND filing_date >= DATE '2024-01-01' - 30 AND acquired_disposed = 'A' AND insider_name IS NOT NULL AND transaction_date IS NOT NULL),
d AS (SELECT company_name, day, count(*) AS buyers_that_day FROM b GROUP BY company_name, day)
SELECT d.company_name, d.day AS transaction_date, d.buyers_that_day,
       count(DISTINCT b.insider_name) AS active_buyers, count(DISTINCT b.insider_name) >= 3 AS is_cluster
FROM d JOIN b ON b.company_name = d.company_name AND b.day BETWEEN d.day - 29 AND d.day
WHERE d.day >= DATE '2024-01-01'
GROUP BY d.company_name, d.day, d.buyers_that_day
