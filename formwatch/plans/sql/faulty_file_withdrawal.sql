-- Company-days whose sentiment changes without the files that were loaded in the first week of July 2024.
WITH faulty AS (SELECT DISTINCT source_file AS name FROM insider_filings WHERE CAST(ingest_time AS DATE) BETWEEN DATE '2024-07-01' AND DATE '2024-07-07'),
sides AS (
  SELECT company_name, filing_date, count(*) AS previous_total, count(*) FILTER (WHERE name IS NULL) AS total_transactions,
         count(*) FILTER (WHERE acquired_disposed = 'A') - count(*) FILTER (WHERE acquired_disposed = 'D') AS old_balance,
         count(*) FILTER (WHERE acquired_disposed = 'A' AND name IS NULL) - count(*) FILTER (WHERE acquired_disposed = 'D' AND name IS NULL) AS balance
  FROM typed_trades LEFT JOIN faulty ON name = source_file
  WHERE cik IS NOT NULL AND company_name IS NOT NULL AND filing_date >= DATE '2024-12-31' - 365 AND confidence_score >= 50
  GROUP BY 1, 2 HAVING count(name) > 0)
SELECT company_name, filing_date, previous_total,
       CASE WHEN old_balance > 0 THEN 'BULLISH' WHEN old_balance < 0 THEN 'BEARISH' ELSE 'NEUTRAL' END AS previous_sentiment, total_transactions,
       CASE WHEN total_transactions = 0 THEN NULL WHEN balance > 0 THEN 'BULLISH' WHEN balance < 0 THEN 'BEARISH' ELSE 'NEUTRAL' END AS sentiment
FROM sides
