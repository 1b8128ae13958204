-- Company-days with rows that arrived after the first load, against what they were before.
WITH rows AS (
  SELECT company_name, filing_date, acquired_disposed, ingest_time <= TIMESTAMPTZ '2024-07-01 00:00:00+00' AS old
  FROM typed_trades
  WHERE cik IS NOT NULL AND company_name IS NOT NULL AND filing_date >= DATE '2024-12-31' - 365 AND confidence_score >= 50),
days AS (
  SELECT company_name, filing_date, count(*) FILTER (WHERE old) AS before, count(*) AS total,
         count(*) FILTER (WHERE old AND acquired_disposed = 'A') - count(*) FILTER (WHERE old AND acquired_disposed = 'D') AS net_before,
         count(*) FILTER (WHERE acquired_disposed = 'A') - count(*) FILTER (WHERE acquired_disposed = 'D') AS net
  FROM rows GROUP BY ALL)
SELECT company_name, filing_date, CASE WHEN before = 0 THEN 'NEW' ELSE 'REVISED' END AS change,
       nullif(before, 0) AS previous_total,
       CASE WHEN before > 0 THEN CASE sign(net_before) WHEN 1 THEN 'BULLISH' WHEN -1 THEN 'BEARISH' ELSE 'NEUTRAL' END END AS previous_sentiment,
       total AS total_transactions, CASE sign(net) WHEN 1 THEN 'BULLISH' WHEN -1 THEN 'BEARISH' ELSE 'NEUTRAL' END AS sentiment
FROM days WHERE total > before
